"""Proposing a brewery type for listings that have none, learned from typed listings.

Features are hashed tokens of the name, the website host and the location
(city, state, country). A multinomial naive Bayes model is fitted with Spark
ML: training is one distributed aggregation of token counts per type, and
scoring is a per-row projection, so both scale with the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.aggregates import active

NUM_FEATURES = 1 << 18


def _words(c: Column, prefix: str) -> Column:
    words = F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: F.length(w) > 1), lambda w: F.concat(F.lit(prefix), w))


def with_tokens(listings: DataFrame) -> DataFrame:
    """Adds ``tokens``: name words, website host words and location values, each tagged by source."""
    host = F.regexp_extract(F.coalesce(F.col("website_url"), F.lit("")), r"^(?:[a-z]+://)?([^/]+)", 1)
    place = F.array(
        F.concat(F.lit("city:"), F.lower(F.coalesce("city", F.lit("")))),
        F.concat(F.lit("state:"), F.lower(F.coalesce("state", F.lit("")))),
        F.concat(F.lit("country:"), F.lower(F.trim(F.coalesce("country", F.lit(""))))),
    )
    tokens = F.concat(_words(F.col("name"), "n:"), _words(host, "w:"), place)
    return listings.withColumn("tokens", tokens)


def fit(typed: DataFrame, smoothing: float = 1.0) -> tuple[list[str], PipelineModel]:
    """Fit the type model on listings with a known ``brewery_type``; returns the labels and model.

    The label index is fitted on its own, so scoring needs no label column.
    """
    indexer = StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="skip").fit(typed)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[tf, nb]).fit(indexer.transform(with_tokens(typed)))
    return list(indexer.labels), model


def predict(fitted: tuple[list[str], PipelineModel], listings: DataFrame) -> DataFrame:
    """Adds ``proposed_type`` and ``confidence`` (the model's probability of it)."""
    labels, model = fitted
    scored = model.transform(with_tokens(listings))
    to_label = IndexToString(inputCol="prediction", outputCol="proposed_type", labels=labels)
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def propose_types(state: DataFrame) -> DataFrame:
    """For live listings without a type: the proposed type and its confidence."""
    live = active(state)
    model = fit(live.where(F.col("brewery_type").isNotNull()))
    unknown = live.where(F.col("brewery_type").isNull())
    return predict(model, unknown).select("id", "feed_id", "name", "city", "state", "proposed_type", "confidence")
