"""Bounded samples of labelled documents, on which small models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document lies in the fold that models never learn from (by CRC-32 of its id as text)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """The texts (doc_id, text, label) of at most ``rows`` labelled documents, spread evenly by a hash of the id.

    ``labels`` has doc_id and label. Its ids are picked first, so that only the picked texts are read out.
    """
    picked = labels.where("doc_id is not null and label is not null")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def balanced_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Like :func:`labelled_sample`, but no label takes more than an equal share of ``rows``, so rare ones are there too."""
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    totals = known.groupBy("label").agg(F.count("*").alias("total"))
    share = max(1, rows // max(1, totals.count()))
    # Twice the share by hash goes into the ranking, so that no label is gathered whole.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    likely = known.join(totals, "label").withColumn("place", place).where(F.col("place") * F.col("total") < 2 * share)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id"))
    picked = likely.withColumn("rank", rank).where(F.col("rank") <= share).select("doc_id", "label")
    return documents.select("doc_id", "text").join(F.broadcast(picked.limit(rows)), "doc_id")


def text_passages(sample: DataFrame, characters: int, most: int) -> list[tuple[list[str], object]]:
    """(passages, label) of each text on the driver: passages of bounded length from its first to its last character.

    They cover a text of up to ``most`` passages whole, and lie evenly spread over a longer one.
    """
    room = F.greatest(F.length("text") - characters, F.lit(0))
    count = F.least(F.ceil(F.length("text") / characters), F.lit(most))
    start = lambda number: (number * room / F.greatest(count - 1, F.lit(1)) + 1).cast("int")
    passages = F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda n: F.col("text").substr(start(n), F.lit(characters)))
    rows = sample.where("text is not null").select("doc_id", passages.alias("passages"), "label").collect()
    return [(row.passages, row.label) for row in sorted(rows, key=lambda row: row.doc_id)]
