"""Named corpus jobs over a data folder, each a function of the session and the folder.

Each applies one operator of this package to a whole table and derives its report columns from the
operator's output. Vocabularies are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.archives import capture_index, write_archives
from tidemark.llm.byte_models import predict_language, predict_quality
from tidemark.llm.clustering import cluster_vectors
from tidemark.llm.decontamination import contaminated
from tidemark.llm.hard_negatives import hard_negatives
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.packing import pack_documents
from tidemark.llm.secrets import secret_spans
from tidemark.llm.simhash import simhash_components
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.toxicity import predict_toxicity
from tidemark.llm.training import held_out
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each run of each document's ids lies in the packed training sequences, with its checksum."""
    packed = pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=2)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark, read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the item and the passage's place."""
    return contaminated(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those that stand alone."""
    found = secret_spans(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    alone = F.filter("spans", lambda span: span["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(alone).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, judged by its nearest labelled examples."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = predict_toxicity(read_table(spark, folder, "documents"), labels.where(~held_out(5, 0)))
    return scores.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the declared languages of part of them."""
    documents = read_table(spark, folder, "documents")
    labels = documents.select("doc_id", F.col("lang").alias("label")).where(~held_out(4, 2))
    found = predict_language(documents, labels)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = predict_quality(read_table(spark, folder, "documents"), labels.where(~held_out(5, 0)))
    return scores.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document as read back from them."""
    path = scratch_path(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=0)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and list every capture as read back from them."""
    path = scratch_path(spark, "archives")
    write_archives(spark, read_table(spark, folder, "pages"), path)
    return capture_index(spark, path)


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest document reachable over near-equal ones."""
    found = simhash_components(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. Every seventh label is moved on by one, as if it were mislabelled."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, and how tight it is."""
    return cluster_vectors(spark, read_table(spark, folder, "embeddings"))
