"""Near-duplicate documents by BagMinHash signatures, checked by exact multiset overlap.

Documents with the same words are one text from the start. Signatures of five-word shingles are cut
into bands, and texts that agree in a band share a bucket. Each text of a bucket is compared with the
bucket's first and last text. Where a bucket still holds several classes, its texts outside the largest
class are compared with those that share one of their rarest shingles: two texts as similar as wanted
always do, so no link is lost, and a large group is never compared in all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bagminhash import signatures
from tidemark.llm.tokens import text_batches
from tidemark.llm.words import counted_shingles, hashed_words, mix
from tidemark.operators.components import connected_components
from tidemark.session import scratch_path

SIMILARITY = 0.8
BANDS = 28
BAND_ROWS = 6
#: Shingles are counted in a table of this fixed size, which orders them from rare to common.
_COUNTERS = 1 << 22


def near_duplicates(
    spark: SparkSession,
    documents: DataFrame,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """The class of every row of ``documents`` (doc_id, text; other columns are ignored).

    Two documents are linked when the multisets of their five-word shingles have a weighted Jaccard
    similarity of at least ``similarity``; classes are the connected components of links. At the
    default 28 bands of 6 places, a pair at exactly 0.8 shares a bucket with probability 0.9998.

    Returns doc_id and class_id, the smallest doc_id of the class. A document without any word (null,
    empty, signs only) is a class of its own, and so is one without duplicates. A repeated doc_id
    gives a row each time and should carry the same text. An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = _stored(spark, _sign(documents, bands, band_rows), "signed")
    # Copies: one text stands for all documents with the same words.
    texts = _stored(spark, signed.where("size > 0").groupBy("content").agg(F.min(F.struct("doc_id", "size", "bands")).alias("t")), "texts")
    buckets = texts.select("t.doc_id", "t.size", F.explode("t.bands").alias("bucket"))
    ends = F.array(F.min(F.struct("doc_id", "size")), F.max(F.struct("doc_id", "size"))).alias("ends")
    ends = buckets.groupBy("bucket").agg(ends, F.count("*").alias("texts")).where("texts > 1")
    shared = _stored(spark, buckets.join(ends, "bucket"), "shared")

    pairs = shared.select("doc_id", "size", F.explode("ends").alias("end")).where("doc_id <> end.doc_id")
    pairs = pairs.where(f"least(size, end.size) >= {similarity} * greatest(size, end.size)")
    pairs = pairs.select(F.least("doc_id", "end.doc_id").alias("a"), F.greatest("doc_id", "end.doc_id").alias("b"))
    pairs = _stored(spark, pairs.distinct(), "pairs")
    # Only documents that share a bucket are ever compared. Their number grows with the corpus, so this join is
    # always shuffled; their texts are stored once for all comparisons.
    wanted = shared.select("doc_id").distinct().hint("merge")
    held = _stored(spark, documents.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "held")
    links = _stored(spark, _verified(held, pairs, similarity), "links")
    classes = connected_components(spark, links)

    # In buckets of up to three texts, all pairs have been compared by now.
    known = shared.where("texts > 3").select("bucket", "doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    known = known.withColumn("component", F.coalesce("component", "doc_id"))
    counts = known.groupBy("bucket", "component").count()
    mixed = counts.groupBy("bucket").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("classes"))
    split = known.join(mixed.where("classes > 1"), "bucket")
    split = split.groupBy("doc_id", "component").agg(F.max(F.expr("component <> main")).alias("outside"))
    split = _stored(spark, held.join(split, "doc_id"), "split")
    rest = _sharing_rare_shingles(spark, split, similarity).join(pairs, ["a", "b"], "left_anti")
    more = _stored(spark, _verified(held, rest, similarity), "links")
    if not more.isEmpty():
        classes = connected_components(spark, links.union(more))

    named = texts.select("content", F.col("t.doc_id").alias("node")).join(classes, "node", "left")
    named = named.select("content", F.coalesce("component", "node").alias("class_id"))
    # Comparing the key as a struct shuffles both sides, so that a text with very many copies can be split.
    named = named.select(F.struct("content").alias("key"), "class_id")
    rows = signed.select("doc_id", F.struct("content").alias("key"), "size").join(named, "key", "left")
    return rows.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with only the first document (by doc_id) of each near-duplicate class; columns stay as they are.

    Of rows that repeat a doc_id, one stays.
    """
    classes = _stored(spark, near_duplicates(spark, documents, similarity), "classes")
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped = classes.where("doc_id <> class_id").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once.select(documents.columns))


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, so that lost executors cost no rework."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _sign(documents: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """(doc_id, content: a 128-bit hash of all words, size: shingles with repeats, bands: bucket keys)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in text_batches(texts):
                part = texts[start:end]
                words, first_words = hashed_words(part)
                values, counts, firsts = counted_shingles(words, first_words)
                places = signatures(mix(values), counts, firsts, bands * band_rows).reshape(len(part), bands, band_rows)
                weights = mix(np.arange(1, bands * band_rows + 1, dtype=np.uint64)).reshape(bands, band_rows) | np.uint64(1)
                keys = mix((places * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)
                sizes = np.add.reduceat(np.append(counts, 0), firsts[:-1]) * (np.diff(firsts) > 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][start:end],
                        pa.array(_contents(words, first_words), pa.binary()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * bands, keys.ravel()),
                    ],
                    ["doc_id", "content", "size", "bands"],
                )

    return documents.mapInArrow(signed, "doc_id long, content binary, size long, bands array<long>")


def _contents(words: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    rank = (np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))).astype(np.uint64)
    sums = []
    for seed in (1, 2):
        order = mix(rank * np.uint64(2) + np.uint64(seed << 40)) | np.uint64(1)
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * order, dtype=np.uint64)))
        sums.append(mix(running[firsts[1:]] - running[firsts[:-1]] + np.diff(firsts).astype(np.uint64)))
    return [row.tobytes() for row in np.stack(sums, axis=1)]


def _commonness(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle, as a power of two, for each counter; shingles may share a counter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            held = batch["text"].to_pylist()
            for start, end in text_batches(held):
                values, _, _ = counted_shingles(*hashed_words(held[start:end]))
                slots, counts = np.unique(values % np.uint64(_COUNTERS), return_counts=True)
                found[slots.astype(np.int64)] += counts
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], ["slot", "texts"])

    counts = texts.select("text").mapInArrow(counted, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    common = counts.where("texts > 1").select(F.col("slot").cast("int"), F.log2("texts").cast("byte").alias("power")).toArrow()
    powers = np.zeros(_COUNTERS, np.int8)
    powers[common["slot"].to_numpy()] = common["power"].to_numpy()
    return powers


def _sharing_rare_shingles(spark: SparkSession, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (doc_id, text, component, outside) of different components that may be similar enough.

    At least one of the two is ``outside``. With the shingles of all texts in one order, rare ones first, a
    pair's first common shingle must leave enough shingles after it in both texts. So only the first fifth of
    a text's shingles (at a similarity of 0.8) can be that shingle. A repeated shingle counts as several.
    """
    powers = _commonness(texts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["text"].to_pylist()
            for start, end in text_batches(held):
                values, counts, firsts = counted_shingles(*hashed_words(held[start:end]))
                owner = np.repeat(np.repeat(np.arange(end - start), np.diff(firsts)), counts)
                repeat = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                shingle = np.repeat(values, counts)
                keys = mix(shingle | repeat.astype(np.uint64) << np.uint64(44))
                order = np.lexsort((keys, powers[(shingle % np.uint64(_COUNTERS)).astype(np.int64)], owner))
                sizes = np.bincount(owner, minlength=end - start)
                size = sizes[owner]
                left = np.cumsum(sizes)[owner] - np.arange(len(owner))
                early = left >= similarity * size - 1e-6
                rows = batch.slice(start, end - start).select(["doc_id", "component", "outside"]).take(pa.array(owner[early]))
                columns = [*rows.columns, pa.array(keys[order][early].view(np.int64)), pa.array(size[early]), pa.array(left[early])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "outside", "shingle", "size", "left"])

    schema = "doc_id long, component long, outside boolean, shingle long, size long, left long"
    rare = _stored(spark, texts.select("doc_id", "text", "component", "outside").mapInArrow(rarest, schema), "rare")
    pairs = rare.where("outside").alias("x").join(rare.alias("y"), "shingle").where("x.component <> y.component")
    pairs = pairs.where(f"least(x.left, y.left) >= {similarity / (1 + similarity)} * (x.size + y.size) - 1e-6")
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts have the wanted similarity."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lefts, rights = batch["text_a"].to_pylist(), batch["text_b"].to_pylist()
            both = [x + y for x, y in zip(lefts, rights)]
            for start, end in text_batches(both):
                close = multiset_similarity(lefts[start:end], rights[start:end]) >= similarity
                yield batch.slice(start, end - start).select(["a", "b"]).filter(pa.array(close))

    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(kept, "a long, b long")


def multiset_similarity(lefts: list[str], rights: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts (0 where both have no word)."""
    count = len(lefts)
    parts = []
    for texts in (lefts, rights):
        values, counts, firsts = counted_shingles(*hashed_words(texts))
        pair = np.repeat(np.arange(count, dtype=np.uint64), np.diff(firsts))
        parts.append((pair << np.uint64(44) | values, counts, np.bincount(pair.astype(np.int64), counts, count)))
    (left, left_counts, left_sizes), (right, right_counts, right_sizes) = parts
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    pair = (left[at_left] >> np.uint64(44)).astype(np.int64)
    common = np.bincount(pair, np.minimum(left_counts[at_left], right_counts[at_right]), count)
    return common / np.maximum(left_sizes + right_sizes - common, 1)
