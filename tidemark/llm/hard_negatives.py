"""Hard negatives: rows of another label that are nearly as close to an anchor as one of its own label.

Scores are inner products of integer vectors. They are computed exactly with fast single-precision matrix
products: the matrices are reduced modulo several small primes, so that no sum exceeds what a float32 holds
exactly, and the signed scores are put together again by the Chinese remainder theorem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Sums of this many products of residues below 512 stay within the 24 bits of a float32.
COLUMNS_AT_ONCE = 64
PRIMES = [n for n in range(1023, 500, -2) if all(n % k for k in range(3, 32, 2))]
LARGEST_SCORE = 2**50
SHARD_VECTORS = 8192
ANCHORS_AT_ONCE = 4096
_ROWS_AT_ONCE = 256


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The inner products of all rows of two int64 matrices."""
    longest = [float(np.sqrt((side.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)) for side in (left, right)]
    reach = longest[0] * longest[1]
    if reach > LARGEST_SCORE:
        raise ValueError("the vectors are too long: their scores exceed 2**50")
    scores, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        residues = np.zeros(scores.shape, np.int64)
        for at in range(0, left.shape[1], COLUMNS_AT_ONCE):
            a, b = (_residues(side[:, at : at + COLUMNS_AT_ONCE], prime) for side in (left, right))
            residues += (a @ b.T).astype(np.int64)
        scores += (residues - scores) % prime * pow(product, -1, prime) % prime * product
        product *= prime
        if product > 2 * reach + 2:
            break
    return np.where(scores > product // 2, scores - product, scores)


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -prime/2 to prime/2."""
    return ((values + prime // 2) % prime - prime // 2).astype(np.float32)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels within a window.

    Both tables have vec_id, label (a whole number) and embedding; ``anchors`` are rows of ``vectors``. A component
    x counts as floor(256 * x). Higher scores come first, ties by smaller vec_id. An anchor's positives are its first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels are returned whose
    score is between ``window[0]`` and ``window[1]`` percent of the positive's.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score. Rows with a null
    vec_id, label or vector, with a null or non-finite component, or of another length than most take no part. Rows
    that repeat a vec_id count once. An anchor without positives or a positive without negatives gives no row, and an
    empty table gives an empty result. Scores beyond 2**50 raise an error.
    """
    vectors, anchors = (_usable(rows) for rows in (vectors, anchors))
    sizes = vectors.groupBy(F.size("components").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    vectors, anchors = (rows.where(F.size("components") == size) for rows in (vectors, anchors))

    # Every block of anchors meets every shard of vectors; both are of bounded size.
    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    left = vectors.select("*", dealt(shards).alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")

    def met(asked: DataFrame, pick: Callable, schema: str) -> DataFrame:
        right = asked.select("*", every(shards).alias("shard"), dealt(blocks).alias("block")).groupBy("shard", "block")
        names = [field.split()[0] for field in schema.split(", ")]

        def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
            rows = list(pick(shard, block)) if len(shard) and len(block) else []
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.table([pa.array(column, pa.int64()) for column in columns], names)

        return left.cogroup(right).applyInArrow(searched, schema)

    first = lambda rows, count, *keys, by: rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{by}_score"), f"{by}_id"))
    ).where(F.col("rank") <= count)
    own = met(anchors, lambda *sides: _own_label(*sides, positives), "anchor_id long, positive_id long, positive_score long")
    own = first(own, positives, "anchor_id", by="positive").groupBy(F.col("anchor_id").alias("vec_id"))
    own = own.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = anchors.dropDuplicates(["vec_id"]).join(own, "vec_id")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = met(asked, lambda *sides: _other_labels(*sides, negatives, window), schema)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return first(found, negatives, "anchor_id", "positive_id", by="negative").select(columns)


def _usable(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where("vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    return rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("components"))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows in order of vec_id, each once: their places, ids, labels and vectors."""
    ids, places = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    flat = pa.concat_arrays([chunk.flatten() for chunk in rows["components"].chunks]).to_numpy()
    return places, ids, rows["label"].to_numpy()[places], flat.reshape(len(rows), -1)[places]


def _scored(shard: pa.Table, block: pa.Table) -> Iterator[tuple]:
    """For each anchor its place, id and label, with the ids, labels and scores of all vectors of the shard."""
    _, ids, labels, vectors = _columns(shard)
    places, anchors, own, wanted = _columns(block)
    for at in range(0, len(anchors), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        for row in zip(places[part].tolist(), anchors[part].tolist(), own[part].tolist(), exact_scores(wanted[part], vectors)):
            yield *row[:3], ids, labels, row[3]


def _own_label(shard: pa.Table, block: pa.Table, count: int) -> Iterator[tuple]:
    for _, anchor, label, ids, labels, scores in _scored(shard, block):
        rows = np.flatnonzero((labels == label) & (ids != anchor))
        rows = rows[np.argsort(-scores[rows], kind="stable")[:count]]
        yield from zip([anchor] * len(rows), ids[rows].tolist(), scores[rows].tolist())


def _other_labels(shard: pa.Table, block: pa.Table, count: int, window: tuple[int, int]) -> Iterator[tuple]:
    low, high = window
    positives = block["positives"]
    for place, anchor, label, ids, labels, scores in _scored(shard, block):
        rows = np.flatnonzero(labels != label)
        rows = rows[np.argsort(-scores[rows], kind="stable")]
        ascending = -100 * scores[rows]
        for positive in positives[place].as_py():
            score = positive["positive_score"]
            start = np.searchsorted(ascending, -high * score)
            end = min(start + count, np.searchsorted(ascending, -low * score, "right"))
            for row in rows[start:end].tolist():
                yield anchor, positive["positive_id"], int(ids[row]), score, int(scores[row])
