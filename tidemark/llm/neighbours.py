"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. Vectors are dealt to shards; each shard posts its
vectors in one inverted file per pivot, with the pivot's rank, and ranks them for a query by the footrule
distance between the two orders. The best of these are compared by exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

PIVOTS = 256
ORDERED_PIVOTS = 64
#: The share of each shard's vectors that are compared exactly, and the number compared at least.
RERANKED_SHARE = 0.15
LEAST_RERANKED = 200
SHARD_VECTORS = 2048
QUERIES_AT_ONCE = 4096


class PermutationIndex:
    """Inverted files over one shard. Equal vectors are posted once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, count: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        self.vectors, self.pivots = vectors[first], pivots
        members = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[members], np.arange(len(first) + 1))
        # A query takes at most ``count`` of equal vectors, and never itself.
        self.members = [ids[members[a : min(a + count + 1, b)]] for a, b in zip(starts, starts[1:])]
        ranks = nearest_pivots(self.vectors, pivots)
        self.depth = ranks.shape[1]
        flat = np.argsort(ranks.ravel(), kind="stable")
        bounds = np.searchsorted(ranks.ravel()[flat], np.arange(len(pivots) + 1))
        rows, places = np.divmod(flat, self.depth)
        self.posted = [(rows[a:b], places[a:b]) for a, b in zip(bounds, bounds[1:])]

    def candidates(self, query_pivots: np.ndarray, wanted: int) -> np.ndarray:
        """The vectors of least footrule distance; a pivot outside an order counts as just behind its end."""
        # That distance is a constant less twice this sum over the pivots that both orders have.
        shared = np.zeros(len(self.vectors), np.int64)
        for place, pivot in enumerate(query_pivots):
            rows, places = self.posted[pivot]
            shared[rows] += self.depth - np.maximum(places, place)
        if wanted >= len(shared):
            return np.arange(len(shared))
        return np.argpartition(-shared, wanted)[:wanted]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, share: float, least: int) -> list[tuple]:
        """(query_id, vec_id, distance) of the nearest found for each query."""
        found, wanted = [], max(least, int(share * len(self.vectors)))
        for query_id, query, own in zip(query_ids.tolist(), queries, nearest_pivots(queries, self.pivots)):
            rows = self.candidates(own, wanted)
            distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            limit = np.partition(distances, count)[count] if len(rows) > count else np.inf
            near = [
                (distance, vec_id)
                for row, distance in zip(rows[distances <= limit].tolist(), distances[distances <= limit].tolist())
                for vec_id in self.members[row].tolist()
                if vec_id != query_id
            ]
            found += [(query_id, vec_id, distance) for distance, vec_id in sorted(near)[:count]]
        return found


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its nearest pivots, in order."""
    squares = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(squares, axis=1, kind="stable")[:, : min(ORDERED_PIVOTS, len(pivots))]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10, share: float = RERANKED_SHARE) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by Euclidean distance; both tables have vec_id and embedding.

    Returns query_id, rank from 1, vec_id and score (the exact distance on the original vectors), ties to the
    smaller vec_id. A query isn't its own neighbour. Null and zero vectors, those with null or non-finite
    components, and those of another length than most take no part. Repeated rows count once. If fewer
    vectors are left, all are returned; an empty table gives an empty result.
    """
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    clean = lambda rows: rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(usable)
    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes
    vectors, queries = (rows.where(F.size("embedding") == size) for rows in (vectors, queries))
    picked = vectors.orderBy(F.xxhash64("embedding"), "vec_id").limit(2 * PIVOTS).collect()
    pivots = np.unique(np.array([row.embedding for row in picked]), axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:PIVOTS]]

    # Every block of queries meets every shard, both of bounded size.
    shards, blocks = -(-total // SHARD_VECTORS), -(-queries.count() // QUERIES_AT_ONCE)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int")
    left = vectors.select("vec_id", "embedding", dealt(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("vec_id", "embedding", every(shards).alias("shard"), dealt(blocks).alias("block"))

    def searched(index: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(index) and len(asked):
            (ids, table), (query_ids, wanted) = map(_unique, (index, asked))
            found = PermutationIndex(ids, table, pivots, count)
            rows = found.search(query_ids, wanted, count, share, LEAST_RERANKED)
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
    found = found.applyInArrow(searched, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _unique(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    flat = pa.concat_arrays([chunk.flatten() for chunk in rows["embedding"].chunks]).to_numpy()
    return ids, flat.reshape(len(rows), -1)[first]
