"""Clusters of integer vectors around moving centroids, with exact distances.

Each vector's distances to a few pivots are turned into the coordinates of the apex that it forms over the
simplex of the pivots. The distance of two apexes is a lower bound of the distance of their vectors, and with one
apex mirrored it is an upper bound. Centroids whose lower bound exceeds the least upper bound can't be nearest;
the others are compared by exact integer distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
SCALE = 256
PIVOTS = 24
#: Squares and sums of larger components might not fit into 64 bits.
LARGEST_COMPONENT = 2**26
_ROWS_AT_ONCE = 2048


class Simplex:
    """A simplex of pivots, held by coordinates that follow from their distances alone."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        """Takes the first ``most`` candidates that lie clearly outside the flat of those before."""
        self.pivots, self.vertices = candidates[:1], np.zeros((1, 0))
        least = 1e-3 * max(1, squares(candidates, candidates[:1]).max())
        for candidate in candidates[1:]:
            if len(self.pivots) == most:
                break
            apex = self.apexes(squares(candidate[None], self.pivots))[0]
            if apex[-1] ** 2 > least:
                self.pivots = np.vstack((self.pivots, candidate))
                self.vertices = np.vstack((np.pad(self.vertices, ((0, 0), (0, 1))), apex))

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Apex coordinates, the height last, from squared distances to all pivots."""
        first, base = distances[:, :1], self.vertices[1:]
        sides = (first + (base**2).sum(axis=1) - distances[:, 1:]) / 2
        flat = np.linalg.solve(base, sides.T).T if len(base) else sides
        height = np.sqrt(np.maximum(first[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack((flat, height))


def squares(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two integer matrices."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be nearest to each vector, by the apexes of both."""
    sizes, others = (apexes**2).sum(axis=1), (centroids**2).sum(axis=1)
    lower = sizes[:, None] + others - 2 * apexes @ centroids.T
    upper = lower + 4 * np.outer(apexes[:, -1], centroids[:, -1])
    rounding = 1e-5 * (1 + sizes + others.max())
    return lower <= (upper.min(axis=1) + rounding)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
    rows, numbers = np.nonzero(possible(apexes, tops))
    exact = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    exact[rows, numbers] = ((vectors[rows] - centroids[numbers]) ** 2).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(vectors)), found]


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = 2
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (vec_id, embedding; other columns are ignored).

    Vectors with exactly ``width`` components, none null or non-finite, are kept; a component x counts as
    floor(256 * x). The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round
    assigns every vector to its nearest centroid and moves the centroids to the floored means; a centroid without
    vectors stays. Then vectors are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster and
    over all) and centroid_sha256 (of the centroid's components, joined by commas). Every row counts, also one that
    repeats a vec_id; rows without a vec_id start no cluster unless there are too few others. With fewer vectors than
    ``clusters``, each starts a cluster. An empty table gives an empty result. Components beyond 2**26 raise an error.
    """
    kept = F.expr(f"size(embedding) = {width} and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(kept)
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("components"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "components").limit(clusters).collect()
    if not first:
        schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema)
    centroids = np.array([row.components for row in first], np.int64)
    simplex = Simplex(centroids)
    rows = stored(spark, _with_apexes(rows, simplex), "apexes")
    for _ in range(rounds):
        centroids = _moved(rows, centroids, simplex)

    assigned = stored(spark, _assigned(rows, centroids, simplex), "assigned")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(number, total, sum(inertia.values()), digest(centroids[number])) for number, total in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = assigned.join(F.broadcast(facts), "cluster")  # at most one row for each centroid
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _with_apexes(rows: DataFrame, simplex: Simplex) -> DataFrame:
    """Adds each vector's apex, which all rounds use."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                vectors = _matrix(part["components"])
                if np.abs(vectors).max() > LARGEST_COMPONENT:
                    raise ValueError("a component is too large for exact distances")
                apexes = simplex.apexes(squares(vectors, simplex.pivots))
                offsets = np.arange(len(part) + 1, dtype=np.int32) * apexes.shape[1]
                columns = [part["vec_id"], part["components"], pa.ListArray.from_arrays(offsets, apexes.ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "components", "apex"])

    return rows.mapInArrow(added, "vec_id long, components array<long>, apex array<double>")


def _parts(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, simplex: Simplex) -> Iterator[tuple]:
    """A few rows at a time: their ids, vectors, nearest centroids and squared distances."""
    tops = simplex.apexes(squares(centroids, simplex.pivots))
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            part = batch.slice(at, _ROWS_AT_ONCE)
            vectors = _matrix(part["components"])
            yield part["vec_id"], vectors, *nearest(vectors, _matrix(part["apex"]), centroids, tops)


def _assigned(rows: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distances in _parts(batches, centroids, simplex):
            columns = [ids, pa.array(found.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _moved(rows: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round. Tasks add up their vectors, so only sums for each centroid are shuffled."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, found, _ in _parts(batches, centroids, simplex):
            np.add.at(sums, found, vectors)
            counts += np.bincount(found, minlength=len(counts))
        numbers = np.repeat(np.arange(len(counts)), sums.shape[1])
        places = np.tile(np.arange(sums.shape[1]), len(counts))
        columns = [numbers, places, sums.ravel(), counts[numbers]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "sum", "count"])

    parts = rows.mapInArrow(summed, "cluster long, place long, sum long, count long")
    totals = parts.groupBy("cluster", "place").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
    moved = centroids.copy()
    for row in totals.where("count > 0").collect():  # one row for each component of each centroid
        moved[row.cluster, row.place] = row["sum"] // row["count"]
    return moved
