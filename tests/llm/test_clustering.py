"""Clusters against a plain version, and the bounds of the apexes against true distances."""

import hashlib
import math

import numpy as np

from tidemark.llm.clustering import Simplex, cluster_vectors, nearest, possible, squares

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows, count=40, rounds=5):
    vectors = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda row: digest(f"2:{row[0]}"))[:count]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in vectors]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, m) in zip(vectors, found) if m == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    total = sum(d for d, _ in found)
    own = lambda n: sum(d for d, m in found if m == n)
    return sorted((i, n, d, own(n), total, digest(",".join(map(str, centroids[n])))) for (i, _), (d, n) in zip(vectors, found))


def test_clusters_equal_the_plain_ones(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(0, 0.15, (300, 64)) + draw.normal(0, 0.3, (6, 64))[draw.integers(0, 6, 300)]
    table[50:150] = table[3]  # a third of all rows are equal
    rows = [*enumerate(table.tolist())]
    odd = [(1000, None), (1001, [None] * 64), (1002, [math.nan] * 64), (1003, [0.1] * 63), (1004, [])]
    vectors = spark.createDataFrame([(*row, "extra") for row in [*rows, *odd]], SCHEMA).repartition(3)
    assert sorted(map(tuple, cluster_vectors(spark, vectors).collect())) == plain(rows)


def test_few_equal_or_no_vectors(spark):
    rows = [(n, [0.5] * 64) for n in range(5)] + [(9, [0.0] * 64)]
    vectors = spark.createDataFrame([(*row, "") for row in rows], SCHEMA)
    assert sorted(map(tuple, cluster_vectors(spark, vectors).collect())) == plain(rows)
    assert cluster_vectors(spark, vectors.limit(0)).collect() == []


def test_bounds_hold_and_rule_out_most_centroids():
    draw = np.random.default_rng(6)
    centres = draw.integers(-200, 200, (40, 64))
    vectors = centres[draw.integers(0, 40, 2000)] + draw.integers(-30, 30, (2000, 64))
    simplex = Simplex(np.vstack((centres[:5], centres[:5], centres[5:])))  # repeated pivots are passed over
    assert len(np.unique(simplex.pivots, axis=0)) == 24
    distances = squares(vectors, centres)
    apexes, tops = (simplex.apexes(squares(side, simplex.pivots)) for side in (vectors, centres))
    kept = possible(apexes, tops)
    assert kept[np.arange(2000), distances.argmin(axis=1)].all() and kept.mean() < 0.5
    found, least = nearest(vectors, apexes, centres, tops)
    assert (found == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
