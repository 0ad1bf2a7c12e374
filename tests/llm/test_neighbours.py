"""Neighbours found by permutations against all distances."""

import numpy as np

from tidemark.llm import neighbours
from tidemark.llm.neighbours import nearest_neighbours


def exact(ids, table, query, count):
    distances = np.sqrt(((table - table[ids.index(query)]) ** 2).sum(axis=1))
    return sorted((d, i) for d, i in zip(distances.tolist(), ids) if i != query)[:count]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_RERANKED", 50)
    table = np.random.default_rng(4).standard_normal((6000, 24)).round(3)
    table[3000:5000] = table[0]  # a third of all rows are equal
    ids = [n * 10 for n in range(len(table))]
    odd = [(7, None), (8, [0.0] * 24), (9, [float("nan")] * 24), (11, [None] * 24), (12, [1.0])]
    vectors = spark.createDataFrame([*zip(ids, table.tolist()), *odd, (0, table[0].tolist())], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(vectors, vectors.where("vec_id % 600 = 0 or vec_id in (7, 8, 9, 11, 12)")).collect()
    hits = total = 0
    for query in range(0, 60_000, 600):
        found = sorted((row.rank, row.score, row.vec_id) for row in rows if row.query_id == query)
        want = exact(ids, table, query, 10)
        assert [rank for rank, *_ in found] == list(range(1, 11))
        assert [pair[1:] for pair in found] == sorted(pair[1:] for pair in found)
        hits += len({vec_id for *_, vec_id in found} & {vec_id for _, vec_id in want})
        total += 10
    assert hits >= 0.9 * total and len(rows) == total


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [3.0]), (3, [3.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(vectors, vectors.where("vec_id = 1")).collect()
    assert [tuple(row) for row in rows] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
