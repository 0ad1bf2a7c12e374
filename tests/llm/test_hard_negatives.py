"""Hard negatives against a plain version over all rows."""

import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import exact_scores, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def plain(rows, anchors):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    found = []
    for anchor in anchors:
        label, vector = rows[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for negated, positive in [pair for pair in scores if rows[pair[1]][0] == label][:5]:
            fit = [(s, i) for s, i in scores if rows[i][0] != label and -80 * negated <= -100 * s <= -100 * negated][:5]
            found += [(anchor, positive, rank, i, -negated, -s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(found)


def test_scores_are_exact():
    draw = np.random.default_rng(1)
    for largest, width in ((3, 1), (160, 64), (160, 700), (2**20, 100)):
        left, right = (draw.integers(-largest, largest + 1, (count, width)) for count in (5, 7))
        assert (exact_scores(left, right) == left @ right.T).all()
    with pytest.raises(ValueError):
        exact_scores(np.full((1, 4), 2**30), np.full((1, 4), 2**30))


def test_negatives_equal_those_from_all_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_VECTORS", 70)
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(module, "_ROWS_AT_ONCE", 4)
    draw = np.random.default_rng(2)
    table = draw.normal(0.05, 0.1, (400, 24))
    table[100:230] = table[0]  # a third of all rows are equal, so ties abound
    rows = [(n, int(label), vector) for n, (label, vector) in enumerate(zip(draw.integers(0, 4, 400), table.tolist()))]
    odd = [(500, None, [0.1] * 24), (600, 1, None), (700, 1, [None] * 24), (800, 1, [math.inf] * 24), (900, 1, [0.1]), (None, 1, [0.1] * 24)]
    vectors = spark.createDataFrame([(*row, "extra") for row in [*rows, *rows[:50], *odd]], SCHEMA)
    found = hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == plain(rows, range(0, 400, 20)) and len(found) > 100


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.9], "")], SCHEMA)
    assert [tuple(row) for row in hard_negatives(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(vectors, vectors.where("vec_id = 2")).collect() == []
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).collect() == []
