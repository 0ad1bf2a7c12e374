"""Near-duplicate classes against all pairs, and signatures against true similarity."""

import random
from collections import Counter

import numpy as np

from tidemark.llm.bagminhash import signatures
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.words import mix


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes_by_all_pairs(texts):
    found, of = [shingles(text) for text in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = (found[a] | found[b]).total()
            if both and (found[a] & found[b]).total() >= 0.8 * both:
                old, new = max(of[a], of[b]), min(of[a], of[b])
                of = [new if x == old else x for x in of]
    return dict(enumerate(of))


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    draw = np.random.default_rng(3)
    keys = mix(np.arange(1, 301, dtype=np.uint64))
    for most in (2, 6, 40):
        left, right = draw.integers(1, most, 200), draw.integers(1, most, 200)
        found = signatures(
            np.concatenate((keys[:200], keys[60:260])), np.concatenate((left, right)), np.array([0, 200, 400]), 2048
        )
        a, b = np.zeros(300), np.zeros(300)
        a[:200], b[60:260] = left, right
        assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.045


def test_classes_equal_those_from_all_pairs(spark, documents):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(900)}"
    texts = [None, "", "!!! ...", "short text", "Short, text!", "x " * 3000, "x " * 2900]
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(8, 300))]
        for _ in range(draw.randrange(1, 7)):  # a chain: each copy changes the one before
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 60)):
                base[draw.randrange(len(base))] = word()
    texts += texts[8:11] + [" ".join(word() for _ in range(40)) for _ in range(40)]
    found = {row.doc_id: row.class_id for row in near_duplicates(spark, documents(texts)).collect()}
    assert found == classes_by_all_pairs(texts)


def test_a_large_group_of_near_copies_is_one_class(spark, documents):
    base = [f"word{n}" for n in range(120)]
    texts = [" ".join([*base[:n], f"odd{n}", *base[n + 1 :]]) for n in range(120)] * 2
    assert {row.class_id for row in near_duplicates(spark, documents(texts)).collect()} == {0}


def test_a_group_with_close_and_distant_copies(spark, documents):
    draw = random.Random(8)
    texts = []
    for n in range(150):
        words = [f"word{n}" for n in range(120)]
        for place in draw.sample(range(120), draw.randrange(1, 9)):
            words[place] = f"odd{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    found = {row.doc_id: row.class_id for row in near_duplicates(spark, documents(texts)).collect()}
    assert found == classes_by_all_pairs(texts) and len(set(found.values())) > 20


def test_an_empty_table_gives_no_rows(spark, documents):
    assert near_duplicates(spark, documents([])).collect() == []
