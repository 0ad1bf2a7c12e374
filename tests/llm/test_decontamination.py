"""Benchmark passages against a search of every position."""

import random
from collections import Counter

from tidemark.llm.decontamination import contaminated, without_benchmark


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def best_similarity(text, item):
    text, item = text.lower().split(), item.lower().split()
    want, best = shingles(item), 0
    for start in range(max(1, len(text) - len(item) + 1)):
        found = shingles(text[start : start + len(item)])
        best = max(best, (found & want).total() / (found | want).total())
    return best


def test_passages_equal_those_of_a_full_search(spark, documents):
    draw = random.Random(7)
    prose = lambda n: " ".join(draw.choice(["the", "of", f"w{draw.randrange(3000)}", f"w{draw.randrange(3000)}"]) for _ in range(n))
    items = [prose(draw.randrange(5, 200)) for _ in range(12)]
    texts = [None, "", "the of the"] + [prose(200) for _ in range(3)]
    for item in items:
        words = item.split()
        changed = " ".join(["Changed", *words[1:]]) if len(words) > 20 else item.upper()
        texts += [f"{prose(draw.randrange(90))} {item} {prose(40)}", f"{prose(50)} {changed}", " ".join(words[: len(words) // 2])]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, items[0])], "item_id long, text string")
    for at_once in (20_000, 5):
        rows = contaminated(spark, documents(texts), benchmark, items_at_once=at_once).collect()
        found = {(row.doc_id, row.item_id): row.similarity for row in rows}
        want = {}
        for d, text in enumerate(texts):
            for i, item in enumerate(items):
                if text and (value := best_similarity(text, item)) >= 0.8:
                    want[d, i] = value
        assert found == want
    assert contaminated(spark, documents([]), benchmark).count() == 0
    assert contaminated(spark, documents(texts), benchmark.limit(0)).count() == 0


def test_passages_with_changed_words_inside_are_found(spark, documents):
    # Made-up words: items with one to three replaced words, a replaced run, words put in and left out, and halves swapped.
    draw = random.Random(11)
    prose = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    items, texts = [], []
    for size, places in [(49, [24]), (55, [27]), (59, [20]), (159, [40, 80, 120]), (159, range(70, 78)), (14, [0]), (15, [14])] * 12:
        item = prose(size)
        changed = [f"new{draw.randrange(10**6)}" if n in places else word for n, word in enumerate(item)]
        items.append(" ".join(item))
        texts.append(" ".join(prose(draw.randrange(60)) + changed + prose(30)))
    for change in (lambda w: w[:30] + prose(6) + w[30:], lambda w: w[:30] + w[36:], lambda w: w[50:] + w[:50]):
        item = prose(100)
        items.append(" ".join(item))
        texts.append(" ".join(prose(draw.randrange(60)) + change(item) + prose(30)))
    want = {(n, n): value for n, (text, item) in enumerate(zip(texts, items)) if (value := best_similarity(text, item)) >= 0.8}
    assert len(want) >= 84
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = contaminated(spark, documents(texts), benchmark).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in rows} == want
    kept = {row.doc_id for row in without_benchmark(spark, documents(texts), benchmark).collect()}
    assert kept == set(range(len(texts))) - {n for n, _ in want}


def test_items_of_few_words_are_found(spark, documents):
    items = ["Lone", "two words", "all three here", "now four words here", "five words are enough here", "Two  WORDS", "..."]
    texts = ["a lone text with two, words", "words two", "all three", "x all three here now four words here", "lone", None, "two words two words", "five words are"]
    rows = contaminated(spark, documents(texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    found = sorted((row.doc_id, row.item_id, row.first_word) for row in rows)
    assert found == [(0, 0, 1), (0, 1, 4), (0, 5, 4), (3, 2, 1), (3, 3, 4), (4, 0, 0), (6, 1, 0), (6, 5, 0)]
    assert {row.similarity for row in rows} == {1.0}
