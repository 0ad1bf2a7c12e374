"""Classifiers on held-out rows of small made-up corpora."""

import random

import numpy as np
import pytest

from tidemark.llm.byte_models import predict_language, predict_quality, with_known_language
from tidemark.llm.toxicity import ExampleIndex, predict_toxicity
from tidemark.llm.training import text_passages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ein", "ung", "der"]}
ODD = [None, "", "12 34 !! ½ ²", "ka " * 40_000]


def prose(draw, language, words=60):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(words))


def corpus(spark, texts):
    return spark.createDataFrame([(n, text, None, "x") for n, text in enumerate(texts)], "doc_id long, text string, lang string, score string")


def labels(spark, values):
    kind = "string" if isinstance(values[0], str) else "int"
    return spark.createDataFrame([*enumerate(values)], f"doc_id long, label {kind}")


def test_languages_and_odd_texts(spark):
    draw = random.Random(1)
    truth = ["aa", "bb"] * 100
    texts = [prose(draw, language) for language in truth]
    documents = corpus(spark, texts + ODD)
    rows = {row.doc_id: row for row in predict_language(documents, labels(spark, truth[:120])).collect()}
    assert np.mean([rows[n].lang_pred == truth[n] for n in range(120, 200)]) > 0.97
    assert [rows[n].lang_pred for n in range(200, 204)] == ["und", "und", "und", "aa"]
    assert {row.lang_pred for row in predict_language(documents, labels(spark, truth).limit(0)).collect()} == {"und"}
    declared = documents.join(labels(spark, truth[:120]), "doc_id", "left").withColumn("lang", documents.lang).select("doc_id", "text", "label", "score")
    kept = with_known_language(declared.withColumnRenamed("label", "lang")).collect()
    assert len(kept) >= 200 and {row.doc_id for row in kept}.isdisjoint({200, 201, 202}) and {row.lang for row in kept} == {"aa", "bb"}
    assert with_known_language(documents.limit(0)).count() == 0


def test_a_rare_language_is_learned(spark):
    draw = random.Random(4)
    truth = ["bb" if n % 100 == 7 else "aa" for n in range(2000)]
    documents = corpus(spark, [prose(draw, language, 30) for language in truth])
    found = predict_language(documents, labels(spark, truth[:1000]), sample_rows=40).where("doc_id >= 1000").collect()
    assert np.mean([row.lang_pred == "bb" for row in found if truth[row.doc_id] == "bb"]) >= 0.9


def test_learning_sees_whole_texts(spark):
    texts = ["abcdefghij" * 3, "xy", "", None, "0123456789" * 50]
    sample = corpus(spark, texts).join(labels(spark, [1, 0, 1, 0, 1]), "doc_id")
    (first, *_), short, empty, long = [passages for passages, _ in text_passages(sample, 10, 4)]
    assert first == "abcdefghij" and short == ["xy"] and empty == [""]
    assert len(long) == 4 and long[0].startswith("0") and long[-1].endswith("9")
    whole = text_passages(sample, 10, 50)
    assert "".join(whole[0][0]) == texts[0] and "".join(whole[3][0]) == texts[4]


def test_quality(spark):
    draw = random.Random(2)
    truth = [n % 3 and 1 for n in range(240)]
    texts = [text if good else text.upper().replace(" ", "!! ") for good in truth for text in [prose(draw, "aa")]]
    documents = corpus(spark, texts + ODD)
    rows = {row.doc_id: row.score for row in predict_quality(documents, labels(spark, truth[:160])).collect()}
    assert np.mean([(rows[n] >= 0.5) == truth[n] for n in range(160, 240)]) > 0.97
    assert len(rows) == 244 and all(0 <= score <= 1 for score in rows.values())
    assert {row.score for row in predict_quality(documents, labels(spark, [1, 1])).collect()} == {1.0}


def test_toxicity(spark):
    draw = random.Random(3)
    truth = [int(n % 4 == 0) for n in range(400)]
    texts = [prose(draw, "bb") + draw.choice([" foo bar bar", " bar baz qux foo"]) * toxic for toxic in truth]
    documents = corpus(spark, texts + ODD)
    rows = {row.doc_id: row for row in predict_toxicity(documents, labels(spark, truth[:300])).collect()}
    assert all((rows[n].score >= 0.5) == truth[n] for n in range(300, 400))
    assert all(truth[near] for near in rows[396].nearest) and rows[396].nearest
    assert all(rows[n].score < 0.2 for n in range(400, 404))
    assert {row.score for row in predict_toxicity(documents, labels(spark, [0]).limit(0)).collect()} == {0.0}


def test_a_toxic_word_in_few_of_many_labelled_texts_counts(spark):
    # Made-up texts: one word marks the eight toxic ones among 19,000, none of them among the first 8,000 by hash.
    truth = [int(n % 2500 == 49) for n in range(19_000)]
    documents = corpus(spark, ["ka lo foo" if toxic else "ka lo mi" for toxic in truth] + ["lo foo", "lo mi"])
    scores = {row.doc_id: row.score for row in predict_toxicity(documents, labels(spark, truth)).where("doc_id >= 19000").collect()}
    assert scores[19_000] > 0.5 > scores[19_001]


def test_the_index_gives_the_nearest_of_all_examples():
    draw = np.random.default_rng(5)
    table = draw.random((700, 30)) * (draw.random((700, 30)) < 0.1)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    rows, terms = np.nonzero(table)
    index = ExampleIndex(rows, terms, table[rows, terms], len(table), 30)
    for _ in range(50):
        query = draw.random(30) * (draw.random(30) < 0.2)
        held = np.flatnonzero(query)
        cosines, _ = index.nearest(held, query[held], 9)
        want = np.sort(table @ query)[::-1][:9]
        assert cosines == pytest.approx(want[want > 0])
