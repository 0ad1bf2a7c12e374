"""Text classifiers on the byte network: the language of a text, and its quality."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.byte_network import ByteNetwork, windows
from tidemark.llm.tokens import text_batches
from tidemark.llm.training import balanced_sample, text_passages

#: At most so many labelled documents are learned from.
SAMPLE_ROWS = 8000
#: Passages learned from in one text; they cover most texts whole and are spread over longer ones.
PASSAGES = 16
LANGUAGE_WINDOW = 192
QUALITY_WINDOW = 384
OVERLAP = 8
UNDETERMINED = "und"

# Also matches fractions and raised digits, so a find is checked again.
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


class TextClassifier:
    """A byte network with the names of its classes; texts are scored over windows that cover them whole.

    It learns from (passages, class) of each text, by what the windows of a text say together.
    """

    def __init__(self, sample: list[tuple[list[str], object]], window: int):
        self.window = window
        self.names = sorted({label for _, label in sample})
        self.network = ByteNetwork(max(1, len(self.names)))
        if len(self.names) > 1:
            codes, passage = windows([passage for passages, _ in sample for passage in passages], window, window)
            text = np.repeat(np.arange(len(sample)), [len(passages) for passages, _ in sample])[passage]
            self.network.fit(codes, text, np.array([self.names.index(label) for _, label in sample]))

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text: the geometric mean of its windows' class probabilities, scaled to sum to one."""
        codes, text = windows(texts, self.window, self.window - OVERLAP)
        logs = np.log(self.network.probabilities(codes) + 1e-6)
        sums = np.stack([np.bincount(text, column, len(texts)) for column in logs.T], axis=1)
        means = np.exp(sums / np.bincount(text, minlength=len(texts))[:, None])
        return means / means.sum(axis=1, keepdims=True)


def predict_language(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The language of each text of ``documents`` (doc_id, text), learned from ``labels`` (doc_id, label).

    Returns doc_id, lang_pred (one of the labels) and score, its probability. A text that is null or has no
    letter gets ``und`` with score 0, and so does every text when nothing is labelled. Other columns are
    ignored; repeated rows are scored each time; an empty table gives an empty result.
    """
    return _scored(documents, _language_model(documents, labels, sample_rows), {"lang_pred": "string", "score": "double"})


def with_known_language(documents: DataFrame, least_score: float = 0.5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` whose language can be told with a probability of at least ``least_score``.

    Learns from the rows with a declared ``lang`` and fills it in where it is null; nothing else changes. If no
    row declares a language, no language can be told and no row is left.
    """
    predict = _language_model(documents, documents.select("doc_id", F.col("lang").alias("label")), sample_rows)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch["text"].to_pylist(), batch.schema.get_field_index("lang")
            for start, end in text_batches(texts):
                languages, scores = predict(texts[start:end])
                part = batch.slice(start, end - start)
                part = part.set_column(at, part.schema.field(at), pc.coalesce(part["lang"], languages.cast(part["lang"].type)))
                keep = pc.and_(pc.greater_equal(scores, least_score), pc.not_equal(languages, UNDETERMINED))
                yield part.filter(keep)

    return documents.mapInArrow(known, documents.schema)


def _fitted(documents: DataFrame, labels: DataFrame, sample_rows: int, window: int) -> TextClassifier:
    return TextClassifier(text_passages(balanced_sample(documents, labels, sample_rows), window, PASSAGES), window)


def _language_model(documents: DataFrame, labels: DataFrame, sample_rows: int) -> Callable[[list[str | None]], list[pa.Array]]:
    model = _fitted(documents, labels, sample_rows, LANGUAGE_WINDOW)

    def predicted(texts: list[str | None]) -> list[pa.Array]:
        found = model.probabilities(texts)
        known = np.array([bool(model.names) and has_letter(text) for text in texts], bool)
        best = found.argmax(axis=1)
        names = [str(model.names[at]) if sure else UNDETERMINED for at, sure in zip(best, known)]
        return [pa.array(names, pa.string()), pa.array(np.where(known, found.max(axis=1), 0.0).astype(float))]

    return predicted


def predict_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The probability that each text of ``documents`` is good, learned from ``labels`` (doc_id, label 0 or 1).

    Returns doc_id and score. Null texts are scored as empty ones. When all labels are the same, or there is
    none, every score is that label, or one half. Other columns are ignored; repeated rows are scored each
    time; an empty table gives an empty result.
    """
    model = _fitted(documents, labels, sample_rows, QUALITY_WINDOW)
    only = {0: 0.5, 1: float((model.names or [0])[0])}

    def predicted(texts: list[str | None]) -> list[pa.Array]:
        if len(model.names) < 2:
            return [pa.array([only[len(model.names)]] * len(texts), pa.float64())]
        return [pa.array(model.probabilities(texts)[:, model.names.index(1)].astype(float))]

    return _scored(documents, predicted, {"score": "double"})


def _scored(documents: DataFrame, predict, columns: dict[str, str]) -> DataFrame:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in text_batches(texts):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], *predict(texts[start:end])], ["doc_id", *columns])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(scored, ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in columns.items())]))
