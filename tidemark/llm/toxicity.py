"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Texts and examples are vectors over the terms that tell toxic examples from others; document frequencies
are counted over all documents. Examples lie in blocks, and the index knows the largest weight of each
term in each block. A block whose best possible cosine can't reach the nearest examples found so far is
passed over, so the result is that of comparing with every example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_batches
from tidemark.llm.training import labelled_sample
from tidemark.llm.words import hashed_words

#: At most so many labelled documents serve as examples, and so many terms tell them apart.
SAMPLE_ROWS = 20_000
TERMS = 4096
NEIGHBOURS = 15
STEM_LETTERS = 5
USES = 4
BLOCK = 1024

#: Chi-square with one degree of freedom at a chance of about one in two million.
_LEAST_CHI_SQUARE = 27.0


class ExampleIndex:
    """Block-max inverted index over unit vectors of labelled examples."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, examples: int, vocabulary: int):
        """Postings (example, term, weight); examples are numbered from 0."""
        self.examples = examples
        blocks = -(-examples // BLOCK)
        self.largest = np.zeros((vocabulary, blocks))
        np.maximum.at(self.largest, (terms, rows // BLOCK), weights)
        order = np.lexsort((rows, terms, rows // BLOCK))
        self.rows, self.weights = rows[order], weights[order]
        # Where the postings of each term begin within each block.
        self.firsts = np.searchsorted((rows // BLOCK * vocabulary + terms)[order], np.arange(blocks * vocabulary + 1))
        self.vocabulary = vocabulary

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(cosines, examples) of the ``count`` nearest that share a term; ties go to smaller numbers."""
        bounds = weights @ self.largest[terms]
        best, found = np.empty(0), np.empty(0, np.int64)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == count and bounds[block] < best[-1] - 1e-12:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                start, end = self.firsts[block * self.vocabulary + term : block * self.vocabulary + term + 2]
                cosines[self.rows[start:end] % BLOCK] += weight * self.weights[start:end]
            own = np.flatnonzero(cosines > 0)
            best, found = np.append(best, cosines[own]), np.append(found, own + block * BLOCK)
            order = np.lexsort((found, -best))[:count]
            best, found = best[order], found[order]
        return best, found


class Terms:
    """The telling terms: word stems, each counted apart for its first, second and further uses in a text."""

    def __init__(self, stems: list[int], uses: list[int]):
        self.stems, rows = np.unique(np.array(stems, np.int64), return_inverse=True)
        self.places = np.full((len(self.stems), USES), -1)
        self.places[rows, np.array(uses, np.int64)] = np.arange(len(stems))
        self.count = len(stems)

    def within(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text, term) of all telling terms, by text."""
        text, stem, use = _uses(texts, self.stems)
        term = self.places[stem, use]
        return text[term >= 0], term[term >= 0]


def _uses(texts: list[str | None], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, stem, use) of the first uses of each stem in each text; with ``known`` (ascending), stems are places in it."""
    words, firsts = hashed_words(texts, STEM_LETTERS)
    stems = words.view(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    if known is not None:
        places = np.minimum(np.searchsorted(known, stems), len(known) - 1)
        held = known[places] == stems
        text, stems = text[held], places[held]
    order = np.lexsort((stems, text))
    text, stems = text[order], stems[order]
    new = np.diff(text, prepend=-1).astype(bool) | (np.diff(stems, prepend=0) != 0)
    first = np.flatnonzero(new)
    use = np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text)))
    return text[use < USES], stems[use < USES], use[use < USES]


def _telling_terms(sample: DataFrame, terms: int) -> Terms:
    """The terms whose share among toxic examples differs most surely from that among others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            text, stem, use = _uses(batch["text"].to_pylist())
            stems, place = np.unique(stem, return_inverse=True)
            place = place * USES + use
            found = np.bincount(place, minlength=len(stems) * USES)
            toxic = np.bincount(place, labels[text], len(found)).astype(np.int64)
            columns = [np.repeat(stems, USES), np.tile(np.arange(USES), len(stems)), found, toxic]
            columns = [pa.array(column[found > 0], pa.int64()) for column in columns]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "use", "n", "toxic"])

    totals = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    n, t = float(totals[0]), float(totals[1])
    if not 0 < t < n:
        return Terms([], [])
    counts = sample.mapInArrow(counted, "stem long, use long, n long, toxic long").groupBy("stem", "use")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(f"n >= 5 and n < {n}")
    chi = F.expr(f"{n}D * power(toxic - n * {t / n}D, 2) / (n * ({n}D - n) * {t / n * (1 - t / n)}D)")
    telling = counts.withColumn("chi", chi).where(F.col("chi") >= _LEAST_CHI_SQUARE)
    rows = telling.orderBy(F.desc("chi"), "stem", "use").limit(terms).select("stem", "use").collect()
    return Terms([row.stem for row in rows], [row.use for row in rows])


def _document_shares(documents: DataFrame, wanted: Terms) -> np.ndarray:
    """The share of all documents that hold each wanted term."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(wanted.count, np.int64), 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in text_batches(texts):
                held += np.bincount(wanted.within(texts[start:end])[1], minlength=wanted.count)
            rows += len(texts)
        places = np.append(np.flatnonzero(held), -1)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(np.append(held[places[:-1]], rows))], ["place", "n"])

    counts = documents.select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = {row.place: row.n for row in counts.collect()}
    return np.array([found.get(place, 0) for place in range(wanted.count)]) / max(1, found.get(-1, 0))


def predict_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, terms: int = TERMS, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """How likely each text of ``documents`` (doc_id, text) is toxic, judged by ``labels`` (doc_id, label 0 or 1).

    Returns doc_id, score and nearest, the doc_ids of the examples that decided it, nearest first. The score
    is the share of toxic ones among the nearest examples, weighted by cosine, with one further vote for
    their share among examples without any telling term. A text without such a term, null and empty ones
    included, gets that share. Without labels of both kinds every score is the share of toxic labels (0 if
    there are none). Other columns are ignored, repeated rows are scored each time, and an empty table gives
    an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sample = labelled_sample(documents, labels, sample_rows).select("doc_id", "text", F.col("label").cast("long").alias("label"))
    wanted = _telling_terms(sample, terms)

    def vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, term = wanted.within(texts)
        weight = rarity[term]
        return text, term, weight / np.sqrt(np.bincount(text, weight**2, len(texts)))[text]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, term, weight = vectors(batch["text"].to_pylist())
            firsts = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(firsts, pa.array(part)) for part in (term, weight)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *lists], ["doc_id", "label", "terms", "weights"])

    if wanted.count:
        rarity = 1 - np.log(np.maximum(_document_shares(documents, wanted), 1e-12))
        rows = sample.mapInArrow(described, "doc_id long, label long, terms array<long>, weights array<double>").collect()
        rows.sort(key=lambda row: row.doc_id)
        plain = [row.label for row in rows if not row.terms]
        rows = [row for row in rows if row.terms]
        owner = np.repeat(np.arange(len(rows)), [len(row.terms) for row in rows])
        postings = (np.concatenate([getattr(row, name) for row in rows]) for name in ("terms", "weights"))
        index = ExampleIndex(owner, *postings, len(rows), wanted.count)
        ids, votes = np.array([row.doc_id for row in rows]), np.array([row.label for row in rows])
        base = (sum(plain) + votes.mean()) / (len(plain) + 1)
    else:
        base = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, nearest = np.full(len(batch), float(base)), [[] for _ in range(len(batch))]
            texts = batch["text"].to_pylist()
            for start, end in text_batches(texts) if wanted.count else ():
                text, term, weight = vectors(texts[start:end])
                bounds = np.searchsorted(text, np.arange(end - start + 1))
                for row in np.unique(text):
                    part = slice(bounds[row], bounds[row + 1])
                    cosines, found = index.nearest(term[part], weight[part], neighbours)
                    if len(found):
                        scores[start + row] = (cosines @ votes[found] + base) / (cosines.sum() + 1)
                        nearest[start + row] = ids[found].tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(nearest, pa.list_(pa.int64()))], ["doc_id", "score", "nearest"]
            )

    return documents.mapInArrow(scored, "doc_id long, score double, nearest array<long>")
