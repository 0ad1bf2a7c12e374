"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

Documents are read through windows of several lengths, each moved on by a fraction of its length.
An item uses the longest windows that fit into it at any such step, and is fingerprinted at every
position, so that a passage always has a window that covers the same words as one of the item's. Of
the four 16-bit blocks of two fingerprints at most 7 bits apart, one differs by at most one bit; an
index of all such blocks therefore gives every fingerprint within that radius. A few changed words can
move a fingerprint further than that. Items are therefore also looked up by equal fingerprints of shorter
windows, which fit into the longest run of words that any similar passage leaves unchanged. Around each
candidate, every passage of the item's length is compared with the item by weighted Jaccard similarity of
five-word shingles. An item of fewer than five words is a single shingle, which a document has or hasn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_batches
from tidemark.llm.words import SHINGLE_WORDS, hashed_words, mix, shingles

SIMILARITY = 0.8
RADIUS = 7
#: Items looked for in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 20_000

_BLOCKS = 4
_WORDS_AT_ONCE = 1 << 14
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
_FLIPS = np.array([0, *(1 << bit for bit in range(16))], np.uint16)


def window_lengths(longest: int) -> list[int]:
    """Window lengths in words: each about 1.4 times the one before, up to 192."""
    lengths = [3, 4, 6]
    while lengths[-1] < min(longest, 192):
        lengths.append(round(lengths[-2] * 2))
    return [length for length in lengths if length <= longest] or lengths[:1]


def _stride(length: int) -> int:
    return max(1, length // 4)


def _longest_window(words: int) -> int:
    """The longest window that lies within any run of so many words at one of its steps, or 0."""
    return max((n for n in window_lengths(words) if n + _stride(n) - 1 <= words), default=0)


def unchanged_run(size: int, similarity: float) -> int:
    """Words that a passage at least so similar to an item of ``size`` words has in common with it in one run.

    Each break between two runs costs the item four shingles or more and adds as many to the passage, so
    similarity bounds the number of breaks. This holds as long as runs of four words don't repeat.
    """
    count = max(1, size - SHINGLE_WORDS + 1)
    lost = SHINGLE_WORDS - 1
    breaks = int((1 - similarity) * count / (lost * (1 + similarity)) + 1e-9)
    runs = (ceil(ceil(similarity * (count + lost * n) - 1e-9) / (n + 1)) for n in range(breaks + 1))
    return min(runs) + lost


def _bit_sums(words: np.ndarray) -> np.ndarray:
    """Running sums of the 64 hash bits of all pairs of neighbouring words, eight one-byte counters a number.

    Counters may overflow in the running sum, but not in the difference of two sums at most 255 apart.
    """
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    sums = np.zeros((8, len(pairs) + 1), np.uint64)
    np.cumsum(_COUNTERS[pairs.view(np.uint8).reshape(-1, 8).T], axis=1, dtype=np.uint64, out=sums[:, 1:])
    return sums


def fingerprints(sums: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """64-bit SimHash of the word pairs in windows of ``length`` words."""
    ones = (sums[:, starts + length - 1] - sums[:, starts]).T.copy().view(np.uint8)
    return np.packbits(ones > (length - 1) // 2, axis=1).view(np.uint64).ravel()


class Items:
    """Fingerprint index and shingles of a bounded number of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str], similarity: float):
        words, firsts = hashed_words(texts)
        self.ids = np.array(item_ids, np.int64)
        self.sizes = np.diff(firsts)
        self.shingles = _Counted(*shingles(words, firsts))
        # Items of one to four words by their only shingle, for each number of words.
        self.short = {}
        for size in range(1, SHINGLE_WORDS):
            owners = np.flatnonzero(self.sizes == size)
            if len(owners):
                values = self.shingles.values[self.shingles.firsts[owners]]
                order = np.argsort(values, kind="stable")
                self.short[size] = values[order], owners[order]
        self.indexes = {}
        known: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        runs: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item, (first, size) in enumerate(zip(firsts.tolist(), self.sizes.tolist())):
            if size < SHINGLE_WORDS:
                continue
            longest, shorter = _longest_window(size), _longest_window(min(size, unchanged_run(size, similarity)))
            sums = _bit_sums(words[first : first + size]) if longest else None
            for length, lists in ((longest, known), (shorter if shorter < longest else 0, runs)):
                if length:
                    offsets = np.arange(size - length + 1)
                    prints = fingerprints(sums, length, offsets)
                    lists.setdefault(length, []).append((prints, np.full(len(offsets), item), offsets))
        self.runs = {}
        for length, parts in runs.items():
            prints, items, offsets = map(np.concatenate, zip(*parts))
            order = np.argsort(prints, kind="stable")
            self.runs[length] = prints[order], items[order], offsets[order]
        for length, parts in known.items():
            prints, items, offsets = map(np.concatenate, zip(*parts))
            blocks = []
            for block in prints.view(np.uint16).reshape(-1, _BLOCKS).T:
                near = (block[:, None] ^ _FLIPS).ravel()
                order = np.argsort(near, kind="stable")
                blocks.append((np.searchsorted(near[order], np.arange((1 << 16) + 1)), order // len(_FLIPS)))
            self.indexes[length] = prints, items, offsets, blocks


class _Counted:
    """Shingles of several texts, as sorted runs of (text, shingle) with their counts."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray):
        self.sizes = np.diff(firsts)
        self.firsts, self.values = firsts, values

    def best_passage(self, text: int, other: np.ndarray, length: int) -> tuple[float, int]:
        """Similarity and place of the first best run of ``length`` shingles in ``other``."""
        own = self.values[self.firsts[text] : self.firsts[text + 1]]
        known, counts = np.unique(own, return_counts=True)
        value = np.minimum(np.searchsorted(known, other), len(known) - 1)
        at = np.flatnonzero(known[value] == other)
        at = at[np.argsort(value[at], kind="stable")]
        value = value[at]
        # A shingle counts as often as the text has it: in runs that begin after its use that many uses before.
        earlier = np.arange(len(at)) - counts[value]
        again = (earlier >= 0) & (value[earlier] == value)
        first = np.maximum(np.where(again, at[earlier] + 1, 0), at - length + 1)
        places = len(other) - length + 1
        last = np.minimum(at, places - 1)
        first, last = first[first <= last], last[first <= last]
        common = np.cumsum(np.bincount(first, minlength=places + 1) - np.bincount(last + 1, minlength=places + 1))
        best = int(np.argmax(common[:places]))
        return float(common[best] / (len(own) + length - common[best])), best


def _ranges(low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, number) of all numbers in ranges that begin at ``low`` and hold ``count`` numbers."""
    owner = np.repeat(np.arange(len(low)), count)
    return owner, np.arange(len(owner)) + np.repeat(low - np.cumsum(count) + count, count)


def _matches(words: np.ndarray, firsts: np.ndarray, items: Items, radius: int) -> np.ndarray:
    """Rows of (text, item, first word of the passage) whose fingerprints lie within the radius or share a run."""
    found = []
    ends = firsts[1:]
    for start in range(0, len(words), _WORDS_AT_ONCE):
        stop = min(len(words), start + _WORDS_AT_ONCE)
        sums = _bit_sums(words[start : stop + max([*items.indexes, *items.runs], default=0)])

        def windows(length: int, start=start, stop=stop, sums=sums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            starts = np.arange(-(-start // _stride(length)) * _stride(length), stop, _stride(length))
            text = np.searchsorted(ends, starts, side="right")
            inside = starts + length <= ends[text]
            return starts[inside], text[inside], fingerprints(sums, length, starts[inside] - start)

        for length, (prints, owners, offsets) in items.runs.items():
            starts, text, own = windows(length)
            low = np.searchsorted(prints, own)
            window, other = _ranges(low, np.searchsorted(prints, own, side="right") - low)
            found.append(np.stack((text[window], owners[other], starts[window] - offsets[other]), axis=1))
        for length, (prints, owners, offsets, blocks) in items.indexes.items():
            starts, text, own = windows(length)
            for number, (bounds, order) in enumerate(blocks):
                block = own.view(np.uint16).reshape(-1, _BLOCKS)[:, number].astype(np.int64)
                low, count = bounds[block], bounds[block + 1] - bounds[block]
                window, place = _ranges(low, count)
                other = order[place]
                near = np.bitwise_count(own[window] ^ prints[other]) <= radius
                window, other = window[near], other[near]
                found.append(np.stack((text[window], owners[other], starts[window] - offsets[other]), axis=1))
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)


def _short_matches(words: np.ndarray, firsts: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(text, item, first word) of the items of fewer than five words, at their first place in each text."""
    for size, (known, owners) in items.short.items():
        values, bounds = shingles(words, firsts, size)
        low = np.searchsorted(known, values)
        at, other = _ranges(low, np.searchsorted(known, values, side="right") - low)
        text = np.searchsorted(bounds, at, side="right") - 1
        _, first = np.unique(np.stack((text, other)), axis=1, return_index=True)
        yield from zip(text[first].tolist(), owners[other[first]].tolist(), (at - bounds[text])[first].tolist())


def contaminated(
    spark: SparkSession,
    documents: DataFrame,
    benchmark: DataFrame,
    similarity: float = SIMILARITY,
    radius: int = RADIUS,
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of ``benchmark`` (item_id, text).

    Returns a row for each such document and item: doc_id, item_id, similarity of the best passage
    and first_word, its position in the document. Documents without a passage give no row. An item of fewer
    than five words matches where all its words follow each other. Null texts and items without a word match
    nothing; repeated rows match each time, repeated items once for each item_id. Other columns of both tables are ignored.

    Items are read in blocks of bounded size, and each block is looked for in one pass over all documents.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    schema = "doc_id long, item_id long, similarity double, first_word long"
    result = spark.createDataFrame([], schema)
    for shared in _item_blocks(spark, benchmark, items_at_once):

        def passages(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, found in _searched(batches, shared, similarity, radius):
                rows, items, similarities, starts = zip(*found) if found else ([], [], [], [])
                columns = [pa.array(items, pa.int64()), pa.array(similarities, pa.float64()), pa.array(starts, pa.int64())]
                doc_ids = batch["doc_id"].take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "item_id", "similarity", "first_word"])

        result = result.union(documents.mapInArrow(passages, schema))
    return result


def without_benchmark(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS
) -> DataFrame:
    """The rows of ``documents`` that hold no passage of ``benchmark``, as :func:`contaminated` finds them."""
    schema = documents.schema
    for shared in _item_blocks(spark, benchmark, ITEMS_AT_ONCE):

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, found in _searched(batches, shared, similarity, radius):
                keep = np.ones(len(batch), bool)
                keep[[row[0] for row in found]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, schema)
    return documents


def _item_blocks(spark: SparkSession, benchmark: DataFrame, items_at_once: int) -> Iterator[Broadcast]:
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    rows = items.where("item_id is not null and text is not null").distinct().toLocalIterator(prefetchPartitions=True)
    while block := list(islice(rows, items_at_once)):
        yield spark.sparkContext.broadcast(([row.item_id for row in block], [row.text for row in block]))


def _searched(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, similarity: float, radius: int
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, float, int]]]]:
    """Parts of the batches with their passages: (row, item_id, similarity, first word)."""
    items = Items(*shared.value, similarity)
    for batch in batches:
        texts = [text or "" for text in batch["text"].to_pylist()]
        for start, end in text_batches(texts):
            yield batch.slice(start, end - start), _verified(texts[start:end], items, similarity, radius)


def _verified(texts: list[str], items: Items, similarity: float, radius: int) -> list[tuple[int, int, float, int]]:
    """(text, item_id, similarity, first word) of the best passage of each item in each text."""
    words, firsts = hashed_words(texts)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    searched = (-1, -1, 0)
    for text, item, at in _matches(words, firsts, items, radius).tolist():
        size, key = int(items.sizes[item]), (text, int(items.ids[item]))
        low, high = int(firsts[text]), int(firsts[text + 1])
        if high - low < SHINGLE_WORDS or best.get(key, (0.0, 0))[0] == 1:
            continue
        # Words put in, left out or moved shift the passage against the run that was found, but they overlap.
        last = max(low, high - size)
        # Reading on a little further saves a search of its own for each of many neighbouring candidates.
        first, final, further = (min(max(place, low), last) for place in (at - size, at + size, at + 2 * size))
        if searched[:2] == (text, item):
            if final <= searched[2]:
                continue
            first = max(first, searched[2] + 1)
        final = further
        searched = text, item, final
        part = words[first : min(final + size, high)]
        length = min(size, high - low) - SHINGLE_WORDS + 1
        value, place = items.shingles.best_passage(item, shingles(part, np.array([0, len(part)]))[0], length)
        if value >= similarity:
            best[key] = max(best.get(key, (0.0, -high)), (value, low - first - place))
    for text, item, start in _short_matches(words, firsts, items):
        key = text, int(items.ids[item])
        best[key] = max(best.get(key, (0.0, 0)), (1.0, -start))
    return [(text, item, value, -start) for (text, item), (value, start) in sorted(best.items())]
