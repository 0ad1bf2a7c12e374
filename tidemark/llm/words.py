"""Words and word shingles of many texts at once, as 64-bit numbers.

A word is a run of letters and digits, compared without case. Whole batches are hashed with array
operations over bounded windows of text, so a very long document needs no more working memory
than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np

SHINGLE_WORDS = 5

_WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C15


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(code).isalnum() for code in range(0x110000)), bool, 0x110000)


@cache
def _powers(count: int, base: int) -> np.ndarray:
    factors = np.full(count, base & (2**64 - 1), np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hashed_words(texts: Iterable[str | None], letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (plus the end).

    With ``letters``, words are cut to their first letters, a stemmer for any language. A null text has
    no words.
    """
    lowered = [(text or "").lower() for text in texts]
    lengths = np.fromiter((len(text) + 1 for text in lowered), np.int64, len(lowered))
    first_characters = np.concatenate(([0], np.cumsum(lengths)))
    joined = "\n".join(lowered) + "\n"
    known = _word_characters()
    hashes, positions = [], []
    at, size = 0, _WINDOW
    while at < len(joined):
        codes = np.frombuffer(joined[at : at + size].encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = known[codes]
        if inside[-1]:
            # The window ends within a word: leave that word to the next window.
            gaps = np.flatnonzero(~inside)
            if not len(gaps):
                size *= 2
                continue
            codes, inside = codes[: gaps[-1] + 1], inside[: gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        if letters:
            ends = np.minimum(ends, starts + letters)
        if len(starts):
            # A polynomial hash of each word from one running sum over the window.
            forward = _powers(size, _BASE)
            backward = _powers(size, pow(_BASE, -1, 2**64))
            sums = np.cumsum(codes.astype(np.uint64) * forward[: len(codes)], dtype=np.uint64)
            before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
            hashes.append(mix((sums[ends - 1] - before) * backward[starts]))
            positions.append(starts + at)
        at += len(codes)
        size = _WINDOW
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(lowered) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), first_characters)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's first index (plus the end).

    A text of fewer words, but at least one, has a single shingle made of all its words.
    """
    counts = np.diff(firsts)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    rolled = np.zeros(len(words), np.uint64)
    for step, factor in enumerate(_powers(size + 1, 0xD6E8FEB86659FD93)[1:]):
        part = padded[step : step + len(words)]
        if step:
            # Short texts must not take in words of the text that follows.
            left = np.repeat(firsts[1:], counts) - np.arange(len(words))
            part = np.where(left > step, part, np.uint64(0))
        rolled += part * factor
    kept = np.minimum(np.maximum(counts - size + 1, 1), counts)
    rank = np.arange(len(words)) - np.repeat(firsts[:-1], counts)
    return mix(rolled[rank < np.repeat(kept, counts)]), np.concatenate(([0], np.cumsum(kept)))


def counted_shingles(
    words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, how often each occurs, and each text's first index.

    Shingles are 44-bit hashes here, so that one sort of plain numbers groups them by text (at most a
    million texts at once).
    """
    values, firsts = shingles(words, firsts, size)
    text = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = np.sort(text << np.uint64(44) | values >> np.uint64(20))
    edges = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(edges, append=len(keys))
    distinct = keys[edges]
    bounds = np.arange(len(firsts), dtype=np.uint64) << np.uint64(44)
    return distinct & np.uint64((1 << 44) - 1), counts, np.searchsorted(distinct, bounds)
