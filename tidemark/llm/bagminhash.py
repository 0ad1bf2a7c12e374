"""BagMinHash signatures: equal in each place with a probability of the weighted Jaccard similarity.

Every shingle owns a random process of points over (weight, time), the same wherever the shingle
occurs. A document with a shingle ``w`` times sees the shingle's points below weight ``w``, and each
place of its signature is the earliest point dealt to that place. Weights are discretised to whole
counts. The process is hierarchical: a range of weights knows its first point, and is halved only
while that point is early enough to matter, so frequent shingles cost little more than rare ones.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.words import mix

_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)
_RANGE = np.array([0xC2B2AE3D27D4EB4F], np.uint64)
_SIBLING = np.uint64(0x165667B19E3779F9)
_MARK_BITS = np.uint64(0xFFFFFF)
_CELLS = 1 << 17


def _waits(random: np.ndarray, rate: float | np.ndarray) -> np.ndarray:
    """Exponential waiting times from the upper 40 bits of random values."""
    return -np.log(((random >> np.uint64(24)) + np.uint64(1)) * 2.0**-40) / rate


def _unit_ranges(
    keys: np.ndarray, counts: np.ndarray, limits: np.ndarray, places: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shingle, key, first point) of each unit of weight whose first point lies within its limit."""
    owner = np.arange(len(keys))
    first = mix(keys)
    found = [(owner, first, _waits(first, places))]
    # Above the first unit of weight lie the ranges [1, 2), [2, 4), [4, 8) and so on.
    start, width = 1, 1
    at = np.flatnonzero(counts > 1)
    frontier = []
    while len(at):
        random = mix(keys[at] ^ (np.uint64(start) * _RANGE))
        frontier.append((at, np.full(len(at), start), np.full(len(at), width), random, _waits(random, places * width)))
        start, width = start * 2, start * 2
        at = at[counts[at] > start]
    while frontier:
        owners, starts, widths, random, times = map(np.concatenate, zip(*frontier))
        early = times <= limits[owners]
        owners, starts, widths, random, times = (x[early] for x in (owners, starts, widths, random, times))
        unit = widths == 1
        found.append((owners[unit], random[unit], times[unit]))
        owners, starts, widths, random, times = (x[~unit] for x in (owners, starts, widths, random, times))
        if not len(owners):
            break
        # One half inherits the first point; the other's first point comes later.
        half = widths // 2
        fresh, other = mix(random + _STEP), mix(random ^ _SIBLING)
        later = times + _waits(other, places * half)
        upper = (fresh & np.uint64(1)).astype(bool)
        low = (owners, starts, half, np.where(upper, other, fresh), np.where(upper, later, times))
        high = (owners, starts + half, half, np.where(upper, fresh, other), np.where(upper, times, later))
        inside = starts + half < counts[owners]
        frontier = [low, tuple(x[inside] for x in high)]
    return tuple(map(np.concatenate, zip(*found)))


def signatures(shingles: np.ndarray, counts: np.ndarray, firsts: np.ndarray, places: int) -> np.ndarray:
    """A row of ``places`` 64-bit values for each document.

    ``shingles`` are distinct within a document and occur ``counts`` times; document ``d`` has those
    from ``firsts[d]`` to ``firsts[d + 1]``. Documents without shingles get the largest value throughout.
    """
    documents = len(firsts) - 1
    result = np.full(documents * places, 2**64 - 1, np.uint64)
    document = np.repeat(np.arange(documents), np.diff(firsts))
    weight = np.bincount(document, counts, documents)
    # All places of most documents have a point by this time; the few others get twice as long.
    limit = (np.log(places) + 5) / np.maximum(weight, 1)
    todo = np.arange(len(shingles))
    while len(todo):
        owner, keys, times = _unit_ranges(shingles[todo], counts[todo], limit[document[todo]], places)
        home = document[todo][owner]
        expected = places * limit[home]
        width = np.exp2(np.ceil(np.log2(expected + 2))).astype(np.int64)
        for size in np.unique(width):
            rows = np.flatnonzero(width == size)
            for start in range(0, len(rows), max(1, _CELLS // size)):
                part = rows[start : start + max(1, _CELLS // size)]
                _points(result, home[part], keys[part], times[part], limit, int(size), places)
        short = np.flatnonzero((result.reshape(documents, places) == 2**64 - 1).any(axis=1) & (weight > 0))
        limit[short] *= 2
        todo = np.flatnonzero(np.isin(document, short)) if len(short) else short
    return result.reshape(documents, places)


def _points(
    result: np.ndarray, home: np.ndarray, keys: np.ndarray, times: np.ndarray, limit: np.ndarray, size: int, places: int
) -> None:
    """Deal the points of unit ranges to places, ``size`` points of each at once, until all are late."""
    number = np.uint64(0)
    while len(home):
        random = mix(keys[:, None] + (np.arange(size, dtype=np.uint64) + number) * _STEP)
        gaps = _waits(random, places)
        gaps[:, 0] = times
        at = np.cumsum(gaps, axis=1)
        row, column = np.nonzero(at <= limit[home][:, None])
        random = random[row, column]
        marks = random & _MARK_BITS
        # Times order like their bits; the mark in the lowest bits tells apart points of equal time.
        value = (at[row, column].view(np.uint64) & ~_MARK_BITS) | marks
        np.minimum.at(result, home[row] * places + (marks % np.uint64(places)).astype(np.int64), value)
        # The next round starts with one more waiting time after the last point.
        number += np.uint64(size)
        more = at[:, -1] <= limit[home]
        home, keys = home[more], keys[more]
        times = at[more, -1] + _waits(mix(keys + number * _STEP), places)
