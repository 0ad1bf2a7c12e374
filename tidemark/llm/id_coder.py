"""Range coding of token ids with mixed predictions, many blocks at once.

An id is predicted in three ways: by the id that last followed the same two ids, by the one that last
followed the same id, and by how often each id occurs in the segment. Each of the first two gets a share
of the range that adapts to how often such a prediction has held lately; the frequencies share the rest.

A segment is cut into blocks of equal length. Every block starts with a fresh model and a fresh coder and
has a checksum, so blocks can be read alone, and all blocks of a segment advance together, one id of each
at a time, in array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048

_MAGIC = b"IDS1"
_TOTAL_BITS = 22
_TOTAL = 1 << _TOTAL_BITS
_LEAST = 16  # the least frequency of an id: the two predictions leave a sixteenth of the range at least
_SLOTS = 1 << 11
_MOST = _TOTAL * 3 // 4  # the largest and smallest share of the range that a prediction can get
_FEWEST = _TOTAL >> 10
_LOW = (1 << 32) - 1
_STATE = (1 << 48) - 1


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least ``_LEAST`` that add up to the total, in proportion to the counts."""
    found = _LEAST + counts * (_TOTAL - _LEAST * len(counts)) // max(1, int(counts.sum()))
    if len(found):
        found[counts.argmax()] += _TOTAL - found.sum()
    return found


class _Mixer:
    """Predictions for the next id of every block. Ids are places in the segment's list of distinct ids."""

    def __init__(self, blocks: int, starts: np.ndarray):
        self.starts = starts
        self.lanes = np.arange(blocks)
        # A slot holds a predicted id and, in its lowest three bits, how well it has held.
        self.slots = [np.zeros(blocks * _SLOTS, np.int32) for _ in range(2)]
        self.shares = [np.tile(np.arange(8) * (_TOTAL // 16) + _TOTAL // 64, blocks) for _ in range(2)]
        self.one = np.zeros(blocks, np.int64)
        self.two = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        pair, single = (self.one * 40503 + self.two * 30011) >> 3, self.one * 40503 >> 5
        self.at = [self.lanes * _SLOTS + (key & (_SLOTS - 1)) for key in (pair, single)]
        held = [slots[at] for slots, at in zip(self.slots, self.at)]
        self.guess, self.trust = [slot >> 3 for slot in held], [slot & 7 for slot in held]
        self.kind = [self.lanes * 8 + trust for trust in self.trust]
        self.first = self.shares[0][self.kind[0]]
        second = self.shares[1][self.kind[1]] * (_TOTAL - self.first) >> _TOTAL_BITS
        self.taken = self.first + np.where(self.guess[0] == self.guess[1], 0, second)
        self.rest = _TOTAL - self.taken

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the range that codes these ids."""
        low = self.taken + (self.starts[ids] * self.rest >> _TOTAL_BITS)
        high = self.taken + (self.starts[ids + 1] * self.rest >> _TOTAL_BITS)
        first, second = ids == self.guess[0], ids == self.guess[1]
        low, high = np.where(second, self.first, low), np.where(second, self.taken, high)
        return np.where(first, 0, low), np.where(first, self.first, high)

    def find(self, target: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The ids whose ranges hold the targets; ``places`` has the id at each point of the total."""
        point = ((np.maximum(target - self.taken, 0) + 1 << _TOTAL_BITS) + self.rest - 1) // self.rest - 1
        ids = np.where(target < self.taken, self.guess[1], places[point])
        return np.where(target < self.first, self.guess[0], ids)

    def learn(self, ids: np.ndarray) -> None:
        for order in range(2):
            hit, trust = ids == self.guess[order], self.trust[order]
            shares, kind = self.shares[order], self.kind[order]
            share = shares[kind]
            shares[kind] = share + ((np.where(hit, _MOST, _FEWEST) - share) >> 5)
            kept = hit | (trust > 1)
            level = np.where(hit, np.minimum(trust + 1, 7), trust >> 1)
            self.slots[order][self.at[order]] = np.where(kept, self.guess[order], ids) << 3 | np.where(kept, level, 1)
        self.two, self.one = self.one, ids


def encode(ids: np.ndarray) -> bytes:
    """A segment of ids below 65,536, as bytes."""
    counts = np.bincount(ids, minlength=1 << 16)
    distinct = np.flatnonzero(counts)
    codes, counts = (np.cumsum(counts > 0) - 1)[ids], counts[distinct]
    blocks = -(-len(ids) // BLOCK_IDS)
    table = np.zeros((blocks, BLOCK_IDS), np.int64)
    table.ravel()[: len(ids)] = codes
    mixer = _Mixer(blocks, np.concatenate(([0], np.cumsum(_frequencies(counts)))))
    low, span = np.zeros(blocks, np.int64), np.full(blocks, _STATE, np.int64)
    words, sizes = np.zeros((blocks, BLOCK_IDS * 2 + 3), "<u2"), np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(table.T) if blocks else ():
        mixer.predict()
        start, end = mixer.interval(column)
        unit = span >> _TOTAL_BITS
        low += unit * start
        span = unit * (end - start)
        rows = np.flatnonzero(span <= _LOW)
        while len(rows):
            own, width = _settled(low[rows], span[rows])
            words[rows, sizes[rows]] = own >> 32
            sizes[rows] += 1
            low[rows], span[rows] = (own & _LOW) << 16, width << 16
            rows = rows[width << 16 <= _LOW]
        mixer.learn(column)
    for shift in (32, 16, 0):
        words[np.arange(blocks), sizes] = low >> shift & 0xFFFF
        sizes += 1
    raw = ids.astype("<u4", copy=False)
    sums = [zlib.crc32(raw[at : at + BLOCK_IDS].tobytes()) for at in range(0, len(ids), BLOCK_IDS)]
    model = zlib.compress(np.stack((distinct, counts)).astype("<u4").tobytes(), 1)
    head = _MAGIC + struct.pack("<III", len(ids), len(distinct), len(model))
    index = sizes.astype("<u4").tobytes() + np.array(sums, "<u4").tobytes()
    return head + model + index + words[np.arange(words.shape[1]) < sizes[:, None]].tobytes()


def _settled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shorten ranges that cross a multiple of 2**32, so that their upper bits are known and no carry can follow."""
    room = (_LOW + 1) - (low & _LOW)
    return low, np.minimum(span, room)


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment; raises ValueError if a block doesn't match its checksum."""
    if data[:4] != _MAGIC:
        raise ValueError("not a segment of coded ids")
    count, kinds, model_size = struct.unpack_from("<III", data, 4)
    at = 16 + model_size
    distinct, counts = np.frombuffer(zlib.decompress(data[16:at]), "<u4").reshape(2, kinds)
    blocks = -(-count // BLOCK_IDS)
    sizes = np.frombuffer(data, "<u4", blocks, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", blocks, at + 4 * blocks)
    words = np.concatenate((np.frombuffer(data, "<u2", offset=at + 8 * blocks), np.zeros(1, "<u2"))).astype(np.int64)
    frequencies = _frequencies(counts.astype(np.int64))
    places = np.repeat(np.arange(kinds), frequencies).astype(np.int32)
    mixer = _Mixer(blocks, np.concatenate(([0], np.cumsum(frequencies))))
    at = np.cumsum(sizes) - sizes
    code = (words[at] << 32 | words[at + 1] << 16 | words[at + 2]) if blocks else at
    at, end = at + 3, len(words) - 1
    # The code is kept relative to the lower end of the range; the end itself tells where ranges were cut.
    low, span = np.zeros(blocks, np.int64), np.full(blocks, _STATE, np.int64)
    table = np.zeros((BLOCK_IDS, blocks), np.int64)
    for column in table if blocks else ():
        mixer.predict()
        unit = span >> _TOTAL_BITS
        column[:] = mixer.find(np.minimum((code - low) // unit, _TOTAL - 1), places)
        start, stop = mixer.interval(column)
        low += unit * start
        span = unit * (stop - start)
        rows = np.flatnonzero(span <= _LOW)
        while len(rows):
            own, width = _settled(low[rows], span[rows])
            code[rows] = (code[rows] & _LOW) << 16 | words[np.minimum(at[rows], end)]
            at[rows] += 1
            low[rows], span[rows] = (own & _LOW) << 16, width << 16
            rows = rows[width << 16 <= _LOW]
        mixer.learn(column)
    ids = distinct[table.T.ravel()[:count]].astype("<u4")
    for block, expected in enumerate(sums.tolist()):
        if zlib.crc32(ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].tobytes()) != expected:
            raise ValueError(f"block {block} is damaged")
    return ids
