"""Token ids of many texts, exactly as the ``tokenizers`` library gives them for each whole text.

Both supported kinds of vocabulary split a text at white space before anything else, so the ids of a
text are those of its white-space pieces in order. Each distinct piece of a task is tokenised once.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

# Unicode white space, which Python's \s exceeds by four control characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A run of plain letters before an ASCII sign is a piece too: vocabularies always split there, and
# words recur more often than words with their punctuation.
_SIGN = r"!-/:-@\[-`{-~"
_PIECES = re.compile(f" ?[A-Za-z]+(?=[{_SIGN}])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WORDS = re.compile(f"[A-Za-z]+(?=[{_SIGN}])|[^{_SPACE}]+")
_MOST_PIECES = 350_000


class PieceTokenizer:
    """Turns texts into ids; remembers a bounded number of pieces between calls."""

    def __init__(self, vocabulary: str, keeps_spaces: bool):
        """``keeps_spaces``: whether white space has ids of its own, as in byte-level vocabularies."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._split = (_PIECES if keeps_spaces else _WORDS).findall
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._firsts = np.zeros(1, np.int64)

    def encode(self, texts: Iterable[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, ``end_id`` after each text, and each text's first index (plus the end)."""
        if len(self._numbers) > _MOST_PIECES:
            self._forget()
        numbers = self._numbers
        known = len(numbers)
        pieces = [self._split(text) if text else [] for text in texts]
        for found in pieces:
            for piece in set(found).difference(numbers):
                numbers[piece] = len(numbers)
        if len(numbers) > known:
            new = list(numbers)[known:]
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(sizes.sum()))
            self._ids = np.concatenate((self._ids, flat))
            self._firsts = np.concatenate((self._firsts, self._firsts[-1] + np.cumsum(sizes)))
        lengths, parts = np.empty(len(pieces), np.int64), []
        for row, found in enumerate(pieces):
            at = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
            firsts = self._firsts[at]
            sizes = self._firsts[at + 1] - firsts
            total = int(sizes.sum())
            steps = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(total)
            parts += (self._ids[steps], np.array([end_id], np.uint32))
            lengths[row] = total + 1
        flat = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        return flat, np.concatenate(([0], np.cumsum(lengths)))


@cache
def tokenizer(vocabulary: str, keeps_spaces: bool) -> PieceTokenizer:
    """One tokenizer for each vocabulary and Python worker."""
    return PieceTokenizer(vocabulary, keeps_spaces)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())


def text_batches(texts: list[str | None], most_characters: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_characters`` at most, or a single longer text."""
    start = size = 0
    for row, text in enumerate(texts):
        length = len(text or "")
        if row > start and size + length > most_characters:
            yield start, row
            start, size = row, 0
        size += length
    if start < len(texts):
        yield start, len(texts)
