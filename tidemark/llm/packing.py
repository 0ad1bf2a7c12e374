"""Packing documents into training sequences of several context sizes.

Every document is routed to the smallest context size (tier) that holds it; longer ones first give
off whole windows of the longest size. Each tier is then packed longest first, and gaps in its
windows are filled with documents of the shorter tiers, cut only where nothing fits whole. Sequences
are dealt to step groups of about equal token counts.

Tasks pack the rows they read, so nothing is shuffled; what the last window of a task cannot fill is
split into shorter windows, each exactly full. Ids of sequences depend only on how the input is
split into tasks, so a task that runs again gives the same rows.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from heapq import heapify, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokens import text_batches, tokenizer

TIERS = (4096, 2048, 1024, 512, 256)
STEP_TOKENS = 64 * 4096

_PACKED = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A run of one document's ids. Pieces sort by length; document and start make the order total."""

    length: int
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            self._replace(length=length, ids=self.ids[:length]),
            self._replace(length=self.length - length, start=self.start + length, ids=self.ids[length:]),
        )


def _key(piece: Piece) -> tuple[int, int, int]:
    return piece[:3]


def pack(pieces: Iterable[Piece], tiers: tuple[int, ...], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Fill windows of the given sizes (longest first) exactly; returns them and the pieces left over.

    With ``last`` nothing is left over: the rest goes to windows whose sizes are powers of two.
    """
    longest, windows, waiting = tiers[0], [], []
    for piece in pieces:
        while piece.length >= longest:
            head, piece = piece.cut(longest)
            windows.append([head])
        if piece.length:
            waiting.append(piece)
    waiting.sort(key=_key)
    left = sum(piece.length for piece in waiting)
    while left:
        # The tier of the longest waiting document, or a smaller window if too little is left for it.
        wanted = min(size for size in tiers if size >= waiting[-1].length)
        size = wanted if wanted <= left else max((s for s in tiers if s <= left), default=0)
        if not last and left < longest:
            break
        size = size or 1 << (left.bit_length() - 1)
        gap, window = size, []
        while gap:
            at = bisect_right(waiting, gap, key=lambda piece: piece.length)
            if at:
                piece = waiting.pop(at - 1)
            else:
                piece, rest = waiting.pop(0).cut(gap)
                insort(waiting, rest, key=_key)
            window.append(piece)
            gap -= piece.length
        windows.append(window)
        left -= size
    return windows, waiting


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A step number for each sequence, so that steps hold about equal numbers of tokens."""
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    heapify(steps)
    groups = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: -sizes[at]):
        tokens, step = steps[0]
        groups[at] = step
        heapreplace(steps, (tokens + sizes[at], step))
    return groups


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack all ids of ``documents`` (doc_id, text; other columns are ignored) into sequences.

    ``vocabulary`` is a ``tokenizers`` file that drops white space; ``end_id`` follows each document.
    ``tiers`` are the context sizes, longest first, each a power of two.

    Returns a row for each piece: doc_id; start (the document's ids before it); ids (unsigned 32-bit
    little-endian integers); doc_tokens; sequence_id; offset in the sequence; tier (the sequence's
    size); step_id. A null or empty text is a document of its end id alone. An empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary, keeps_spaces=False)
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0
        waiting: list[Piece] = []

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            sizes = [sum(piece.length for piece in window) for window in windows]
            groups = step_groups(sizes, step_tokens)
            out = []
            for window, size, group in zip(windows, sizes, groups, strict=True):
                offset = 0
                for length, doc_id, start, doc_tokens, ids in window:
                    out.append((doc_id, start, ids.tobytes(), doc_tokens, base + sequences, offset, size, base + steps + group))
                    offset += length
                sequences += 1
            steps += max(groups) + 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _PACKED.types)], schema=_PACKED)

        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for start, end in text_batches(texts):
                ids, firsts = encoder.encode(texts[start:end], end_id)
                ids = ids.astype("<u4", copy=False)
                for doc_id, first, stop in zip(doc_ids[start:end], firsts.tolist(), firsts[1:].tolist()):
                    waiting.append(Piece(stop - first, doc_id, 0, stop - first, ids[first:stop]))
                windows, waiting = pack(waiting, tiers, last=False)
                waiting = [piece._replace(ids=piece.ids.copy()) for piece in waiting]  # lets go of the batch
                if windows:
                    yield rows(windows)
        if waiting:
            yield rows(pack(waiting, tiers, last=True)[0])

    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, tier int, step_id long"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, schema)
