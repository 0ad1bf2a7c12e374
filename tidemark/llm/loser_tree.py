"""Merging of many sorted runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order; equal items come in the order of their runs.

    A tree keeps the loser of each comparison, so that the next item costs one comparison a level.
    """
    sources = [iter(run) for run in runs]
    heads: list[tuple | None] = [next(source, None) for source in sources]
    size = len(sources)
    if not size:
        return

    def beats(a: int, b: int) -> bool:
        if a < 0 or b < 0:  # a place that no run has reached yet
            return a < 0
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers = [-1] * size

    def replay(run: int) -> int:
        at = (run + size) // 2
        while at:
            if beats(losers[at], run):
                losers[at], run = run, losers[at]
            at //= 2
        return run

    winner = -1
    for run in range(size):
        winner = replay(run)
    while winner >= 0 and (item := heads[winner]) is not None:
        yield item
        heads[winner] = next(sources[winner], None)
        winner = replay(winner)
