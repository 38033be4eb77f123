"""Periodic run detection using overlapping or adjacent maximal pairs.

A maximal pair is two occurrences of a substring whose preceding symbols differ and whose following symbols differ.
If their distance is at most their length, together they form a periodic interval, with that distance as a period,
that cannot be extended in either direction. Pairs are enumerated bottom-up on the LCP-interval tree (Abouelhoda,
Kurtz and Ohlebusch, 2004), and only those within that distance bound are visited (Brodal et al., 1999).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from zonewise.llm.text import run_start_mask, mask_to_ranges

_BEFORE_START, _AFTER_END = -1, -2


class Run(NamedTuple):
    """A run of ``length`` symbols beginning at ``start``, with smallest period ``period``."""

    start: int
    length: int
    period: int


def find_runs(symbols: np.ndarray, min_length: int) -> list[Run]:
    """Return the runs spanning at least two periods and ``min_length`` symbols, sorted by start and period.

    Symbols must be integers in ``[0, len(symbols))``. A run is found once for each multiple of its smallest period
    that fits in it twice, always with the same bounds, so its period is the minimum distance for those bounds.
    """
    periods: dict[tuple[int, int], int] = {}
    for first, second, length in find_gapless_maximal_pairs(symbols, min_length):
        span, distance = (first, second - first + length), second - first
        periods[span] = min(distance, periods.get(span, distance))
    runs = (Run(*span, period) for span, period in periods.items())
    return sorted(runs, key=lambda run: (run.start, run.period))


def find_gapless_maximal_pairs(
    symbols: np.ndarray, min_span: int
) -> Iterator[tuple[int, int, int]]:
    """Yield both start positions and the length of each gapless maximal pair spanning at least ``min_span``."""
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    left_symbols = [_BEFORE_START, *symbols.tolist()]
    # A gapless pair is at least half as long as its span, so shallower tree nodes can be skipped.
    for first, count in zip(*mask_to_ranges(2 * lcp >= min_span)):
        depths = [*lcp[first : first + count].tolist(), 0]
        ancestors: list[tuple[int, _LeafLists]] = []
        for position, next_depth in zip(
            suffixes[first - 1 : first + count].tolist(), depths
        ):
            child = _LeafLists(position, left_symbols[position])
            while ancestors and ancestors[-1][0] >= next_depth:
                depth, siblings = ancestors.pop()
                smaller, child = (
                    (child, siblings)
                    if len(child.starts) < len(siblings.starts)
                    else (siblings, child)
                )
                yield from child.pairs_with(smaller, depth, min_span)
                child.absorb(smaller)
            ancestors.append((next_depth, child))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        keys = ranks * (len(ranks) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        is_new_key = run_start_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order], prefix_length = np.cumsum(is_new_key), 2 * prefix_length


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor (Kasai et al., 2001)."""
    predecessors = np.full(len(suffixes), len(suffixes))
    predecessors[suffixes[1:]] = suffixes[:-1]
    text = [*symbols.tolist(), _AFTER_END]
    lengths = []
    length = 0
    for position, predecessor in enumerate(predecessors.tolist()):
        while text[position + length] == text[predecessor + length]:
            length += 1
        lengths.append(length)
        length -= length > 0
    return np.array(lengths, np.int64)[suffixes]


class _LeafLists:
    """Sorted start positions of the suffixes under a node, both as a single list and grouped by left symbol."""

    __slots__ = ("classes", "starts")

    def __init__(self, start: int, left_symbol: int):
        self.starts = [start]
        self.classes = {left_symbol: [start]}

    def pairs_with(
        self, other: _LeafLists, depth: int, min_span: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield gapless pairs with a sibling's leaves. These diverge after ``depth`` symbols, so are right-maximal."""
        for left_symbol, starts in other.classes.items():
            class_starts = self.classes.get(left_symbol, ())
            for start in starts:
                low = bisect_left(self.starts, start - depth)
                high = bisect_right(self.starts, start + depth)
                for match_start in self._outside_class(class_starts, low, high):
                    if abs(match_start - start) + depth >= min_span:
                        yield min(start, match_start), max(start, match_start), depth

    def absorb(self, other: _LeafLists) -> None:
        """Merge a sibling's leaves into these lists."""
        for left_symbol, starts in other.classes.items():
            class_starts = self.classes.setdefault(left_symbol, [])
            for start in starts:
                insort(class_starts, start)
                insort(self.starts, start)

    def _outside_class(
        self, class_starts: Sequence[int], low: int, high: int
    ) -> list[int]:
        """Return ``starts[low:high]`` minus ``class_starts``, using counts to skip ranges entirely in the class."""
        if low == high:
            return []
        num_in_class = bisect_right(class_starts, self.starts[high - 1]) - bisect_left(
            class_starts, self.starts[low]
        )
        if num_in_class == high - low:
            return []
        if not num_in_class:
            return self.starts[low:high]
        middle = (low + high) // 2
        return self._outside_class(class_starts, low, middle) + self._outside_class(
            class_starts, middle, high
        )
