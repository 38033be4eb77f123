"""Compaction policy: select which appended loads to merge so that small files do not accumulate."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

TARGET_FILE_BYTES = 128 * 2**20
MIN_LOADS_PER_COMPACTION = 8


def select_loads_to_compact(
    sizes: Mapping[str, int], at_least: int = MIN_LOADS_PER_COMPACTION
) -> list[str]:
    """Return the smallest loads of a partition to compact, or an empty list if fewer than ``at_least`` qualify.

    ``sizes`` maps each load to its size in bytes. Loads that have reached the target file size are never compacted.
    A smaller load is included only if the merged result is at least twice its size. Each row is therefore rewritten
    a logarithmic number of times, and a large load is not rewritten just to absorb a few small ones.
    """
    candidates = sorted(
        (load for load, size in sizes.items() if size < TARGET_FILE_BYTES),
        key=sizes.__getitem__,
    )
    running_totals = accumulate(sizes[load] for load in candidates)
    cutoffs = [
        n
        for n, (load, total) in enumerate(zip(candidates, running_totals), 1)
        if 2 * sizes[load] <= total
    ]
    return candidates[: cutoffs[-1]] if cutoffs and cutoffs[-1] >= at_least else []
