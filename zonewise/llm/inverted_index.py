"""T-occurrence search over one shard's posting lists using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

# Cost of a binary search probe relative to merging. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to the sorted ids of the sets that contain it. The indexed sets must be non-empty."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles, list_ids, list_lengths = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._starts = np.append(0, np.cumsum(list_lengths))
        # Store all posting lists contiguously in one sorted array so that a single call can probe many of them.
        self._entries = np.sort(
            list_ids * len(shingle_sets)
            + np.repeat(np.arange(len(shingle_sets)), self._sizes)
        )
        self._holders = memoryview(self._entries % len(shingle_sets))
        self._parity_bits = 64 * math.ceil(self._sizes.mean() / 16)
        self._parities = np.stack([self._parity(shingles) for shingles in shingle_sets])

    def similar(
        self, query: np.ndarray, min_percent: int, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the ids of candidate sets whose Jaccard similarity with ``query`` is at least ``min_percent``, in order.

        ``candidate_mask`` selects the sets to search. It is narrowed in place, and the caller may narrow it further
        between results.
        """
        min_overlap = -(
            -min_percent * (self._sizes + len(query)) // (100 + min_percent)
        )
        positions = np.searchsorted(self._shingles, query)
        list_ids = positions[self._shingles.take(positions, mode="clip") == query]
        candidate_mask &= min_overlap <= np.minimum(self._sizes, len(list_ids))
        hamming_distances = np.bitwise_count(
            self._parities[candidate_mask] ^ self._parity(query)
        ).sum(axis=1, dtype=np.int64)
        candidate_mask[np.flatnonzero(candidate_mask)] = (
            hamming_distances
            <= self._sizes[candidate_mask]
            + len(query)
            - 2 * min_overlap[candidate_mask]
        )
        if not candidate_mask.any():
            return

        threshold = int(min_overlap[candidate_mask].min())
        list_lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        num_long_lists = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(list_lengths.max()) + 1)),
        )
        long_lists, short_lists = np.split(
            list_ids[np.argsort(-list_lengths, kind="stable")], [num_long_lists]
        )
        for set_id, count in self._merge(
            short_lists, threshold - num_long_lists, candidate_mask
        ):
            if (
                count + num_long_lists >= min_overlap[set_id]
                and count + self._probe(long_lists, set_id) >= min_overlap[set_id]
            ):
                yield set_id

    def _merge(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge posting lists, yielding ``(set_id, count)`` for each candidate in at least ``threshold`` of them."""
        postings, heap, target_id = self._holders, [], 0
        cursors = [
            (0, start, end)
            for start, end in zip(
                self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
            )
        ]
        while candidate_mask[target_id:].any():
            target_id += int(candidate_mask[target_id:].argmax())
            for _, offset, end in cursors:
                offset = bisect_left(postings, target_id, offset, end)
                if offset < end:
                    heappush(heap, (postings[offset], offset, end))
            if len(heap) < threshold:
                return
            set_id, cursors = heap[0][0], []
            while heap and heap[0][0] == set_id:
                cursors.append(heappop(heap))
            if len(cursors) >= threshold:
                if candidate_mask[set_id]:
                    yield set_id, len(cursors)
                target_id = set_id + 1
            else:
                # Skip ahead: no set id below the head of the threshold-th list can appear in enough lists.
                cursors += [heappop(heap) for _ in range(threshold - 1 - len(cursors))]
                target_id = heap[0][0]

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count how many of the given posting lists contain ``set_id``, using binary search."""
        search_keys = list_ids * len(self._sizes) + set_id
        return int(
            np.count_nonzero(
                self._entries.take(
                    np.searchsorted(self._entries, search_keys), mode="clip"
                )
                == search_keys
            )
        )

    def _parity(self, shingles: np.ndarray) -> np.ndarray:
        """Build a bitmap in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        counts = np.bincount(shingles % self._parity_bits, minlength=self._parity_bits)
        return np.packbits(counts & 1).view(np.uint64)
