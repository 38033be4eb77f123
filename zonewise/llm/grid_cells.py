"""Exact nearest-neighbour search in a codebook, pruning candidates by each point's coarse grid cell."""

from __future__ import annotations

import numpy as np

_CACHE_BYTES = 2**22
_TERMS_PER_BATCH = 2**16


class CellSearch:
    """Nearest-neighbour search over the integer rows of ``entries``.

    An entry is dominated in a cell if its minimum distance to the cell's bounding box exceeds another entry's maximum
    distance. It can then never be nearest in that cell, even in a tie. Each cell's remaining candidates are cached
    in a fixed-size hash table, where a new cell evicts the old one in its slot. The table stores the cell
    coordinates, so a hash collision only causes a cache miss.

    The cell ``side`` length defaults to half the entries' standard deviation. It affects only performance.
    """

    def __init__(self, entries: np.ndarray, side: int | None = None):
        self._entries = entries
        self._side = side or max(1, round(np.sqrt(entries.var(axis=0).mean()) / 2))
        num_entries, num_dims = entries.shape
        num_slots = max(1, _CACHE_BYTES // (8 * num_dims + num_entries))
        self._cells = np.zeros((num_slots, num_dims), np.int64)
        self._candidates = np.zeros((num_slots, num_entries), bool)
        self._in_use = np.zeros(num_slots, bool)
        self._multipliers = np.random.default_rng(0).integers(
            2**64, size=num_dims, dtype=np.uint64
        ) | np.uint64(1)
        self.cells_bounded = self.distances_computed = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and squared distance to each integer point's nearest entry. Ties go to the lowest index."""
        nearest_indices, min_distances = np.empty((2, len(points)), np.int64)
        batch_size = max(1, _TERMS_PER_BATCH // self._entries.size)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            candidate_mask = self._candidates_of(points[batch] // self._side)
            point_indices, entry_indices = np.nonzero(candidate_mask)
            distances = np.full(candidate_mask.shape, np.iinfo(np.int64).max)
            distances[candidate_mask] = _squared_norms(
                points[batch].take(point_indices, axis=0)
                - self._entries.take(entry_indices, axis=0)
            )
            nearest_indices[batch], min_distances[batch] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
            self.distances_computed += len(point_indices)
        return nearest_indices, min_distances

    def _candidates_of(self, cells: np.ndarray) -> np.ndarray:
        slots = (
            cells.astype(np.uint64) @ self._multipliers >> np.uint64(32)
        ) % np.uint64(len(self._cells))
        candidates = np.empty((len(cells), len(self._entries)), bool)
        pending = np.arange(len(cells))
        while True:
            is_cached = self._in_use[slots[pending]] & (
                self._cells[slots[pending]] == cells[pending]
            ).all(axis=1)
            candidates[pending[is_cached]] = self._candidates[slots[pending[is_cached]]]
            if is_cached.all():
                return candidates
            pending = pending[~is_cached]
            target_slots, first_indices = np.unique(slots[pending], return_index=True)
            self._cells[target_slots], self._in_use[target_slots] = (
                cells[pending[first_indices]],
                True,
            )
            self._candidates[target_slots] = self._undominated(
                self._cells[target_slots]
            )

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.cells_bounded += len(cells)
        lower_offsets = cells[:, None] * self._side - self._entries
        # Signed per-axis distance from each entry to the bounding box; negative inside the box.
        axis_distances = np.maximum(lower_offsets, -lower_offsets - (self._side - 1))
        min_distances = _squared_norms(np.maximum(axis_distances, 0))
        max_distances = _squared_norms(axis_distances + (self._side - 1))
        return min_distances <= max_distances.min(axis=1, keepdims=True)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
