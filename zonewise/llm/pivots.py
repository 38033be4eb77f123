"""Represent vectors as permutations of a fixed set of pivots, ordered by distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonewise.llm.vectors import longest, to_matrix

# Points on the sphere are quantized to multiples of 1 / _RESOLUTION. Their products are then exact in double
# precision, so every task computes the same pivot order regardless of batching.
_RESOLUTION = 2**24
_PRODUCTS_PER_BATCH = 2**20
_PIVOT_BITS = 15


class Pivots:
    """A pivot set made of the first ``count`` distinct vectors in a sample.

    Maximum inner product search is reduced to nearest neighbour search following Bachrach et al. (2014). Indexed
    vectors are scaled by a common factor and mapped onto the unit sphere by adding one component, which is zero
    for queries.
    """

    def __init__(self, sample: pa.ChunkedArray, count: int):
        self._width = longest(sample)
        vectors = to_matrix(sample, self._width)
        vectors = vectors[
            np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:count]
        ]
        self._scale = np.linalg.norm(vectors, axis=1).max(initial=0)
        self._points = self._on_sphere(vectors, self._scale)
        self._offsets = (self._points**2).sum(axis=1) / 2
        self.batch_rows = max(1, _PRODUCTS_PER_BATCH // max(1, len(vectors)))

    def __len__(self) -> int:
        return len(self._points)

    def permutations(self, vectors: pa.Array, prefix_length: int) -> np.ndarray:
        """Return the ``prefix_length`` nearest pivots of each vector to be indexed, nearest first."""
        return _sorted_pivot_ids(
            np.partition(self._keys(vectors, self._scale), prefix_length - 1, axis=1)[
                :, :prefix_length
            ]
        )

    def query_ranks(self, queries: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the distance rank of each pivot (rows) for each query (columns)."""
        permutations = _sorted_pivot_ids(self._keys(queries, np.finfo(float).tiny))
        ranks = np.empty((len(self), len(queries)), np.int16)
        np.put_along_axis(
            ranks.T, permutations, np.arange(len(self), dtype=np.int16), axis=1
        )
        return ranks

    def _keys(self, vectors: pa.Array | pa.ChunkedArray, scale: float) -> np.ndarray:
        """Return an int64 sort key per vector and pivot: distance / 4 in the high bits, pivot id in the low bits."""
        distances = (
            self._offsets
            - self._on_sphere(to_matrix(vectors, self._width), scale) @ self._points.T
        )
        return (distances / 4).astype(np.int64) << _PIVOT_BITS | np.arange(len(self))

    @staticmethod
    def _on_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        radii = np.maximum(norms, scale)
        return np.rint(
            np.hstack([vectors / radii, np.sqrt(1 - (norms / radii) ** 2)])
            * _RESOLUTION
        )


def _sorted_pivot_ids(keys: np.ndarray) -> np.ndarray:
    return (np.sort(keys, axis=1) & (2**_PIVOT_BITS - 1)).astype(np.int16)


def footrule_distance(permutations: np.ndarray, query_ranks: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule between each vector (rows) and query (columns), over the vector's listed pivots."""
    dtype = np.uint16 if len(query_ranks) * permutations.shape[1] < 2**16 else np.uint32
    distances = np.zeros((len(permutations), query_ranks.shape[1]), dtype)
    for position, pivot_ids in enumerate(permutations.T):
        rank_diffs = query_ranks.take(pivot_ids, axis=0)
        rank_diffs -= position
        distances += np.abs(rank_diffs, out=rank_diffs).view(np.uint16)
    return distances
