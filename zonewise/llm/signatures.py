"""Parity signatures of shingle sets, used to prune most dissimilar pairs with no false negatives.

Each shingle flips one bit, so the Hamming distance of two signatures is a lower bound on the size of the
sets' symmetric difference. Signature lengths are powers of two, and XOR-folding a signature's halves gives
the half-length signature of the same set.
"""

from __future__ import annotations

import numpy as np

_WORD_BATCH_SIZE = 2**20


def signature(shingles: np.ndarray) -> bytes:
    """Compute a parity signature with two to four bits per shingle and a minimum of 64 bits."""
    num_bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    return np.packbits(
        np.bincount(shingles % num_bits, minlength=num_bits) & 1
    ).tobytes()


class Signatures:
    """The ``signatures`` and ``sizes`` of one or more shingle sets, addressed by index."""

    def __init__(self, signatures: list[bytes], sizes: np.ndarray):
        self._sizes = sizes.astype(np.int64)
        self._words = np.array([len(sig) // 8 for sig in signatures])
        # Order by descending length so that a set keeps the same row index in every folded matrix.
        self._rows = np.argsort(np.argsort(-self._words, kind="stable"))
        self._folded: dict[int, np.ndarray] = {}
        matrix = np.empty((0, 2 * self._words.max()), np.uint64)
        while width := matrix.shape[1] // 2:
            unfolded = np.frombuffer(
                b"".join(signatures[i] for i in np.flatnonzero(self._words == width)),
                np.uint64,
            )
            matrix = self._folded[width] = np.vstack(
                [matrix[:, :width] ^ matrix[:, width:], unfolded.reshape(-1, width)]
            )

    def may_link(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        priorities: np.ndarray,
        threshold_pct: int,
    ) -> np.ndarray:
        """Return the ``queries`` whose Jaccard similarity to a higher-priority candidate may reach ``threshold_pct``."""
        may_match = np.zeros(len(queries), bool)
        batch_size = max(1, _WORD_BATCH_SIZE // max(1, self._words[candidates].sum()))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size, None]
            max_distance = (
                (self._sizes[batch] + self._sizes[candidates])
                * (100 - threshold_pct)
                // (100 + threshold_pct)
            )
            passes_size_filter = (
                np.abs(self._sizes[batch] - self._sizes[candidates]) <= max_distance
            )
            rows, cols = np.nonzero(
                passes_size_filter & (priorities[batch] < priorities[candidates])
            )
            may_match[
                start
                + rows[
                    self._differing(batch[rows, 0], candidates[cols])
                    <= max_distance[rows, cols]
                ]
            ] = True
        return queries[may_match]

    def _differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = np.empty(len(left), np.int64)
        min_widths = np.minimum(self._words[left], self._words[right])
        for width, folded in self._folded.items():
            pairs = np.flatnonzero(min_widths == width)
            diff_bits = folded.take(self._rows[left[pairs]], 0) ^ folded.take(
                self._rows[right[pairs]], 0
            )
            distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances
