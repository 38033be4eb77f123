"""Conversions between Arrow embedding columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
IS_NOT_ZERO = "exists(embedding, x -> x != 0)"


def longest(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the maximum vector length, or zero if there are no vectors."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert null-free vectors to matrix rows, truncating or zero-padding each to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width).astype(dtype)
    column_indices = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[column_indices < width]
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
