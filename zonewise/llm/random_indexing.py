"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them into document features.

Each word has a fixed, sparse index vector of random signs. Its context vector is the sum of the index vectors
of its neighbours across the corpus. Words and their suffixes are hashed into a fixed-size embedding table.
Suffixes preserve case and punctuation, and act as a fallback for words too rare to have a row of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.corpus import split_batches, to_utf8_bytes
from zonewise.llm.text import (
    chain,
    run_start_mask,
    rolling_reduce,
    hash_word_endings,
    word_hashes,
)

_WORD_ROWS, _ENDING_ROWS = 2**14, 2**12
_ROWS = _WORD_ROWS + _ENDING_ROWS
_DIMENSIONS = 48
_SIGNS = 2
_POOLING_BATCH_SIZE = 2**15
_REPETITION_NGRAM_SIZES = (1, 3)

NUM_FEATURES = 2 * _DIMENSIONS + len(_REPETITION_NGRAM_SIZES) + 1


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Learn the table of L2-normalized context vectors from all texts, pre-aggregating within each partition."""
    dim_cols = [f"d{dim}" for dim in range(_DIMENSIONS)]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _sum_context_vectors(
            batch["text"].to_pylist() for batch in split_batches(batches, 2**20)
        )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums[nonzero_rows].T], names=["row", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *dim_cols])
    partial_sums_df = documents.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        aggregate_partition, schema
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in dim_cols))
        .toArrow()
    )
    vectors = np.zeros((_ROWS, _DIMENSIONS))
    vectors[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    return (
        vectors / np.maximum(1, np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype(np.float32)


def pool_text_features(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Return a text's mean word and suffix vectors, plus what mean pooling loses: repetition rates and log length."""
    hashes = word_hashes(text.split())
    indices = _embedding_indices(text, hashes)
    vector_sums = np.zeros((2, _DIMENSIONS))
    for start in range(0, len(indices), _POOLING_BATCH_SIZE):
        vector_sums += vectors.take(
            indices[start : start + _POOLING_BATCH_SIZE], axis=0
        ).sum(axis=0)
    repeat_counts = [
        np.count_nonzero(~run_start_mask(np.sort(rolling_reduce(hashes, n, chain))))
        for n in _REPETITION_NGRAM_SIZES
    ]
    return np.append(
        np.append(vector_sums, repeat_counts) / max(1, len(indices)),
        np.log1p(len(indices)),
    )


def _embedding_indices(text: bytes, hashes: np.ndarray) -> np.ndarray:
    """Return the embedding table indices of each word and its suffix."""
    return np.column_stack(
        [hashes % _WORD_ROWS, _WORD_ROWS + hash_word_endings(text, _ENDING_ROWS)]
    ).astype(np.intp)


def _sum_context_vectors(batches: Iterable[list[bytes]]) -> np.ndarray:
    """For each embedding table row, sum the index vectors of its immediate left and right neighbours in the texts."""
    rng = np.random.default_rng(0)
    dims = rng.integers(_DIMENSIONS, size=(_SIGNS, _ROWS))
    signs = rng.choice([-1, 1], (_SIGNS, _ROWS))
    sums = np.zeros(_ROWS * _DIMENSIONS, np.int64)
    for batch in batches:
        indices_per_text = [
            _embedding_indices(text, word_hashes(text.split())) for text in batch
        ]
        left = np.concatenate([indices[:-1] for indices in indices_per_text], axis=None)
        right = np.concatenate([indices[1:] for indices in indices_per_text], axis=None)
        for row, neighbour in ((left, right), (right, left)):
            for dim, sign in zip(dims, signs):
                np.add.at(sums, row * _DIMENSIONS + dim[neighbour], sign[neighbour])
    return sums.reshape(_ROWS, _DIMENSIONS)
