"""Apply NumPy functions to grouped rows, batching many groups into each call.

For a group of a hundred rows, the overhead of calling Python and of each array operation far exceeds the computation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ROWS_PER_CALL = 4096


def apply_to_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``groupBy(*keys).applyInArrow``, but call ``func`` on each batch from :func:`iter_group_batches`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_ids in iter_group_batches(batches, keys):
            yield from func(table, group_ids).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` into tables of complete groups, yielded with each row's zero-based group id.

    Each table has at most ``ROWS_PER_CALL`` rows in addition to its first group.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CALL):
            chunk = batch.slice(start, ROWS_PER_CALL)
            previous_row = [
                buffered.slice(len(buffered) - 1) for buffered in buffer[-1:]
            ]
            group_ids = _assign_group_ids([*previous_row, chunk], keys)[1][
                len(previous_row) :
            ]
            if group_ids[-1]:
                last_group_start = group_ids.searchsorted(group_ids[-1])
                yield _assign_group_ids(
                    [*buffer, chunk.slice(0, last_group_start)], keys
                )
                buffer, chunk = [], chunk.slice(last_group_start)
            buffer.append(chunk)
    if buffer:
        yield _assign_group_ids(buffer, keys)


def _assign_group_ids(
    batches: list[pa.RecordBatch], keys: list[str]
) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    key_codes = [
        pc.dictionary_encode(table[key], "encode").combine_chunks().indices.to_numpy()
        for key in keys
    ]
    return table, np.append(0, np.diff(key_codes).any(axis=0).cumsum())
