"""Packing of tokenized documents into training sequences by sum-of-squares bin packing (Csirik et al., 2006).

Each task packs its own partition in a streaming pass, so there is no shuffle, and large sources or heavily
duplicated documents do not cause skew.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonewise.llm.corpus import split_batches, to_utf8_bytes
from zonewise.llm.tokenizing import BatchTokenizer

_INT_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_ROWS_PER_BATCH = 2048
MAX_OPEN_SEQUENCES = 4096


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    copy: int | None = 0

    def part(self, start: int, end: int | None = None) -> Piece:
        """Return a slice of this piece, copying the ids so that the original array can be freed."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    """Return the path of a tokenizer definition file under ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def add_copy_numbers(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text, copy``, numbering rows from zero within each (id, text) group. Nulls compare equal."""
    counts_df = documents.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    return counts_df.selectExpr(
        "doc_id", "text", "explode(sequence(0, copies - 1)) AS copy"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    copy: str | None = None,
    top_up: bool = True,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    batch_bytes: int = 2**25,
) -> DataFrame:
    """Return ``doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids`` for each packed document piece.

    Each document is encoded with the ``tokenizer`` file and terminated with ``end_id``. Every token belongs to
    exactly one piece. A sequence holds at most ``capacity`` tokens, contiguous from offset zero. ``ids`` contains
    little-endian unsigned 32-bit integers. A long document fills whole sequences, and its remainder is placed
    unsplit, like a short document. A task keeps at most ``open_sequences`` partially filled sequences. Above that
    limit, and at the end of its input, it closes the fullest. With ``top_up``, that sequence is first filled with
    pieces from the emptiest, split as needed, so only a task's last sequence has padding, regardless of the limit.
    Text is tokenized ``batch_bytes`` at a time; a lower value trades speed for memory without affecting the result.

    Rows are packed independently, so duplicates are packed once per occurrence and null ids stay null.
    ``copy`` names a column that distinguishes duplicates, such as the one from :func:`add_copy_numbers`; without
    it, the copy number is zero. Rows are ordered by a hash of id and copy number to spread duplicates apart.
    A null or empty text is encoded as just ``end_id``. Placement ties go to the fuller sequence. Other
    columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = BatchTokenizer(tokenizer_broadcast.value)
        for batch in batches:
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["copy"].to_pylist(),
                encoder.encode(batch["text"]),
            )
            for doc_id, copy_number, ids in rows:
                yield Piece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.append(ids, np.uint32(end_id)),
                    copy_number,
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            split_batches(batches, batch_bytes),
            lambda batch: batch["stream"][0].as_py(),
        ):
            rows = _piece_rows(
                SumOfSquaresPacker(capacity, open_sequences).pack(
                    tokenize(partition_batches), top_up
                ),
                partition_id << 32,
            )
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)

    texts_df = documents.select(
        col("doc_id").cast("long"),
        (col(copy) if copy else lit(0)).cast("long").alias("copy"),
        to_utf8_bytes(make_valid_utf8("text")).alias("text"),
    )
    # Sort by a total order so that packing is deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions(
        xxhash64("doc_id", "copy"), *texts_df.columns
    )
    return sorted_df.withColumn("stream", spark_partition_id()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def _piece_rows(sequences: Iterable[Window], first_sequence_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids, copy in sequence:
            yield doc_id, copy, start, len(
                ids
            ), doc_tokens, sequence_id, offset, np.asarray(ids, "<u4").tobytes()
            offset += len(ids)


class SumOfSquaresPacker:
    """An online bin packer that keeps the number of open sequences at each fill level small and balanced.

    Each piece is placed to minimise the sum of squares of those counts. This keeps gaps of many sizes
    available, so most later pieces find an exact fit.
    """

    def __init__(self, capacity: int, max_open: int = MAX_OPEN_SEQUENCES):
        self._capacity = capacity
        self._most_open = max_open
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[Window]] = defaultdict(list)
        self._open = 0

    def pack(self, documents: Iterable[Piece], top_up: bool) -> Iterator[Window]:
        """Pack the documents, yielding each sequence as soon as it is closed."""
        for document in documents:
            for start in range(0, len(document.ids), self._capacity):
                yield from self._place(document.part(start, start + self._capacity))
            if self._open > self._most_open:
                yield self._close_fullest(top_up)
        while self._open:
            yield self._close_fullest(top_up)

    def _place(self, piece: Piece) -> Iterator[Window]:
        level = self._best_level(len(piece.ids))
        sequence = self._take(level) if level else []
        sequence.append(piece)
        if level + len(piece.ids) == self._capacity:
            yield sequence
        else:
            self._put(sequence, level + len(piece.ids))

    def _best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or zero for a new sequence. Empty and full ones are not counted."""
        source_counts = self._counts[: self._capacity - size + 1]
        target_counts = self._counts[size:]
        cost_delta = 2 * (target_counts - source_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self._open -= 1
        return self._windows[level].pop()

    def _put(self, sequence: Window, level: int) -> None:
        self._counts[level] += 1
        self._open += 1
        self._windows[level].append(sequence)

    def _close_fullest(self, top_up: bool) -> Window:
        """Remove and return the fullest sequence. With ``top_up``, first fill it from the emptiest while any remain."""
        level = int(np.flatnonzero(self._counts)[-1])
        sequence = self._take(level)
        free_space = self._capacity - level
        while top_up and free_space and self._open:
            level = int(np.flatnonzero(self._counts)[0])
            emptiest = self._take(level)
            piece = emptiest.pop()
            if len(piece.ids) > free_space:
                emptiest.append(piece.part(free_space))
                piece = piece.part(0, free_space)
            if emptiest:
                self._put(emptiest, level - len(piece.ids))
            sequence.append(piece)
            free_space -= len(piece.ids)
        return sequence
