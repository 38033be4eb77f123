"""Helpers for normalizing input documents and processing them with NumPy in Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewise.operators.ranking import first_per_key

_BATCH_BYTES = 2**21

T = TypeVar("T")


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``base_path``."""
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{table_name}.parquet")


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, cast to long, and ``text``, cast to binary."""
    return documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )


def in_first_fold(num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` falls in the first of ``num_folds`` folds. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        0
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, used by operators that compare documents with each other.

    Rows with a null ``doc_id`` cannot be referenced and are dropped. Rows with the same id are
    deduplicated, keeping the one whose text sorts last.
    """

    rows: DataFrame
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame | Corpus) -> Corpus:
        """Build a corpus and compute its total text size. Texts are shuffled only if there are duplicate ids."""
        if isinstance(documents, Corpus):
            return documents
        df = documents.where("doc_id IS NOT NULL")
        id_stats = df.groupBy("doc_id").agg(
            count("*").alias("rows"), F.max(octet_length("text")).alias("size")
        )
        max_rows_per_id, text_bytes = id_stats.agg(F.max("rows"), F.sum("size")).first()
        if max_rows_per_id and max_rows_per_id > 1:
            struct_df = df.select("doc_id", "text", struct("*").alias("row"))
            df = first_per_key(
                struct_df, ["doc_id"], "text DESC, CAST(row AS STRING)"
            ).select("row.*")
        return cls(df, text_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The ``doc_id`` and ``text`` columns, with ``text`` cast to binary."""
        return select_id_and_text(self.rows)


class SharedBroadcast(Generic[T]):
    """A broadcast object of bounded size, which executors can load without having this library installed."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        """Deserialize a task-local copy of the object."""
        return cloudpickle.loads(self._pickled.value)


def compute_num_groups(
    spark: SparkSession, total_size: float, target_group_size: int
) -> int:
    """Return the group count that keeps groups within about ``target_group_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / target_group_size)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``max_bytes`` or has a single row."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from split_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif batch.num_rows:
            yield batch


def values_of(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert an Arrow column to Python values. Lists become NumPy arrays, and null lists become empty arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    empty = np.empty(0, column.type.value_type.to_pandas_dtype())
    return [value.values.to_numpy() if value.is_valid else empty for value in column]


def flat_map_documents(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each document's column values and return the rows it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            results = [
                result
                for row in zip(*map(values_of, batch.columns))
                for result in func(*row)
            ]
            if results:
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*results), arrow_schema)
                ]
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
