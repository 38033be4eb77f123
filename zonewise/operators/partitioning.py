"""Partitioning helpers for task parallelism and table storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

IDS_PER_RANGE = 2**20
_MAX_RANGES = 1024
_MAX_FILES_PER_PARTITION = 32


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores if at least half would be idle. Use before expensive per-row work.

    A large table already has enough partitions and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, key)
    )


def needs_repartition(df: DataFrame, partition_col: str) -> bool:
    """Return whether writing ``df`` as is, partitioned by ``partition_col``, would create too many files per partition."""
    output_files = df.select(spark_partition_id(), partition_col).distinct()
    num_files, num_partitions = output_files.agg(
        count("*"), count_distinct(partition_col)
    ).first()
    return num_files > _MAX_FILES_PER_PARTITION * num_partitions


def id_range(id_col: str, ids_per_range: int) -> Column:
    """Return ``id_range``, a table partition column that keeps consecutive IDs together.

    An incoming batch mostly contains recent IDs, so it touches few partitions. Range numbers wrap around,
    so sparse IDs cannot create one partition each.
    """
    return expr(f"pmod({id_col} DIV {ids_per_range}, {_MAX_RANGES}) AS id_range")
