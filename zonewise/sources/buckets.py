"""Bucketed copies of large lookup tables, so that joining a batch to one shuffles only the batch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from zonewise.operators.columns import to_ddl
from zonewise.sources.catalog import Sources
from zonewise.sources.deliveries import SourceIncrement, detect_increment
from zonewise.sources.derived import BuildCache
from zonewise.sources.files import Folder

# Spark reads bucketing metadata only from the catalog, so the copies are registered in this namespace.
NAMESPACE = "zonewise_indexes"

# Each bucket is sorted in a single task's memory, where it takes several times its on-disk size.
_BUCKET_BYTES, _MOST_BUCKETS = 2**25, 100_000
_MAX_TAIL_FRACTION = 0.2
_MAX_LISTED_IDS = 1000


@dataclass(frozen=True)
class BucketedCopy:
    """A copy of a source table, bucketed and sorted by its unique ``id``.

    ``stored`` is the bucketed table and ``buckets`` is its bucket count. Files added since the build are read
    directly from the source as ``tail``. Rebuilding takes a full shuffle, so it happens only when the tail exceeds
    a fifth of the table's bytes, or when a file that the copy was built from has been modified or deleted.
    """

    stored: DataFrame
    buckets: int
    tail: DataFrame | None

    @classmethod
    def open(
        cls, sources: Sources, table: str, columns: Sequence[str]
    ) -> BucketedCopy | None:
        """Load or build an up-to-date copy of the given columns. Return None if the table is not file-based."""
        spark = sources.spark
        if sources.files(table) is None:
            return None
        cache = BuildCache(
            spark, table, Folder(spark, sources.path(table)).path, list(columns)
        )
        build = cache.latest()
        increment = detect_increment(
            sources,
            [table],
            spark.read.parquet(f"{build.path}/files") if build else None,
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {NAMESPACE}")
        if (
            not build
            or increment.rewritten
            or increment.new_bytes > _MAX_TAIL_FRACTION * increment.total_bytes
        ):
            source_df = sources.reopened().read(table, *columns)
            tail = None
            build = cache.add(lambda path: _write(source_df, increment, path))
        else:
            tail = (
                increment.sources.read(table, *columns) if increment.changed else None
            )

        name = _table_name(build.path)
        num_buckets = build.facts["buckets"]
        # An in-memory catalog does not retain tables registered by earlier applications.
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(build.facts["columns"])}) USING parquet
            CLUSTERED BY (id) SORTED BY (id) INTO {num_buckets} BUCKETS LOCATION {build.path + "/rows"!r}"""
        )
        return cls(spark.table(name), num_buckets, tail)

    def rows_for(self, ids: DataFrame) -> DataFrame:
        """Return the distinct rows whose ``id`` appears in the materialized batch ``ids``.

        A small set of ids is pushed down as a filter, which prunes buckets and Parquet pages. A larger set is
        repartitioned to match the buckets and semi-joined without shuffling the copy.
        """
        distinct_ids = ids.select("id").filter("id IS NOT NULL").distinct()
        id_list = [row.id for row in distinct_ids.take(_MAX_LISTED_IDS + 1)]

        def filter_by_ids(df: DataFrame) -> DataFrame:
            if len(id_list) > _MAX_LISTED_IDS:
                # If the ids had more partitions than there are buckets, Spark would shuffle the copy to match.
                return df.join(
                    distinct_ids.repartition(self.buckets, "id"), "id", "left_semi"
                )
            return df.filter(
                f"id IN ({', '.join(f'{value}L' for value in id_list)})"
                if id_list
                else lit(False)
            )

        if self.tail is None:
            return filter_by_ids(self.stored)
        # Deduplicate, because a file added during the build appears in both the copy and the tail.
        return filter_by_ids(self.stored).union(filter_by_ids(self.tail)).distinct()


def _table_name(path: str) -> str:
    return f"{NAMESPACE}.copy_{path.rpartition('/')[2]}"


def _write(df: DataFrame, increment: SourceIncrement, path: str) -> dict[str, Any]:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        _MOST_BUCKETS,
        max(parallelism, math.ceil(increment.total_bytes / _BUCKET_BYTES)),
    )
    writer = (
        df.repartition(num_buckets, "id").write.bucketBy(num_buckets, "id").sortBy("id")
    )
    writer.saveAsTable(_table_name(path), format="parquet", path=f"{path}/rows")
    increment.files.write.parquet(f"{path}/files")
    return {"buckets": num_buckets, "columns": dict(df.dtypes)}
