"""Materialize intermediate tables in the session's shared directory, so that they survive executor loss."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonewise.workspace import new_scratch_dir, observe_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Context manager for the temporary tables of one operator run. All but its results are deleted on exit.

    A materialized table no longer needs its shuffle files, so they are cleaned up immediately. Peak disk
    usage is then that of the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_dir(spark, "scratch")
        self._tables = 0

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table for use within the ``with`` block."""
        self._tables += 1
        return self._write(df, f"{self._folder}/{self._tables}")

    def measured(self, df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
        """Like :meth:`table`, but also return the value of a SQL aggregate over ``df``, or zero if it is null."""
        df, observation = observe_metrics(df, value=agg_expr)
        return self.table(df), observation.get["value"] or 0

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that outlives the ``with`` block."""
        return self._write(df, new_scratch_dir(self.spark, "stage"))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        return self.spark.read.schema(df.schema).parquet(path)
