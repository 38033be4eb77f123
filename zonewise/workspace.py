"""Scratch storage that survives executor loss.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so losing an
executor only requires rerunning its in-flight tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode, which uses a temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="zonewise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the directory for a job's tables: ``output`` if given, or a new scratch directory for a one-off run."""
    return (
        new_scratch_dir(spark, "output") if output is None else str(output).rstrip("/")
    )


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates as observed metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory. Intended for results that are read back in full."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and return a DataFrame that reads them back.

    Unlike a checkpoint, this gives downstream plans accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute named SQL aggregates over the rows in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
