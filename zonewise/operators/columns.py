"""Helpers for normalizing columns and conforming DataFrames to a declared schema."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, when


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and replace spaces, dots and hyphens with ``_``."""
    return re.sub(r"[ .-]", "_", name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column using :func:`normalize_column_name`."""
    normalized_names = [normalize_column_name(name) for name in df.columns]
    return df if normalized_names == df.columns else df.toDF(*normalized_names)


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select and cast the declared columns in order. Raises on a missing one, which ``DataFrame.to`` would null-fill."""
    missing_cols = [name for name in column_types if name not in df.columns]
    if missing_cols:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in column_types.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that sums and counts skip it."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: when(~isnan(name), col(name)) for name in float_cols})


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Return the DDL schema string for the declared columns."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions into it, which is
    expensive when they parse text. The barrier also blocks column pruning, so select columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")
