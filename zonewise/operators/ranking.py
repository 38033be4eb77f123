"""Top-N rows per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Up to this many rows per group, Spark applies its window group limit in each task before the shuffle.
# For larger limits, each group is first ranked within salted partitions.
_MAX_WINDOW_GROUP_LIMIT = 999
_NUM_SALTS = 1024


def top_n_per_key(df: DataFrame, keys: list[str], order_by: str, n: int) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by the SQL ``order_by``, with a 1-based ``position``.

    Each partial ranking emits at most ``n`` rows per key, so a hot key does not overload a single task.
    """
    partition_by = ", ".join(keys)
    if n > _MAX_WINDOW_GROUP_LIMIT:
        salt = f"pmod(hash({', '.join(df.columns)}), {_NUM_SALTS})"
        salted_rank = f"row_number() OVER (PARTITION BY {partition_by}, {salt} ORDER BY {order_by}) AS _in_part"
        df = df.selectExpr("*", salted_rank).filter(f"_in_part <= {n}").drop("_in_part")
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS position",
    )
    return ranked.filter(f"position <= {n}")


def first_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Return the first row per key, sorted by the SQL ``order_by``. Ascending order puts nulls first by default."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")
