"""Exact medians that avoid holding all of a hot key's values in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, median, percentile_approx

from zonewise.operators.joins import skew_safe_join
from zonewise.workspace import materialize, materialize_with_metrics


def exact_medians(
    df: DataFrame,
    key: str,
    value_cols: list[str],
    large_group: int = 200_000,
    accuracy: int = 50_000,
) -> DataFrame:
    """Compute the row count (``members``) and the exact ``median_<column>`` of each non-null column per key.

    Spark's exact median keeps a count for every distinct value in a group. For groups with more than
    ``large_group`` rows, a quantile sketch first finds narrow bounds guaranteed to contain the
    middle values. Clamping to them preserves the median and leaves about ``8 / accuracy`` of the
    distinct values. ``df`` is scanned three times, so it should be cheap to compute or materialized.
    """
    group_sizes_df = df.groupBy(key).count()
    large_groups_df, metrics = materialize_with_metrics(
        group_sizes_df.filter(f"count > {large_group}"), groups="count(*)"
    )
    if metrics["groups"]:
        # Allow for the sketch's rank error of 1 / accuracy, plus one row for the two middle values.
        rank_margin = min(0.5, 2 / accuracy + 2 / large_group)
        bound_exprs = (
            percentile_approx(
                name, [0.5 - rank_margin, 0.5 + rank_margin], accuracy
            ).alias(f"_{name}")
            for name in value_cols
        )
        bounds_df = materialize(
            df.join(large_groups_df, key, "left_semi").groupBy(key).agg(*bound_exprs)
        )
        clamp_exprs = (
            f"least(greatest({name}, _{name}[0]), _{name}[1]) AS {name}"
            for name in value_cols
        )
        df = skew_safe_join(df, bounds_df, key).selectExpr(key, *clamp_exprs)
    median_exprs = (median(name).alias(f"median_{name}") for name in value_cols)
    return df.groupBy(key).agg(count("*").alias("members"), *median_exprs)
