"""Order-dependent operations per key that avoid sorting all of a hot key's rows in one task.

Rows are processed within time buckets. Only one summary row per bucket goes through the window over
the whole key, so that window's size is bounded by the time span rather than the row count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from zonewise.workspace import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS"


def time_bucket_sql(time_expr: str, width: timedelta) -> str:
    """Return SQL for the index of the time bucket that contains a ``TIMESTAMP_NTZ`` value.

    Uses subtraction because ``timestampdiff`` and ``unix_micros`` would depend on the session time zone.
    """
    return f"({time_expr} - TIMESTAMP_NTZ '0001-01-01') DIV {_interval_sql(width)}"


def sessionize(
    events: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Split each key's events into sessions at gaps over ``max_gap``, returning ``started``, ``ended`` and ``events``."""
    # A bucket of width max_gap cannot contain a session break, so each bucket is pre-aggregated to one row.
    buckets = events.groupBy(key, expr(time_bucket_sql(time_col, max_gap))).agg(
        F.min(time_col).alias("started"),
        F.max(time_col).alias("ended"),
        count("*").alias("events"),
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY started)"
    is_new_session = (
        f"started - lag(ended) {key_window} > {_interval_sql(max_gap)} AS opens"
    )
    return (
        buckets.selectExpr(key, "started", "ended", "events", is_new_session)
        .selectExpr("*", f"count_if(opens) {key_window} AS episode")
        .groupBy(key, "episode")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("events").alias("events"),
        )
        .drop("episode")
    )


def build_state_intervals(
    changes: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    bucket_width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Build SCD Type 2 rows (``version``, ``valid_from``, ``valid_to``) from a change log unique by key and time."""
    bucket_window = f"OVER (PARTITION BY {key}, slice ORDER BY {time_col})"
    full_bucket_window = (
        f"OVER (PARTITION BY {key}, slice ORDER BY {time_col} {_UNBOUNDED_FRAME})"
    )
    runs = materialize(
        changes.selectExpr(
            key,
            time_col,
            state_col,
            f"{time_bucket_sql(time_col, bucket_width)} AS slice",
        )
        .selectExpr(
            "*", f"{state_col} <=> lag({state_col}) {bucket_window} AS repeated"
        )
        .filter("NOT repeated")
        .selectExpr(
            "* EXCEPT (repeated)",
            f"row_number() {bucket_window} AS run",
            f"lead({time_col}) {bucket_window} AS run_end",
            f"count(*) {full_bucket_window} AS runs",
            f"last({state_col}) {full_bucket_window} AS last_state",
        )
    )

    # A bucket's first run is its summary row. It starts no new interval if it continues the previous bucket's state.
    key_window = f"OVER (PARTITION BY {key} ORDER BY slice)"
    buckets = (
        runs.filter("run = 1")
        .selectExpr("*", f"{state_col} <=> lag(last_state) {key_window} AS continues")
        .selectExpr(
            key,
            "slice",
            "continues",
            f"sum(runs - int(continues)) {key_window} - runs AS versions_before",
            f"lead(IF(continues, run_end, {time_col})) IGNORE NULLS {key_window} AS next_change",
        )
    )
    return (
        runs.join(buckets.hint("merge"), [key, "slice"])
        .filter("run > 1 OR NOT continues")
        .selectExpr(
            key,
            "int(versions_before + run) AS version",
            state_col,
            f"{time_col} AS valid_from",
            "coalesce(run_end, next_change) AS valid_to",
        )
    )


def with_running_counts(
    df: DataFrame, keys: list[str], order_by: str, **conditions: str
) -> DataFrame:
    """Add a running count per key for each named SQL condition, including the current row.

    ``df`` must have a ``slice`` bucket column that is non-decreasing in ``order_by`` order.
    """
    partition_by = ", ".join(keys)
    count_exprs = (
        expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()
    )
    bucket_counts = df.groupBy(*keys, "slice").agg(*count_exprs)
    offset_exprs = [
        f"sum({name}) OVER (PARTITION BY {partition_by} ORDER BY slice) - {name} AS _{name}"
        for name in conditions
    ]
    bucket_window = f"OVER (PARTITION BY {partition_by}, slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return df.join(
        bucket_counts.selectExpr(*keys, "slice", *offset_exprs), [*keys, "slice"]
    ).selectExpr(
        *df.columns,
        *(
            f"_{name} + count_if({sql}) {bucket_window} AS {name}"
            for name, sql in conditions.items()
        ),
    )
