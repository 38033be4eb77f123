"""Join helpers that handle skewed keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 128 * 2**20

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]

_HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.01
_PARTS_PER_PARTITION = 16


def find_hot_keys(df: DataFrame, *keys: str) -> HotKeys:
    """Find the keys, including null, that account for more than 1% of a sample of a materialized table.

    A single-partition table is too small for skew to matter, and is not sampled.
    """
    if df.rdd.getNumPartitions() <= 1:
        return {}
    sample_df = df.selectExpr(f"xxhash64({', '.join(keys)}) AS key").sample(
        _SAMPLE_FRACTION, seed=0
    )
    top_keys, sample_size = sample_df.selectExpr(
        f"approx_top_k(key, {math.ceil(1 / _HOT_KEY_THRESHOLD)})", "count(*)"
    ).first()
    total_buckets = _PARTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        key: math.ceil(total_buckets * row_count / sample_size)
        for key, row_count in top_keys
        if row_count > max(1, _HOT_KEY_THRESHOLD * sample_size)
    }


def skew_safe_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: str | list[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which no key of ``fact_df`` has to fit in one task.

    Keys listed in ``hot`` are salted: their fact rows are distributed by row hash, and only their
    dimension rows are replicated. Adaptive query execution splits any other skewed partition. It can
    only do so when the join has its own shuffles, which joining on the salt guarantees even if one
    side was just aggregated on the keys. A small enough dimension is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_hash = f"xxhash64({', '.join(keys)})"
    # A one-bit salt is enough here. The full hash would add eight incompressible bytes to every shuffled row.
    fact_salt = f"{key_hash} & 1"
    dimension_salts = f"array({key_hash} & 1)"
    if hot:
        num_buckets_sql = f"CASE {key_hash} {' '.join(f'WHEN {key}L THEN {count}' for key, count in hot.items())} ELSE 1 END"
        fact_salt = f"pmod(hash(*), {num_buckets_sql})"
        dimension_salts = f"sequence(0, {num_buckets_sql} - 1)"
    # Exploding also hides the uniqueness of the dimension's keys from the optimizer. Otherwise Spark would
    # badly underestimate the result size and could broadcast it; this way it waits for runtime statistics.
    salted_df = dimension_df.selectExpr("*", f"explode({dimension_salts}) AS _salt")
    return (
        fact_df.selectExpr("*", f"{fact_salt} AS _salt")
        .join(salted_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(
    df: DataFrame, max_size_bytes: float, threshold_bytes: float = BROADCAST_BYTES
) -> DataFrame:
    """Broadcast ``df`` if its size upper bound is within ``threshold_bytes``; otherwise hint a sort-merge join.

    Intended for exploded rows, whose size Spark would estimate from their source table.
    """
    return broadcast(df) if max_size_bytes <= threshold_bytes else df.hint("merge")
