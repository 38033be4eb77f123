"""Integer range join, implemented as an equi-join.

Integers are bucketed into blocks of 64, and ranges are stored as one bitmask per block.
Ranges with the same labels are merged into one mask, so a value matches each label at most once
and the result needs no deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonewise.operators.joins import skew_safe_join


def block_id_sql(value_expr: str) -> str:
    """Return SQL for the ID of the block that contains a value."""
    return f"shiftright(bigint({value_expr}), 6)"


def mask_contains_sql(mask_expr: str, value_expr: str) -> str:
    """Return SQL that tests whether a value's bit is set in its block's mask."""
    return f"getbit({mask_expr}, int({value_expr} & 63)) = 1"


def build_range_masks(ranges: DataFrame) -> DataFrame:
    """Convert inclusive ``first`` and ``last`` bounds to ``block`` and ``mask``; all other columns are labels.

    Reversed ranges and ranges with a null bound are dropped.
    """
    label_cols = [name for name in ranges.columns if name not in ("first", "last")]
    explode_blocks = (
        f"explode(sequence({block_id_sql('first')}, {block_id_sql('last')})) AS block"
    )
    start_mask = "shiftleft(-1L, int(greatest(first - block * 64, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(greatest(block * 64 + 63 - last, 0)))"
    range_blocks = ranges.filter("first <= last").selectExpr("*", explode_blocks)
    return range_blocks.groupBy(*label_cols, "block").agg(
        expr(f"bit_or({start_mask} & {end_mask}) AS mask")
    )


def range_join(df: DataFrame, value_expr: str, ranges: DataFrame) -> DataFrame:
    """Join each row to the distinct labels of the ``ranges`` that contain the SQL expression ``value_expr``."""
    candidates = skew_safe_join(
        df.selectExpr("*", f"{block_id_sql(value_expr)} AS block"),
        build_range_masks(ranges),
        "block",
        "inner",
    )
    return candidates.filter(mask_contains_sql("mask", value_expr)).drop(
        "block", "mask"
    )
