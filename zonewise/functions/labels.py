"""Map codes and bit flags to labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, expr, lit, try_element_at, when


def decode(code: Column | str, labels: Mapping[Any, Any]) -> Column:
    """Look up the label for a code, or return null if the code is unmapped."""
    return try_element_at(
        create_map(*(lit(item) for pair in labels.items() for item in pair)), code
    )


def pack_flags(conditions: Iterable[Column]) -> Column:
    """Pack conditions into a bitmask, least significant bit first, treating null as false.

    Aggregating the masks with ``bit_or`` shows which conditions hold for at least one row.
    """
    return reduce(
        operator.add,
        (
            when(condition, 1 << bit).otherwise(0)
            for bit, condition in enumerate(conditions)
        ),
    )


def get_flag(flags: str, bit: int) -> Column:
    """Extract one flag from a bitmask, as 0 or 1."""
    return expr(f"int(getbit({flags}, {bit}))")


def first_flag_label(flags: str, labels: Iterable[str], default: str) -> Column:
    """Return the label of the lowest set bit, or ``default`` if no bit is set."""
    lowest_set_bit = expr(f"{flags} & -{flags}")
    return decode(
        lowest_set_bit,
        {0: default} | {1 << bit: label for bit, label in enumerate(labels)},
    )
