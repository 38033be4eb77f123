"""Parse postal codes and coordinates from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, rlike, substring, when

from zonewise.functions.text import trim

# Inclusive postal code range of the metropolitan area.
POSTAL_CODE_RANGE = (80000000, 83999999)

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Stricter than Spark's cast, which also accepts 'inf', '1.5d' and hexadecimal.
_COORDINATE_PATTERN = rf"\A(?:{DECIMAL_PATTERN}|NaN|-?Infinity)\z"
_PLAIN_COORDINATE_PATTERN = r"\A-?\d++[.,]\d++\z"


def postal_code(
    text: Column | str, accepted: tuple[int, int] = POSTAL_CODE_RANGE
) -> Column:
    """Extract the postal code digits, or return null if their value is outside the accepted range.

    Leading zeros are ignored by the range check but kept in the result, which is truncated to
    the postal code width: ``'080010000'`` becomes ``'08001000'``.
    """
    width = len(str(accepted[1]))
    digits = regexp_replace(text, r"\D+", "")
    # A failed cast throws internally, which is slow, so check the digit count before casting.
    in_range = digits.rlike(rf"\A0*+\d{{1,{width}}}\z") & digits.try_cast(
        "bigint"
    ).between(*accepted)
    return when(in_range, substring(digits, 1, width))


def coordinate(text: Column | str) -> Column:
    """Parse a number with a decimal comma or point, or return null if invalid. The range is not validated."""
    comma, point = lit(","), lit(".")
    normalized = replace(trim(text), comma, point)
    # Nearly all values are plain decimals, and skipping the trim for them halves the cost.
    fast_path = when(
        rlike(text, lit(_PLAIN_COORDINATE_PATTERN)), replace(text, comma, point)
    )
    return fast_path.when(normalized.rlike(_COORDINATE_PATTERN), normalized).try_cast(
        "double"
    )


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")
