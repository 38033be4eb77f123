"""Validate a user-entered place name against the place that contains the row's coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, lower, when

# Validation status labels, as displayed on the dashboards.
NO_COORDINATE = "SEM COORDENADA"
OUTSIDE = "FORA DE CURITIBA"
OK = "OK"
WRONG_NEIGHBOURHOOD = "BAIRRO DIVERGENTE"
WRONG_REGION = "NÚCLEO DIVERGENTE"


def verdict(
    entered_col: str, geocoded_col: str, mismatch: str = WRONG_NEIGHBOURHOOD
) -> Column:
    """Return the validation status of a row with ``latitude`` and ``longitude`` columns.

    The comparison is case-insensitive but accent-sensitive. A null entered name is treated as an empty string.
    """
    names_match = lower(coalesce(entered_col, lit(""))) == lower(geocoded_col)
    unmatched_status = when(
        isnull("latitude") | isnull("longitude"), NO_COORDINATE
    ).otherwise(OUTSIDE)
    return (
        when(isnull(geocoded_col), unmatched_status)
        .when(names_match, OK)
        .otherwise(mismatch)
    )


def corrected(entered_col: str, geocoded_col: str) -> Column:
    """Return the name to publish: the geocoded name, falling back to the entered one."""
    return coalesce(geocoded_col, entered_col)
