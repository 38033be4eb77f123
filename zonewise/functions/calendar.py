"""Reporting periods and calendar labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, weekday

# Default last day that jobs report on. It is fixed so that runs are reproducible.
RUN_DATE = date(2026, 9, 30)

# Inclusive start and end dates of a reporting period.
Period = tuple[date, date]
UNBOUNDED_PERIOD = (date.min, date.max - timedelta(days=1))

# Weekday names as the dashboards show them, Monday first.
WEEKDAYS = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp falls between ``start_date`` and ``end_date``, both days inclusive.

    A plain range predicate is pushed down to the Parquet scan; ``year(timestamp_col)`` would not be.
    """
    return expr(
        f"{timestamp_col} >= TIMESTAMP_NTZ '{start_date}' AND {timestamp_col} < TIMESTAMP_NTZ '{end_date + timedelta(days=1)}'"
    )


def year_reporting_period(year: int | None, run_date: date) -> Period:
    """Return the first and last day of ``year`` (default: the run date's year), with the end capped at ``run_date``."""
    year = year or run_date.year
    return date(year, 1, 1), min(date(year, 12, 31), run_date)


def year_to_date(run_date: date) -> Period:
    """Return the period from 1 January of the run date's year through the run date."""
    return year_reporting_period(run_date.year, run_date)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1) - timedelta(days=1)


def past_month_ends(run_date: date, num_months: int) -> list[date]:
    """Return the latest ``num_months`` month-end dates on or before ``run_date``, oldest first."""
    month_ends = [run_date + timedelta(days=1)]
    for _ in range(num_months):
        month_ends.append(month_ends[-1].replace(day=1) - timedelta(days=1))
    return sorted(month_ends[1:])


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday). Spark's ``dayofweek`` starts on Sunday."""
    return weekday(date_col) + 1


def weekday_name(date_col: Column | str) -> Column:
    """Return the weekday name in Portuguese."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))
