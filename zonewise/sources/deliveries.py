"""Detect new source data since a job's last run by comparing file listings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.sources.catalog import Sources
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize_with_metrics

_MAX_LISTED_FILES = 50_000


@dataclass(frozen=True)
class SourceIncrement:
    """New data in a set of source tables.

    ``sources`` contains all new rows of each table, and usually only those. ``changed`` names the tables with any
    change, and ``rewritten`` the subset whose existing rows may have been updated or deleted. A table that is not
    file-based is always in both. ``files`` is the current file listing, or None if no table is file-based.
    """

    sources: Sources
    changed: frozenset[str]
    rewritten: frozenset[str]
    files: DataFrame | None = None
    new_bytes: int = 0
    total_bytes: int = 0


def detect_increment(
    sources: Sources, tables: Sequence[str], known_files: DataFrame | None
) -> SourceIncrement:
    """Diff the tables' file listings against the ``files`` of a previous increment, if any, without reading data."""
    listings = {
        table: files for table in tables if (files := sources.files(table)) is not None
    }
    non_file_tables = frozenset(tables).difference(listings)
    new_sources = sources.reopened()
    if not listings:
        return SourceIncrement(new_sources, non_file_tables, non_file_tables)
    current_files = reduce(DataFrame.union, listings.values())
    diff_df = current_files.selectExpr("*", "1L AS balance")
    if known_files is not None:
        combined_df = diff_df.union(known_files.selectExpr("*", "-1L"))
        diff_df = combined_df.groupBy(*current_files.columns).agg(
            F.sum("balance").alias("balance")
        )
    diff_df, metrics = materialize_with_metrics(
        diff_df,
        bytes_new="coalesce(sum(IF(balance > 0, length, 0)), 0)",
        bytes_now="coalesce(sum(IF(balance >= 0, length, 0)), 0)",
        **{
            f"new_{table}": f"count_if(table = '{table}' AND balance > 0)"
            for table in listings
        },
        **{
            f"gone_{table}": f"count_if(table = '{table}' AND balance < 0)"
            for table in listings
        },
    )
    for table in listings:
        if (
            known_files is not None
            and (new_file_count := metrics[f"new_{table}"]) <= _MAX_LISTED_FILES
        ):
            new_files = (
                diff_df.filter(f"table = '{table}' AND balance > 0").collect()
                if new_file_count
                else []
            )
            new_sources = new_sources.from_files(
                table, [file.path for file in new_files]
            )
    rewritten = non_file_tables | {
        table for table in listings if metrics[f"gone_{table}"]
    }
    changed = rewritten | {table for table in listings if metrics[f"new_{table}"]}
    files = diff_df.filter("balance >= 0").drop("balance")
    return SourceIncrement(
        new_sources,
        changed,
        rewritten,
        files,
        metrics["bytes_new"],
        metrics["bytes_now"],
    )


class ProcessedFileTracker:
    """Tracks which source files a job has processed, persisting the listing in the stored table ``name``."""

    def __init__(self, sources: Sources, output: str, name: str, tables: Sequence[str]):
        self._sources, self._tables = sources, tables
        self._known = StoredTable(sources.spark, output, name)

    def pending(self) -> SourceIncrement:
        """Return the increment that has not been acknowledged yet."""
        return detect_increment(
            self._sources,
            self._tables,
            self._known.read() if self._known.exists() else None,
        )

    def acknowledge(self, increment: SourceIncrement) -> None:
        """Mark an increment as processed. If a job stops before this call, its next run receives the data again."""
        if increment.changed and increment.files is not None:
            self._known.replace(increment.files)


def filter_by_load_time(
    sources: Sources, tables: Sequence[str], since: date | None, before: date | None
) -> Sources:
    """Filter the given tables to rows with ``since <= datacarga < before``. Either bound may be None."""
    predicates = [
        f"datacarga {op} TIMESTAMP_NTZ '{day}'"
        for op, day in ((">=", since), ("<", before))
        if day
    ]
    if not predicates:
        return sources
    return sources.replacing(
        **{
            table: sources.read(table).filter(" AND ".join(predicates))
            for table in tables
        }
    )
