"""Incremental tables for a reporting period, updated as facts arrive, lookup rows change and the run date advances.

Each fact is ingested once, but may be dated after the current period. Facts of all dates are therefore appended to
a fact log (the ledger), and the period filter is applied only when the target table is computed from that log. The
table commits its period and its position in the log as metadata together with its rows. Pending work is derived
from that metadata alone, so an interrupted update can safely be retried.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import nullcontext
from datetime import date, timedelta
from functools import reduce
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull, lit

from zonewise.functions.calendar import Period, in_date_range
from zonewise.operators.joins import broadcast_if_small, skew_safe_join
from zonewise.operators.partitioning import IDS_PER_RANGE, id_range, needs_repartition
from zonewise.operators.range_join import block_id_sql, mask_contains_sql
from zonewise.sources.catalog import Sources
from zonewise.sources.revisions import Revision, ChangeTracker
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize, materialize_with_metrics

# Key sets are encoded as one bitmask per block of 64 keys. _BLOCK_BYTES is the estimated broadcast size of a block.
_BLOCK, _BLOCK_BYTES = ["id_range", "block"], 64


class FactLog:
    """A log of narrow fact rows, each tagged with the ``batch`` that ingested it. Duplicate facts have no effect.

    The log is range-partitioned on ``key``. An existing log keeps the ``ids_per_range`` it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        key: str,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.table = StoredTable(spark, output, name, partition_by="id_range")
        self._key = key
        self.ids_per_range = self.table.notes().get("ids_per_range", ids_per_range)

    def record(self, facts: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Append a batch of facts, skipping the write if that batch is already committed."""
        batch_df = self._in_ranges(facts).withColumn("batch", lit(batch_id))
        self.table.append(
            batch_df,
            batch_id,
            {"ids_per_range": self.ids_per_range},
            _deduplicate_facts,
            rebalance,
        )

    def record_unknown(self, facts: DataFrame) -> None:
        """Append the facts not yet in the log as the next batch. An existing log is unchanged if none are new."""
        batch_df, batch_id = self._in_ranges(facts), 1
        if self.table.exists():
            batch_df = self._unknown(batch_df)
            batch_id = self.table.last_batch() + 1
            if batch_df.isEmpty():
                return
        self.record(
            batch_df, batch_id, rebalance=needs_repartition(batch_df, "id_range")
        )

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize keyed rows and return them with the ID range partitions they fall in."""
        return self.table.stage(self._in_ranges(df))

    def ranges_with(self, condition: Column) -> list[int]:
        """Return the ID ranges with a fact matching ``condition``. Date filters skip most files via footer stats."""
        return [
            row.id_range
            for row in self.table.read()
            .filter(condition)
            .select("id_range")
            .distinct()
            .collect()
        ]

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", id_range(self._key, self.ids_per_range))

    def _unknown(self, facts: DataFrame) -> DataFrame:
        """Return the facts not yet in the log. Only facts whose key is already logged are shuffled for comparison."""
        incoming, id_ranges = self.table.stage(self._key_masks(facts, "delivered"))
        existing = self.table.read(id_ranges)
        overlap = incoming.join(self._key_masks(existing, "known"), _BLOCK).selectExpr(
            *_BLOCK, "delivered & known AS mask"
        )
        masks, metrics = materialize_with_metrics(
            overlap.filter("mask != 0"), blocks="count(*)"
        )
        masks = broadcast_if_small(masks, metrics["blocks"] * _BLOCK_BYTES)

        def filter_by_key(df: DataFrame, matched: bool) -> DataFrame:
            masked = self._in_blocks(df).join(masks, _BLOCK, "left")
            return masked.filter(
                f"coalesce({mask_contains_sql('mask', self._key)}, false) = {matched}"
            ).select(*facts.columns)

        new_facts = filter_by_key(facts, matched=True).subtract(
            filter_by_key(existing, matched=True)
        )
        return filter_by_key(facts, matched=False).union(materialize(new_facts))

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", expr(block_id_sql(self._key)))

    def _key_masks(self, df: DataFrame, name: str) -> DataFrame:
        mask = expr(f"bit_or(shiftleft(1L, int({self._key} & 63))) AS {name}")
        return self._in_blocks(df).groupBy(*_BLOCK).agg(mask)


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*facts.drop("batch").columns).agg(
        F.min("batch").alias("batch")
    )


def _is_far_behind(stored_period: Period, period: Period) -> bool:
    days_stored = (stored_period[1] - stored_period[0]).days + 1
    days_missing = (period[1] - stored_period[1]).days
    return days_missing > max(31, 4 * days_stored)


class ChangeSet(NamedTuple):
    """The records that may have changed since a table was last written.

    ``keys`` has one row per record that has a fact from a batch after ``after_batch``, or is flagged ``due`` for
    recomputation for another reason. ``facts`` holds all facts for those records. ``ranges`` lists the fact log
    partitions to read, and ``nearby`` holds every fact in those partitions.
    """

    period: Period
    after_batch: int
    keys: DataFrame
    facts: DataFrame
    ranges: list[str]
    nearby: DataFrame


class IncrementalTable(ABC):
    """An incrementally maintained ``table`` that always matches a full rebuild from ``ledger`` for its current period.

    ``KEY`` is the record key column and ``MOMENT`` is the event time column, which is null for undated facts. Facts
    are read from ``FACT_TABLES``. ``LOOKUP_TABLES`` maps each other table in ``sources`` that the rows depend on to
    the key column used to find the records affected by a changed row, or to ``None`` if a change affects them all.
    """

    KEY: ClassVar[str]
    MOMENT: ClassVar[str]
    FACT_TABLES: ClassVar[tuple[str, ...]]
    LOOKUP_TABLES: ClassVar[Mapping[str, str | None]] = {}

    def __init__(self, table: StoredTable, ledger: FactLog, sources: Sources):
        self.table = table
        self.ledger = ledger
        self.sources = sources
        self._lookups_unseen = bool(self.LOOKUP_TABLES)

    @staticmethod
    @abstractmethod
    def facts(sources: Sources) -> DataFrame:
        """Extract the rows to log from the fact tables, which may be streaming sources."""

    def period(self) -> Period | None:
        """Return the table's period, or ``None`` if it has not been written or was last rebuilt by another job."""
        stored_period = self.table.notes().get("period")
        return stored_period and tuple(map(date.fromisoformat, stored_period))

    def advance(self, period: Period) -> None:
        """Update the table from the fact log to ``period`` in one write. The first call also applies lookup changes.

        If the period is only extended at its end, only the affected records are recomputed. Otherwise, such as at
        the year rollover, the table is fully rebuilt from that period's facts. It is also rebuilt if it is more than
        a month behind and covers less than a fifth of the period, since nearly all records are then affected.
        """
        with (
            self._revisions().pending()
            if self._lookups_unseen
            else nullcontext(Revision({}))
        ) as revision:
            self._advance(period, revision)
        self._lookups_unseen = False

    def _revisions(self) -> ChangeTracker:
        return ChangeTracker(
            self.sources,
            self.table.output,
            f"{self.table.name}_lookup",
            self.LOOKUP_TABLES,
        )

    def _advance(self, period: Period, revision: Revision) -> None:
        stored_period = self.period()
        checkpoint = self.table.notes()
        log_table = self.ledger.table
        metadata = {
            "period": list(map(str, period)),
            "ledger_version": log_table.version(),
            "batch": log_table.last_batch(),
        }
        batch_id = None if self.table.is_done(metadata["batch"]) else metadata["batch"]
        is_extension = (
            stored_period
            and stored_period[0] == period[0]
            and stored_period[1] <= period[1]
        )
        if (
            not is_extension
            or revision.everything
            or _is_far_behind(stored_period, period)
        ):
            self.table.replace(
                self._build(period),
                batch_id,
                metadata,
                rebalance=not self._has_few_folders(),
            )
            return
        stale_dfs = [
            self._concerned_by(table_name, keys)
            for table_name, keys in revision.keys.items()
        ]
        if stored_period[1] < period[1]:
            stale_dfs += self._due_on((stored_period[1] + timedelta(days=1), period[1]))
        if stale_dfs or checkpoint["batch"] != metadata["batch"]:
            change_set = self._step(
                period,
                checkpoint["batch"],
                log_table.partitions_since(checkpoint["ledger_version"]),
                stale_dfs,
            )
            self.table.upsert(
                self._changes(change_set),
                self.KEY,
                batch_id,
                lambda df: self._rows(df, change_set),
                metadata,
            )

    def _step(
        self,
        period: Period,
        after_batch: int,
        id_ranges: list[str],
        stale_dfs: list[DataFrame],
    ) -> ChangeSet:
        flagged_dfs = []
        if stale_dfs:
            keys, stale_ranges = self.ledger.stage(
                reduce(
                    DataFrame.union, (df.select(self.KEY) for df in stale_dfs)
                ).dropna()
            )
            flagged_dfs = [keys.selectExpr(self.KEY, "true AS due")]
            id_ranges = sorted({*id_ranges, *stale_ranges})
        range_facts = self.ledger.table.read(id_ranges)
        new_facts = range_facts.filter(f"batch > {after_batch}").filter(
            in_date_range(self.MOMENT, *period) | isnull(self.MOMENT)
        )
        candidate_keys = reduce(
            DataFrame.union, flagged_dfs, new_facts.selectExpr(self.KEY, "false AS due")
        )
        keys = candidate_keys.groupBy(self.KEY).agg(bool_or("due").alias("due"))
        return ChangeSet(
            period,
            after_batch,
            keys,
            skew_safe_join(range_facts, keys, self.KEY, "left_semi"),
            id_ranges,
            range_facts,
        )

    @abstractmethod
    def _build(self, period: Period) -> DataFrame:
        """Compute all rows for ``period``."""

    @abstractmethod
    def _changes(self, change_set: ChangeSet) -> DataFrame:
        """Return the key and partition of each record whose stored rows must be replaced."""

    def _rows(self, changes: DataFrame, change_set: ChangeSet) -> DataFrame:
        """Return the replacement rows for the records in ``changes``."""
        return changes

    def _has_few_folders(self) -> bool:
        """Return whether there are few enough partitions for every rebuild task to write its own file to each."""
        return False

    def _due_on(self, date_range: Period) -> list[DataFrame]:
        """Return DataFrames with the keys of the records that change when ``date_range`` is added to the period."""
        return [
            self.ledger.table.read().filter(in_date_range(self.MOMENT, *date_range))
        ]

    def _concerned_by(self, table_name: str, changed_keys: DataFrame) -> DataFrame:
        """Return the keys of the records affected by a lookup table's ``changed_keys``."""
        return changed_keys.toDF(self.KEY)
