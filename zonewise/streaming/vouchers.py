"""Streaming job that maintains each child's latest voucher award from the change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonewise.functions.calendar import (
    UNBOUNDED_PERIOD,
    RUN_DATE,
    Period,
    in_date_range,
    year_to_date,
)
from zonewise.operators.partitioning import IDS_PER_RANGE
from zonewise.operators.ranking import first_per_key
from zonewise.plans.childcare.cohorts import (
    AWARD_STATES,
    LATEST_FIRST,
    VOUCHER_LOG,
    get_voucher_changes,
)
from zonewise.plans.current import IncrementalTable, FactLog, ChangeSet
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.runner import FILES_PER_BATCH, run_streaming_update
from zonewise.workspace import resolve_output_dir


class LatestAwardsTable(IncrementalTable):
    """Each child's latest award in the period, partitioned the same way as the fact log."""

    KEY, MOMENT = "criancaid", "data"
    FACT_TABLES = (VOUCHER_LOG,)

    @staticmethod
    def facts(sources: Sources) -> DataFrame:
        """Return all awards, regardless of date."""
        awards = get_voucher_changes(sources, AWARD_STATES, *UNBOUNDED_PERIOD)
        return awards.select("criancaid", "intencaovagaid", "data", "situacao")

    def _build(self, period: Period) -> DataFrame:
        return _latest(self.ledger.table.read(), period)

    def _changes(self, change_set: ChangeSet) -> DataFrame:
        existing_awards = self.table.read(change_set.ranges).join(
            change_set.keys, self.KEY, "left_semi"
        )
        return _latest(change_set.facts, change_set.period).subtract(existing_awards)


def _latest(awards: DataFrame, period: Period) -> DataFrame:
    in_period = awards.filter(in_date_range("data", *period)).drop("batch")
    return first_per_key(in_period, ["criancaid"], f"{LATEST_FIRST}, situacao DESC")


def stream_latest_award(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    ids_per_range: int = IDS_PER_RANGE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``latest_award``, with one row per child, for the year to date as of ``run_date``.

    All awards are retained in a fact log, so none are lost when data arrives late or the run date changes. A new table
    is partitioned into ranges of ``ids_per_range`` child IDs, and each batch rewrites only the partitions in which a
    latest award changes.
    """
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    table = StoredTable(spark, output, "latest_award", partition_by="id_range")
    fact_log = FactLog(
        spark, output, "latest_award_ledger", LatestAwardsTable.KEY, ids_per_range
    )
    latest_awards = LatestAwardsTable(table, fact_log, sources)
    return run_streaming_update(
        latest_awards, sources, year_to_date(run_date), files_per_batch
    ).drop("id_range")
