"""Nightly incremental update of both marts for new source files and the run date, with a change log per run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.calendar import RUN_DATE, year_to_date
from zonewise.operators.partitioning import IDS_PER_RANGE
from zonewise.plans.childcare import mart as childcare
from zonewise.plans.childcare.maintenance import IncrementalChildcareMart
from zonewise.plans.corrections import CorrectedAddresses
from zonewise.plans.current import IncrementalTable, FactLog
from zonewise.plans.incidents import mart as incidents
from zonewise.plans.incidents.maintenance import IncrementalIncidentMart
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.deliveries import ProcessedFileTracker, filter_by_load_time
from zonewise.sources.publishing import publish_partitions
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

YEAR_BOUNDARY_RUN_DATES = (
    date(2025, 12, 30),
    date(2025, 12, 31),
    date(2026, 1, 31),
    RUN_DATE,
)

CHANGE_KEY = ("run_date", "target", "record_id", "record_day", "category", "bairro")
_INCIDENT_CHANGE_EXPRS = (
    "'incidents'",
    "atendimento_id",
    "data_ocorrencia",
    "tipo_ocorrencia",
    "bairro",
)
_CHILDCARE_CHANGE_EXPRS = (
    "situacao",
    "criancaid",
    "data_referencia",
    "turma",
    "bairro",
)


class ChangeLog:
    """The ``<mart>_changes`` table, which holds the row count delta for each record and run date.

    It is derived from the mart's committed versions and checkpoints the last version processed,
    so a failure between the mart write and the log write neither loses nor duplicates a change.
    """

    def __init__(self, mart: IncrementalTable, key_exprs: Sequence[str]):
        self._mart, self._described_by = mart, key_exprs
        self._log = StoredTable(
            mart.table.spark,
            mart.table.output,
            f"{mart.table.name}_changes",
            "run_date",
        )

    def catch_up(self) -> None:
        """Append the mart's changes since the last logged version, reading only the directories that were replaced."""
        table = self._mart.table
        period = self._mart.period()
        if period and not self._log.is_done(table.version()):
            deltas = [
                df.selectExpr(f"DATE '{period[1]}'", *self._described_by, sign).toDF(
                    *CHANGE_KEY, "delta"
                )
                for df, sign in zip(
                    table.changes_since(self._log.last_batch() or 0), ("-1", "1")
                )
            ]
            self._log.append(
                _sum_deltas(DataFrame.union(*deltas)),
                table.version(),
                fold=_sum_deltas,
                rebalance=False,
            )

    def read(self, run_dates: Sequence[date]) -> DataFrame:
        """Return the net changes for ``run_dates``. Dates with a single load are already net and skip aggregation."""
        days = set(map(str, run_dates))
        multi_load_days = days & {
            day for day, loads in self._log.load_sizes().items() if len(loads) > 1
        }
        single_load_df = self._log.read(days - multi_load_days)
        return (
            single_load_df.unionByName(_sum_deltas(self._log.read(multi_load_days)))
            if multi_load_days
            else single_load_df
        )


def _sum_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*CHANGE_KEY)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )


def run_nightly_loads(
    mart: IncrementalTable,
    change_log: ChangeLog,
    sources: Sources,
    run_dates: Sequence[date],
    cutoff: date,
) -> None:
    """Update a mart for each run date. The first run ingests new rows loaded before ``cutoff``; the last, the rest.

    Dates that the mart has already reached are skipped, except for the last date, which always runs.
    """
    file_tracker = ProcessedFileTracker(
        sources, mart.table.output, f"{mart.table.name}_files", mart.FACT_TABLES
    )
    batch = file_tracker.pending()
    current_period = mart.period()
    pending_dates = [
        day for day in run_dates[:-1] if not current_period or day > current_period[1]
    ] + [run_dates[-1]]
    change_log.catch_up()
    for run_number, run_date in enumerate(pending_dates, start=1):
        is_first = run_number == 1
        is_last = run_number == len(pending_dates)
        if (is_first or is_last) and batch.changed:
            load_time_bounds = None if is_first else cutoff, None if is_last else cutoff
            mart.ledger.record_unknown(
                mart.facts(
                    filter_by_load_time(
                        batch.sources, mart.FACT_TABLES, *load_time_bounds
                    )
                )
            )
        mart.advance(year_to_date(run_date))
        change_log.catch_up()
    file_tracker.acknowledge(batch)


def nightly_mart_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_dates: Sequence[date] = YEAR_BOUNDARY_RUN_DATES,
    cutoff: date = date(2026, 2, 1),
    ids_per_range: int = IDS_PER_RANGE,
    publish_to: str | None = None,
) -> DataFrame:
    """Incrementally update the incident and childcare marts for each of ``run_dates`` and return the changes.

    Schedule it nightly with today as the only date. It ingests new source files, after which both marts match a
    full rebuild for that date. Even without new files, rows are added when their date is reached and removed after
    a later award or the year rollover. Runs are idempotent, and an interrupted run resumes.
    Lookup tables may be re-exported every night; only the records affected by changed rows are recomputed.
    Coordinate corrections made by ``propagate_address_changes`` in this ``output`` are preserved. With
    ``publish_to``, the marts are also published to that namespace, where a run swaps only the partitions it changed.

    Passing several dates replays history: rows with a ``datacarga`` on or after ``cutoff`` are deferred to the last.
    The result holds the row count ``delta`` for each run date, record, day, category and neighbourhood.
    """
    if not run_dates:
        raise ValueError("run_dates must name at least one day")
    sources, output = Sources.of(spark, source).reopened(), resolve_output_dir(
        spark, output
    )
    addresses = CorrectedAddresses(sources, output)

    def update_mart(
        mart_cls: type[IncrementalIncidentMart | IncrementalChildcareMart],
        table: StoredTable,
        key_exprs: Sequence[str],
    ) -> DataFrame:
        mart = mart_cls(
            table,
            FactLog(spark, output, f"{table.name}_ledger", mart_cls.KEY, ids_per_range),
            sources,
            addresses,
        )
        change_log = ChangeLog(mart, key_exprs)
        run_nightly_loads(mart, change_log, sources, run_dates, cutoff)
        publish_partitions(table, publish_to)
        return change_log.read(run_dates)

    changes = run_concurrently(
        spark,
        lambda: update_mart(
            IncrementalIncidentMart,
            incidents.get_mart_table(spark, output),
            _INCIDENT_CHANGE_EXPRS,
        ),
        lambda: update_mart(
            IncrementalChildcareMart,
            childcare.mart_table(spark, output),
            _CHILDCARE_CHANGE_EXPRS,
        ),
    )
    return DataFrame.union(*changes)
