"""Incremental updates and backfills for the stored incident mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, isnull

from zonewise.functions.calendar import (
    UNBOUNDED_PERIOD,
    RUN_DATE,
    Period,
    month_end,
    in_date_range,
    year_reporting_period,
)
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.partitioning import IDS_PER_RANGE
from zonewise.plans.address_index import AddressIndex
from zonewise.plans.addresses.grading import AddressLookup, AddressGrader
from zonewise.plans.corrections import CorrectedAddresses
from zonewise.plans.current import IncrementalTable, FactLog, ChangeSet
from zonewise.plans.incidents.mart import (
    BY_DAY,
    BY_MONTH,
    INCIDENT_TYPES,
    aggregate_incidents,
    get_mart_grader,
    label,
    build_mart_rows,
    get_mart_table,
    build_nature_flags,
    enrich_incidents,
    read_incidents,
)
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.deliveries import ProcessedFileTracker, filter_by_load_time
from zonewise.sources.publishing import publish_partitions
from zonewise.sources.tables import StoredTable
from zonewise.workspace import resolve_output_dir

QUARTERLY_DELIVERIES = (date(2026, 4, 1), date(2026, 7, 1), date(2026, 10, 1))
LATE_MONTHS = (date(2026, 8, 1), date(2026, 9, 1))
MONTH_BYTES = 2**29


class IncrementalIncidentMart(IncrementalTable):
    """An incident mart updated incrementally as data arrives, addresses are corrected and the run date advances.

    Incident rows and nature links can reach the fact log in either order. An incident enters the mart once both are
    present and its date is in the reporting period. An update locates only the incidents that became complete,
    changed type or address, or entered the period, and rewrites only their partitions. The table is partitioned by
    month until a month exceeds ``month_bytes``, and by day from then on. With ``history``, each row also records the
    batch that completed its incident and the batch that last changed its type.
    """

    KEY, MOMENT = "atendimento_id", "created"
    FACT_TABLES = ("atendimento", "atendimentonatureza")
    LOOKUP_TABLES = {"endereco": "id", "natureza": None, "dim_geometria": None}

    def __init__(
        self,
        table: StoredTable,
        ledger: FactLog,
        sources: Sources,
        addresses: AddressLookup,
        month_bytes: int = MONTH_BYTES,
        history: bool = False,
    ):
        super().__init__(table, ledger, sources)
        self._grader = AddressGrader(sources)
        self._addresses = addresses
        self._month_bytes = month_bytes
        self._extra = ("inserted_in", "updated_in") if history else ()

    @staticmethod
    def facts(sources: Sources) -> DataFrame:
        """Union incident rows of all dates with their nature links, including links to natures not yet known."""
        links = sources.read(
            "atendimentonatureza", "atendimentoid", "naturezaid"
        ).dropna()
        incidents = read_incidents(sources, *UNBOUNDED_PERIOD)
        return incidents.unionByName(
            links.toDF("atendimento_id", "naturezaid"), allowMissingColumns=True
        )

    def advance(self, period: Period) -> None:
        """Update the mart, and repartition it by day if a monthly partition exceeds the size limit."""
        super().advance(period)
        max_partition_bytes = max(
            (sum(sizes.values()) for sizes in self.table.load_sizes().values()),
            default=0,
        )
        if (
            self.table.partition_by == BY_MONTH
            and max_partition_bytes > self._month_bytes
        ):
            mart_df, self.table.partition_by = self.table.read(private=True), BY_DAY
            self.table.replace(mart_df, notes=self.table.notes())

    def _build(self, period: Period) -> DataFrame:
        in_period = in_date_range(self.MOMENT, *period)
        range_facts = self.ledger.table.read(self.ledger.ranges_with(in_period))
        incident_facts = range_facts.filter(in_period)
        addresses_df = self._grader.correct_per_zone(
            self._addresses.cleaned(incident_facts)
        )
        incidents = self._incidents(range_facts.filter(in_period | isnull(self.MOMENT)))
        return enrich_incidents(
            incidents,
            addresses_df,
            find_hot_keys(incident_facts, "enderecoid"),
            *self._extra,
        )

    def _has_few_folders(self) -> bool:
        return self.table.partition_by == BY_MONTH

    def _concerned_by(self, table_name: str, changed_keys: DataFrame) -> DataFrame:
        return AddressIndex(self.table, self.ledger.ids_per_range).rows_at(changed_keys)

    def _changes(self, change_set: ChangeSet) -> DataFrame:
        incidents = (
            self._incidents(change_set.facts)
            .filter(in_date_range(self.MOMENT, *change_set.period))
            .join(change_set.keys, self.KEY)
        )
        changed = incidents.filter(
            f"due OR coalesce(updated_in, inserted_in) > {change_set.after_batch}"
        )
        return label(changed).select(*changed.columns, self.table.partition_by)

    def _rows(self, changes: DataFrame, change_set: ChangeSet) -> DataFrame:
        addresses_df = self._grader.correct_per_zone(self._addresses.cleaned(changes))
        return enrich_incidents(
            changes, addresses_df, find_hot_keys(changes, "enderecoid"), *self._extra
        )

    def _incidents(self, facts: DataFrame) -> DataFrame:
        # A type can only be replaced by a higher-priority one, so it takes effect in the first batch to set its flag.
        type_batches = ", ".join(
            f"min(IF(getbit(flags, {bit}) = 1, batch, NULL))"
            for bit in range(len(INCIDENT_TYPES))
        )
        insert_batch = "greatest(min(IF(created IS NULL, NULL, batch)), min(IF(flags IS NULL, NULL, batch)))"
        return aggregate_incidents(
            skew_safe_join(
                facts, build_nature_flags(self._grader.sources), "naturezaid"
            ),
            expr(f"{insert_batch} AS inserted_in"),
            expr(
                f"IF(coalesce({type_batches}) > {insert_batch}, coalesce({type_batches}), NULL) AS updated_in"
            ),
        )


def incident_mart_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int | None = None,
    run_date: date = RUN_DATE,
    cutoffs: Sequence[date] = QUARTERLY_DELIVERIES,
    ids_per_range: int = IDS_PER_RANGE,
    month_bytes: int = MONTH_BYTES,
) -> DataFrame:
    """Upsert source data in batches split at ``cutoffs``, inserting late incidents and reclassifying on late natures.

    ``inserted_in`` and ``updated_in`` record the batch that completed an incident and the one that last changed its
    type. Once those batches are merged, each later run adds one batch with any newly delivered data, regardless of
    its ``datacarga``, and updates the table to that run's date and to the current addresses and dimensions.
    ``ids_per_range`` sets the partition width of a new fact log, and ``month_bytes`` is the monthly partition size
    above which the table switches to daily partitions.
    """
    sources = Sources.of(spark, source).reopened()
    output = resolve_output_dir(spark, output)
    table = get_mart_table(spark, output, "incident_mart_merged")
    period = year_reporting_period(year, run_date)
    ledger = FactLog(
        spark, output, "incident_ledger", IncrementalIncidentMart.KEY, ids_per_range
    )
    mart = IncrementalIncidentMart(
        table, ledger, sources, AddressLookup(sources), month_bytes, history=True
    )
    file_tracker = ProcessedFileTracker(
        sources, output, "incident_files", mart.FACT_TABLES
    )
    pending_files = file_tracker.pending()
    is_resumed = ledger.table.exists()
    # The cutoff batches scan the full tables even on a resumed run, so they cover every file present at the start.
    if not is_resumed:
        file_tracker.acknowledge(pending_files)
    for batch_id, load_window in enumerate(pairwise([None, *cutoffs, None]), start=1):
        if not ledger.table.is_done(batch_id):
            ledger.record(
                mart.facts(
                    filter_by_load_time(sources, mart.FACT_TABLES, *load_window)
                ),
                batch_id,
            )
            mart.advance(period)
    if is_resumed and pending_files.changed:
        ledger.record_unknown(mart.facts(pending_files.sources))
        file_tracker.acknowledge(pending_files)
    mart.advance(period)
    return table.read()


def rebuild_months(
    table: StoredTable,
    grader: AddressGrader,
    months: Sequence[date],
    run_date: date = RUN_DATE,
) -> int:
    """Overwrite the mart's partitions for ``months`` from the sources, leaving other months' files untouched."""
    months = [month.replace(day=1) for month in months]
    if not months:
        return 0
    in_months = reduce(
        or_,
        (
            in_date_range("datacriacaoatendimento", month, month_end(month))
            for month in months
        ),
    )
    filtered_sources = grader.sources.replacing(
        atendimento=grader.sources.read("atendimento").filter(in_months)
    )
    days = [
        month.replace(day=day + 1)
        for month in months
        for day in range(month_end(month).day)
    ]
    return table.replace_partitions(
        build_mart_rows(filtered_sources, min(months), run_date, grader), days
    )


def incident_mart_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    months: Sequence[date] = LATE_MONTHS,
    first_load: date = date(2026, 8, 1),
    publish_to: str | None = None,
) -> DataFrame:
    """Backfill ``months`` of the stored mart with late-arriving data, and summarise the table by month and type.

    If the mart does not exist yet, it is first built for the previous and current year from data
    loaded before ``first_load``. Coordinate corrections are preserved, and the published table in the
    ``publish_to`` namespace is pointed at the rebuilt partitions.
    """
    sources = Sources.of(spark, source)
    table = get_mart_table(spark, resolve_output_dir(spark, output))
    sources = CorrectedAddresses(sources, table.output).sources()
    grader = get_mart_grader(table, sources)
    if not table.exists():
        initial_sources = filter_by_load_time(
            sources, IncrementalIncidentMart.FACT_TABLES, None, first_load
        )
        table.replace(
            build_mart_rows(
                initial_sources, date(run_date.year - 1, 1, 1), run_date, grader
            )
        )
    rebuild_months(table, grader, months, run_date)
    publish_partitions(table, publish_to)
    return (
        table.read()
        .groupBy("mes_ano", "tipo_ocorrencia")
        .agg(
            count("*").alias("row_count"),
            count_distinct("atendimento_id").alias("incidents"),
            count_distinct("bairro").alias("neighbourhoods"),
        )
    )
