"""Propagate coordinate corrections to the stored marts without rebuilding them or modifying the sources."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonewise.functions.calendar import RUN_DATE
from zonewise.operators.columns import conform_to_schema
from zonewise.operators.joins import HotKeys, find_hot_keys, skew_safe_join
from zonewise.operators.partitioning import IDS_PER_RANGE
from zonewise.operators.ranking import first_per_key
from zonewise.operators.spatial_join import POINT
from zonewise.plans.address_index import (
    ADDRESS_COLUMN,
    ADDRESS_SELECT_EXPR,
    AddressIndex,
)
from zonewise.plans.addresses.repair import repair_coordinates
from zonewise.plans.boundaries.zones import CombinedLayerIndex
from zonewise.plans.childcare import mart as childcare
from zonewise.plans.childcare.cohorts import COHORT_COLUMNS, with_region_name
from zonewise.plans.corrections import CorrectedAddresses, get_moved_addresses
from zonewise.plans.incidents.mart import (
    MART_COLUMNS,
    get_mart_grader,
    incident_mart,
    get_mart_table,
    join_addresses,
)
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.publishing import publish_partitions
from zonewise.sources.tables import StoredTable
from zonewise.workspace import materialize, resolve_output_dir

ADDRESS_CHANGE_SCHEMA = {"id": "bigint", "latitude": "double", "longitude": "double"}


def get_changed_addresses(changes: DataFrame, sources: Sources) -> DataFrame:
    """Return the cleaned addresses listed in ``changes``, with their new coordinates.

    Changes are deduplicated by id, keeping the lowest ``(latitude, longitude)``.
    """
    deduplicated = first_per_key(
        conform_to_schema(changes, ADDRESS_CHANGE_SCHEMA, "the address changes"),
        ["id"],
        "latitude, longitude",
    )
    return materialize(get_moved_addresses(materialize(deduplicated), sources))


def _relocate(
    index: AddressIndex,
    key: str,
    places: DataFrame,
    locate: Callable[[DataFrame, HotKeys], DataFrame],
) -> int:
    """Recompute the records at these addresses with ``locate`` and upsert them, skipping unchanged coordinates."""
    with index.records_at(places) as records:
        new_points = places.selectExpr(
            f"id AS {ADDRESS_COLUMN}", "struct(longitude, latitude) AS point"
        )
        moved = skew_safe_join(records, new_points, ADDRESS_COLUMN, "inner").filter(
            "struct(longitude, latitude) != point"
        )
        # Drop the columns tied to the old point so that distinct() collapses rows fanned out by overlapping zones.
        unlocated = moved.drop(
            "point", "bairro", "nucleo", "cep", *POINT
        ).withColumnRenamed(ADDRESS_COLUMN, "enderecoid")
        return index.mart.upsert(
            unlocated.distinct(),
            key,
            to_rows=lambda df: locate(df, find_hot_keys(df, "enderecoid")),
        )


def relocate_incidents(index: AddressIndex, places: DataFrame, sources: Sources) -> int:
    """Relocate the stored incidents at the :func:`get_changed_addresses` output and return the rewritten row count."""

    def locate(incidents: DataFrame, hot_keys: HotKeys) -> DataFrame:
        located = get_mart_grader(index.mart, sources).correct_per_zone(places)
        return join_addresses(incidents, located, hot_keys).selectExpr(
            *MART_COLUMNS, ADDRESS_SELECT_EXPR
        )

    return _relocate(index, "atendimento_id", places, locate)


def relocate_children(index: AddressIndex, places: DataFrame, sources: Sources) -> int:
    """Relocate the stored children at the :func:`get_changed_addresses` output and return the rewritten row count."""

    def locate(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
        enriched = with_region_name(join_addresses(entries, places, hot_keys), sources)
        located = childcare.locate_homes(enriched, CombinedLayerIndex(sources))
        return located.selectExpr(
            *COHORT_COLUMNS, ADDRESS_SELECT_EXPR, childcare.CHILD_PARTITION_COLUMN
        )

    return _relocate(index, "criancaid", places, locate)


def propagate_address_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    changes: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
    publish_to: str | None = None,
) -> DataFrame:
    """Apply address corrections to both stored marts and return all their rows with a ``relocated`` flag.

    ``changes`` is a Parquet table of ``id, latitude, longitude`` and defaults to the repairs found by
    ``repair_coordinates``. A secondary index on each mart maps addresses to records, so only the affected partitions
    are read and rewritten. A missing mart or index is built first, range-partitioned by ``ids_per_range`` children
    or addresses. Reapplying the same changes writes nothing.

    The changes are persisted in ``corrected_points``, so nightly updates and backfills of these marts also apply them
    to existing and new records, until the address's coordinates change in the source. The marts' tables in the
    ``publish_to`` namespace are repointed to the rewritten partitions.
    """
    sources, output = Sources.of(spark, source), resolve_output_dir(spark, output)
    batch = (
        spark.read.parquet(changes)
        if changes
        else repair_coordinates(spark, sources).filter("repair != 'none'")
    )
    changed_addresses = get_changed_addresses(batch, sources)
    location_columns = ("latitude", "longitude", "bairro")
    CorrectedAddresses(sources, output, ids_per_range).record(changed_addresses)

    def read_with_moved_flag(table: StoredTable, *columns: str) -> DataFrame:
        moved_ids = changed_addresses.selectExpr(
            f"id AS {ADDRESS_COLUMN}", "true AS moved"
        )
        return skew_safe_join(
            table.read(private=True), moved_ids, ADDRESS_COLUMN
        ).selectExpr(*columns, "moved IS NOT NULL")

    def update_incident_mart() -> DataFrame:
        table = get_mart_table(spark, output)
        if not table.exists():
            incident_mart(spark, sources, output, run_date=run_date)
        relocate_incidents(
            AddressIndex(table, ids_per_range), changed_addresses, sources
        )
        publish_partitions(table, publish_to)
        return read_with_moved_flag(
            table,
            "'incidents'",
            "atendimento_id",
            "data_ocorrencia",
            *location_columns,
            "string(NULL)",
        )

    def update_childcare_mart() -> DataFrame:
        table = childcare.mart_table(spark, output)
        if not table.exists():
            childcare.store_childcare_mart(
                sources, output, run_date, ids_per_range=ids_per_range
            )
        relocate_children(
            AddressIndex(table, ids_per_range), changed_addresses, sources
        )
        publish_partitions(table, publish_to)
        return read_with_moved_flag(
            table,
            "situacao",
            "criancaid",
            "data_referencia",
            *location_columns,
            "nucleo",
        )

    combined = DataFrame.union(
        *run_concurrently(spark, update_incident_mart, update_childcare_mart)
    )
    return combined.toDF(
        "target", "record_id", "record_day", *location_columns, "nucleo", "relocated"
    )
