"""Streaming jobs that incrementally update the incident mart and hourly incident counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.calendar import RUN_DATE, year_reporting_period
from zonewise.operators.joins import find_hot_keys
from zonewise.plans.addresses.grading import IS_DIVERGENT, AddressLookup, AddressGrader
from zonewise.plans.current import FactLog
from zonewise.plans.incidents.maintenance import IncrementalIncidentMart
from zonewise.plans.incidents.mart import get_mart_table, join_addresses
from zonewise.plans.incidents.patterns import read_dated_incidents
from zonewise.sources.catalog import Source, Sources
from zonewise.sources.tables import StoredTable
from zonewise.streaming.runner import (
    FILES_PER_BATCH,
    with_streaming_tables,
    catch_up,
    deduplicate_stream,
    run_streaming_update,
)
from zonewise.workspace import materialize, resolve_output_dir


def stream_incident_mart(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    year: int | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``incident_mart_live`` from the incident and incident nature streams.

    Both streams are written to a fact log, so either side of the join can arrive arbitrarily late, and a future-dated
    incident appears once the run date reaches it. Each run also applies any inserts, updates and deletes of
    addresses, natures and boundaries since the previous run.
    """
    sources = Sources.of(spark, source).reopened()
    output = resolve_output_dir(spark, output)
    fact_log = FactLog(
        spark, output, "incident_mart_live_ledger", IncrementalIncidentMart.KEY
    )
    mart = IncrementalIncidentMart(
        get_mart_table(spark, output, "incident_mart_live"),
        fact_log,
        sources,
        AddressLookup(sources),
    )
    return run_streaming_update(
        mart, sources, year_reporting_period(year, run_date), files_per_batch
    )


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("day", "hour_start", "bairro")
    return grouped.agg(
        F.sum("incidents").alias("incidents"), F.sum("divergent").alias("divergent")
    )


def stream_incident_hourly_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``incident_hourly_counts``: incidents per hour and coordinate-derived neighbourhood.

    ``divergent`` counts the incidents whose entered neighbourhood does not match their coordinates.
    """
    sources = Sources.of(spark, source)
    output = resolve_output_dir(spark, output)
    table = StoredTable(spark, output, "incident_hourly_counts", partition_by="day")
    grader = AddressGrader(sources)
    address_lookup = AddressLookup(sources)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        incidents = materialize(batch_df)
        graded_addresses = grader.grade(address_lookup.cleaned(incidents))
        # Avoid date_trunc, which converts through the session time zone and is affected by daylight-saving gaps.
        increments = join_addresses(
            incidents, graded_addresses, find_hot_keys(incidents, "enderecoid")
        ).selectExpr(
            "to_date(created) AS day",
            "timestampadd(HOUR, hour(created), CAST(to_date(created) AS timestamp_ntz)) AS hour_start",
            "bairro_coordenada AS bairro",
            "1 AS incidents",
            f"IF({IS_DIVERGENT}, 1, 0) AS divergent",
        )
        table.accumulate(increments, _aggregate_hourly, batch_id)

    incident_stream = read_dated_incidents(
        with_streaming_tables(sources, files_per_batch, "atendimento")
    )
    catch_up(deduplicate_stream(incident_stream), output, table.name, write_batch)
    return table.read().drop("day")
