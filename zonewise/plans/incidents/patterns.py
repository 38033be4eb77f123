"""Spatial and temporal incident patterns: daily spikes, repeat incidents and hotspots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, unix_date

from zonewise.functions.calendar import RUN_DATE
from zonewise.operators.grid_clusters import label_connected_cells
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.sequences import sessionize
from zonewise.plans.addresses.grading import graded_addresses
from zonewise.plans.incidents.dashboard import located, aggregate_by_address
from zonewise.plans.incidents.mart import year_incidents
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize_with_metrics


def read_dated_incidents(sources: Sources) -> DataFrame:
    """Read all incidents with a creation time, including duplicates and incidents without a nature."""
    incidents = sources.read(
        "atendimento", "id", "datacriacaoatendimento", "enderecoid"
    ).toDF("id", "created", "enderecoid")
    return incidents.filter("created IS NOT NULL")


def count_daily_incidents(incidents: DataFrame, sources: Sources) -> DataFrame:
    """Count the located ``incidents`` by actual neighbourhood (``bairro``) and ``data_ocorrencia``."""
    by_address = located(aggregate_by_address(incidents, "data_ocorrencia"), sources)
    return by_address.groupBy("bairro", "data_ocorrencia").agg(
        F.sum("incidents").alias("incidents")
    )


def incident_daily_spikes(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
    baseline_days: int = 28,
    min_incidents: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Find the days when a neighbourhood's incident count exceeded ``factor`` times its trailing daily mean."""
    sources = Sources.of(spark, source)
    daily_counts = count_daily_incidents(
        year_incidents(sources, year, run_date), sources
    )
    baseline_window = (
        Window.partitionBy("bairro")
        .orderBy(unix_date("data_ocorrencia"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = (
        coalesce(F.sum("incidents").over(baseline_window), lit(0)) / baseline_days
    )
    return (
        daily_counts.withColumn("baseline", baseline)
        .filter(f"dayofyear(data_ocorrencia) > {baseline_days}")
        .filter(f"incidents >= {min_incidents} AND incidents > {factor}D * baseline")
    )


def repeat_incident_episodes(
    spark: SparkSession, source: Source, gap_hours: float = 48.0
) -> DataFrame:
    """Sessionize incidents by address with a maximum gap of ``gap_hours``, keeping episodes of two or more."""
    sources = Sources.of(spark, source)
    episodes = sessionize(
        read_dated_incidents(sources).distinct(),
        "enderecoid",
        "created",
        timedelta(hours=gap_hours),
    )
    neighbourhoods = graded_addresses(sources).selectExpr("id AS enderecoid", "bairro")
    return (
        episodes.withColumnRenamed("events", "incidents")
        .filter("incidents > 1")
        .join(neighbourhoods, "enderecoid")
    )


def incident_hotspot_clusters(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
    cells_per_degree: int = 512,
    factor: float = 2.0,
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``factor`` times the mean incident count into hotspots."""
    sources = Sources.of(spark, source)
    counts = (
        located(aggregate_by_address(year_incidents(sources, year, run_date)), sources)
        .groupBy(
            expr(f"int(floor(longitude * {cells_per_degree})) AS cell_x"),
            expr(f"int(floor(latitude * {cells_per_degree})) AS cell_y"),
        )
        .agg(F.sum("incidents").alias("incidents"))
    )
    cells, metrics = materialize_with_metrics(
        counts, cells="count(*)", incidents="coalesce(sum(incidents), 0)"
    )
    dense_cells = cells.filter(
        f"incidents * {metrics['cells']}D >= {factor * metrics['incidents']}D"
    )

    hotspot_key = ["hotspot_x", "hotspot_y"]
    labelled = label_connected_cells(dense_cells).toDF(*cells.columns, *hotspot_key)
    totals = labelled.groupBy(*hotspot_key).agg(
        count("*").alias("hotspot_cells"), F.sum("incidents").alias("hotspot_incidents")
    )
    return skew_safe_join(labelled, totals, hotspot_key).select(
        *cells.columns, *totals.columns
    )
