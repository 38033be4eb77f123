"""Neighbourhood scorecard combining incident and childcare demand metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zonewise.functions.calendar import RUN_DATE
from zonewise.plans.boundaries.zones import IS_OFFICIAL, features
from zonewise.plans.childcare.cohorts import QUEUED
from zonewise.plans.childcare.mart import build_located_cohorts
from zonewise.plans.incidents.dashboard import (
    IS_CRIME,
    aggregate_by_address,
    join_mart_neighbourhoods,
)
from zonewise.plans.incidents.mart import year_incidents
from zonewise.session import run_concurrently
from zonewise.sources.catalog import Source, Sources


def _count_incidents(sources: Sources, year: int | None, run_date: date) -> DataFrame:
    by_address = aggregate_by_address(
        year_incidents(sources, year, run_date), crimes=f"count_if({IS_CRIME})"
    )
    by_neighbourhood = join_mart_neighbourhoods(by_address, sources).groupBy("bairro")
    return by_neighbourhood.agg(
        F.sum("incidents").alias("incidents"), F.sum("crimes").alias("crimes")
    )


def _count_children(sources: Sources, run_date: date) -> DataFrame:
    children = build_located_cohorts(sources, run_date).selectExpr(
        "bairro", "criancaid", f"situacao = '{QUEUED}' AS queued"
    )
    return (
        children.distinct()
        .groupBy("bairro")
        .agg(
            expr("count_if(queued) AS queued_children"),
            expr("count_if(NOT queued) AS voucher_children"),
        )
    )


def neighbourhood_scorecard(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each official neighbourhood's area, incident density and counts of queued and voucher children."""
    sources = Sources.of(spark, source)
    official_zones = features(sources, IS_OFFICIAL, "shape_area").withColumnRenamed(
        "name", "bairro"
    )
    areas = official_zones.groupBy("bairro").agg(
        expr("sum(shape_area) / 1e6 AS area_km2")
    )
    incident_counts, child_counts = run_concurrently(
        spark,
        lambda: _count_incidents(sources, year, run_date),
        lambda: _count_children(sources, run_date),
    )
    return (
        areas.join(incident_counts, "bairro", "left")
        .join(child_counts, "bairro", "left")
        .fillna(0, ["incidents", "crimes", "queued_children", "voucher_children"])
        .selectExpr(
            "bairro",
            "area_km2",
            "incidents",
            "crimes",
            "IF(area_km2 > 0, incidents / area_km2, NULL) AS incidents_per_km2",
            "queued_children",
            "voucher_children",
        )
    )
