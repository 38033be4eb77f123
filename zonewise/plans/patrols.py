"""Incident counts near childcare units, for patrol planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewise.functions.calendar import RUN_DATE
from zonewise.operators.columns import with_pushdown_barrier
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.radius import aggregate_within_radius
from zonewise.operators.spatial_join import POINT
from zonewise.plans.addresses.grading import (
    IS_LOCATED,
    AddressGrader,
    addresses,
    lookup_addresses,
)
from zonewise.plans.incidents.dashboard import IS_CRIME, aggregate_by_address
from zonewise.plans.incidents.mart import year_incidents
from zonewise.sources.catalog import Source, Sources


def incidents_near_childcare_units(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
    radius_m: float = 200.0,
) -> DataFrame:
    """Count the year's incidents and crimes within ``radius_m`` of each located childcare unit.

    A unit with several addresses uses the one with the lowest id. An incident counts towards every unit in range,
    regardless of neighbourhood boundaries.
    """
    sources = Sources.of(spark, source)
    offers = sources.read("vagaporunidade", "unidadeid", "enderecoid").dropna()
    unit_addresses = offers.groupBy("unidadeid").agg(
        F.min("enderecoid").alias("enderecoid")
    )
    locations = (
        AddressGrader(sources)
        .official_index.join_first(lookup_addresses(offers, sources))
        .filter(IS_LOCATED)
    )
    locations = locations.selectExpr(
        "id AS enderecoid", "bairro_coordenada AS bairro", *POINT
    )
    units = skew_safe_join(
        unit_addresses,
        locations,
        "enderecoid",
        "inner",
        sources.hot_keys("vagaporunidade", "enderecoid"),
    )

    incidents = year_incidents(sources, year, run_date)
    counts = aggregate_by_address(
        incidents, crimes=f"count_if({IS_CRIME})", last_day="max(data_ocorrencia)"
    )
    points = counts.join(
        with_pushdown_barrier(
            addresses(sources).selectExpr("id AS enderecoid", *POINT)
        ),
        "enderecoid",
    )
    nearby_counts = aggregate_within_radius(
        units, points, radius_m, incidents="sum", crimes="sum", last_day="max"
    )
    return nearby_counts.select(
        "unidadeid", "bairro", "incidents", "crimes", "last_day"
    ).fillna(0)
