"""Dashboard aggregates of the incident mart.

Incidents are pre-aggregated by address before the address join to avoid skew: an address with many
incidents contributes only a few rows to the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from zonewise.functions import verdicts
from zonewise.functions.calendar import RUN_DATE
from zonewise.operators.ranking import top_n_per_key
from zonewise.plans.addresses.grading import (
    AddressGrader,
    addresses,
    graded_addresses,
    located_addresses,
)
from zonewise.plans.boundaries.zones import IS_OFFICIAL, features
from zonewise.plans.incidents.mart import (
    CRIME,
    OPEN_STATUSES,
    OTHER_TYPE,
    INCIDENT_TYPES,
    year_incidents,
)
from zonewise.sources.catalog import Source, Sources

IS_CRIME = f"tipo_ocorrencia = '{CRIME.label}'"


def aggregate_by_address(
    incidents: DataFrame, *group_cols: str, **measures: str
) -> DataFrame:
    """Count ``incidents`` and compute the named SQL aggregates, grouped by ``enderecoid`` and ``group_cols``."""
    aggregates = (
        expr(f"{sql} AS {name}")
        for name, sql in {"incidents": "count(*)", **measures}.items()
    )
    return incidents.groupBy("enderecoid", *group_cols).agg(*aggregates)


def located(counts: DataFrame, sources: Sources) -> DataFrame:
    """Filter per-address rows to those in an official zone, adding the zone name as ``bairro`` and the coordinates."""
    return counts.join(located_addresses(sources), "enderecoid")


def join_mart_neighbourhoods(counts: DataFrame, sources: Sources) -> DataFrame:
    """Join per-address rows to each distinct ``bairro`` they have in the mart, flagging one as ``first_name``."""
    corrected = (
        AddressGrader(sources)
        .correct_per_zone(addresses(sources))
        .selectExpr("id AS enderecoid", "bairro")
    )
    ranked = corrected.selectExpr(
        "*",
        "dense_rank() OVER (PARTITION BY enderecoid ORDER BY bairro) AS name_number",
    )
    return counts.join(ranked.distinct(), "enderecoid", "left").selectExpr(
        "* EXCEPT (name_number)", "coalesce(name_number, 1) = 1 AS first_name"
    )


def incident_dashboard_cube(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count distinct incidents for every combination of the neighbourhood, month and type dimensions.

    ``level`` is the grouping ID: it adds 4, 2 and 1 respectively for each dimension that is rolled up. An
    incident in overlapping zones is counted in each neighbourhood, but only once in totals across them.
    """
    sources = Sources.of(spark, source)
    dimensions = ["bairro", "mes_ano", "tipo_ocorrencia"]
    measures = ["incidents", "open_incidents"]
    incidents = year_incidents(sources, year, run_date)
    counts = aggregate_by_address(
        incidents,
        *dimensions[1:],
        open_incidents=f"count_if(status_code IN {OPEN_STATUSES})",
    )
    sums = (F.sum(measure).alias(measure) for measure in measures)
    base_counts = (
        join_mart_neighbourhoods(counts, sources)
        .groupBy(*dimensions, "first_name")
        .agg(*sums)
    )
    deduped_sums = (
        expr(f"IF(grouping(bairro) = 1, sum(IF(first_name, {m}, 0)), sum({m})) AS {m}")
        for m in measures
    )
    cube = base_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), *deduped_sums
    )
    return cube.select("level", *dimensions, *measures)


def incident_weekday_hour_profile(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count incidents by type for each of the 168 hours of the week, including hours with no incidents."""
    hour_of_week = expr("(ordem_dia_semana - 1) * 24 + hour(created) AS hour")
    counts = (
        year_incidents(Sources.of(spark, source), year, run_date)
        .groupBy("tipo_ocorrencia", hour_of_week)
        .count()
    )
    profiles = counts.groupBy("tipo_ocorrencia").agg(
        expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
        F.sum("count").alias("total"),
    )
    return profiles.selectExpr(
        "*", "explode(sequence(0, 7 * 24 - 1)) AS hour"
    ).selectExpr(
        "tipo_ocorrencia",
        "int(hour DIV 24) + 1 AS ordem_dia_semana",
        "hour % 24 AS hour_of_day",
        "coalesce(by_hour[hour], 0) AS incidents",
        "incidents / total AS share",
    )


def location_quality_trend(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute the share of incidents recorded with the correct neighbourhood, by month and reporting channel."""
    sources = Sources.of(spark, source)
    group_cols = ["mes_ano", "origem_registro"]
    monthly = (
        aggregate_by_address(year_incidents(sources, year, run_date), *group_cols)
        .join(
            graded_addresses(sources).selectExpr("id AS enderecoid", "verdict"),
            "enderecoid",
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(incidents) AS incidents"),
            expr(f"sum(IF(verdict = '{verdicts.OK}', incidents, 0)) AS ok"),
            expr(
                f"sum(IF(verdict = '{verdicts.WRONG_NEIGHBOURHOOD}', incidents, 0)) AS divergent"
            ),
        )
    )
    window = "OVER (PARTITION BY origem_registro ORDER BY mes_ano)"
    is_consecutive_month = f"lag(mes_ano) {window} = add_months(mes_ano, -1)"
    return monthly.selectExpr(
        "*",
        "ok / incidents AS ok_share",
        f"IF({is_consecutive_month}, lag(ok / incidents) {window}, NULL) AS previous_ok_share",
        f"sum(ok) {window} / sum(incidents) {window} AS year_to_date_ok_share",
    )


def correction_impact_ranking(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return each official neighbourhood's incident count and rank, before and after coordinate-based correction."""
    sources = Sources.of(spark, source)
    names = graded_addresses(sources).selectExpr(
        "id AS enderecoid", "bairro_original AS typed", "bairro AS corrected"
    )
    totals = (
        aggregate_by_address(year_incidents(sources, year, run_date))
        .join(names, "enderecoid")
        .withColumn("bairro", expr("explode(array_distinct(array(typed, corrected)))"))
        .groupBy("bairro")
        .agg(
            expr("sum(IF(bairro <=> typed, incidents, 0)) AS typed_incidents"),
            expr("sum(IF(bairro <=> corrected, incidents, 0)) AS corrected_incidents"),
            expr("sum(IF(bairro <=> typed, 0, incidents)) AS gained"),
            expr("sum(IF(bairro <=> corrected, 0, incidents)) AS lost"),
        )
    )
    official_names = (
        features(sources, IS_OFFICIAL).selectExpr("name AS bairro").distinct()
    )
    # The unpartitioned windows are safe: their input is one row per official name, regardless of incident volume.
    return (
        official_names.join(totals, "bairro", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "rank() OVER (ORDER BY typed_incidents DESC) AS typed_rank",
            "rank() OVER (ORDER BY corrected_incidents DESC) AS corrected_rank",
        )
    )


def incident_map_tiles(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
    min_zoom: int = 10,
    max_zoom: int = 16,
) -> DataFrame:
    """Count located incidents per web map tile and zoom level, with their centroid and most frequent type."""
    sources = Sources.of(spark, source)
    type_labels = {
        f"type_{n}": name
        for n, name in enumerate([*(t.label for t in INCIDENT_TYPES), OTHER_TYPE])
    }
    type_counts = {
        column: f"count_if(tipo_ocorrencia = '{name}')"
        for column, name in type_labels.items()
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("incidents", "latitudes", "longitudes", *type_labels)
    ]
    points = located(
        aggregate_by_address(year_incidents(sources, year, run_date), **type_counts),
        sources,
    ).selectExpr(
        "*",
        f"int(floor({2**max_zoom} * (longitude + 180) / 360)) AS x",
        f"int(floor({2**max_zoom} * (1 - asinh(tan(radians(latitude))) / pi()) / 2)) AS y",
        "latitude * incidents AS latitudes",
        "longitude * incidents AS longitudes",
    )
    ranked_types = ", ".join(
        f"struct(-{column} AS fewer, '{name}' AS name)"
        for column, name in type_labels.items()
    )
    # Roll up lower zoom levels from the max-zoom tiles, so points are aggregated only once.
    return (
        points.groupBy("x", "y")
        .agg(*sums)
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(*sums)
        .selectExpr(
            "zoom",
            "tile_x",
            "tile_y",
            "incidents",
            "latitudes / incidents AS latitude",
            "longitudes / incidents AS longitude",
            f"least({ranked_types}).name AS top_type",
        )
    )


def top_incident_addresses(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` addresses by number of incidents in each neighbourhood."""
    sources = Sources.of(spark, source)
    incidents = year_incidents(sources, year, run_date)
    counts = aggregate_by_address(
        incidents, crimes=f"count_if({IS_CRIME})", last_day="max(data_ocorrencia)"
    )
    top_addresses = top_n_per_key(
        located(counts, sources), ["bairro"], "incidents DESC, enderecoid", count
    )
    return top_addresses.select(
        "bairro", "position", "enderecoid", "incidents", "crimes", "last_day"
    )


def approx_distinct_incident_addresses(
    spark: SparkSession,
    source: Source,
    year: int | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate distinct addresses with incidents by neighbourhood and month, including all totals, to about 1% error.

    One HyperLogLog sketch is built per neighbourhood and month, and the sketches are merged for the totals.
    """
    sources = Sources.of(spark, source)
    estimates = (
        located(
            aggregate_by_address(year_incidents(sources, year, run_date), "mes_ano"),
            sources,
        )
        .groupBy("bairro", "mes_ano")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_agg("enderecoid", 13).alias("sketch"),
        )
        .cube("bairro", "mes_ano")
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )
    # A cube over empty input has no grand total, so add a zero row to guarantee one.
    zero_total = spark.range(1).selectExpr("0L AS incidents", "0L AS addresses")
    grouped = estimates.unionByName(zero_total, allowMissingColumns=True).groupBy(
        "bairro", "mes_ano"
    )
    return grouped.agg(
        F.sum("incidents").alias("incidents"), F.sum("addresses").alias("addresses")
    )
