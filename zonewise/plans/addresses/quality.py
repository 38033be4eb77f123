"""Data quality reports on the type, location and severity of address errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from zonewise.functions import verdicts
from zonewise.functions.address import is_finite
from zonewise.functions.distance import DISTANCE_TOLERANCE_M, distance_to_point
from zonewise.functions.text import name_key, sentence_case
from zonewise.operators.columns import with_pushdown_barrier
from zonewise.operators.edges import (
    explode_polygon_rings,
    explode_ring_edges,
    shared_edges,
)
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.medians import exact_medians
from zonewise.operators.paths import with_hop_counts
from zonewise.operators.proximity import distance_to_outline
from zonewise.operators.ranking import top_n_per_key
from zonewise.plans.addresses.grading import (
    IS_DIVERGENT,
    IS_LOCATED,
    AddressGrader,
    addresses,
    graded_addresses,
    locate_two_layers,
)
from zonewise.plans.addresses.repair import DEFAULT_POINT_MIN_POSTAL_CODES
from zonewise.plans.boundaries.zones import (
    IN_NEIGHBOURHOOD_LAYER,
    IS_OFFICIAL,
    features,
    zones,
)
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize

# Generic postal code for the whole city; it carries no location information.
CITY_WIDE_POSTAL_CODE = "80000000"


def verdict_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each of the four verdicts per source system and corrected neighbourhood."""
    verdict_labels = {
        "ok": verdicts.OK,
        "divergent": verdicts.WRONG_NEIGHBOURHOOD,
        "outside": verdicts.OUTSIDE,
        "no_coordinate": verdicts.NO_COORDINATE,
    }
    return (
        graded_addresses(Sources.of(spark, source), "sistema")
        .groupBy("sistema", "bairro")
        .agg(
            count("*").alias("addresses"),
            *(
                expr(f"count_if(verdict = '{label}') AS {name}")
                for name, label in verdict_labels.items()
            ),
        )
        .selectExpr("*", "try_divide(divergent, ok + divergent) AS divergence_rate")
    )


def neighbourhood_confusion_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the official names wrongly entered for each neighbourhood, with their share of its addresses."""
    incorrect_name = expr(
        f"IF(mapped AND {IS_DIVERGENT}, bairro_original, NULL) AS bairro_original"
    )
    rank_window = (
        "PARTITION BY bairro_coordenada ORDER BY addresses DESC, bairro_original"
    )
    return (
        graded_addresses(Sources.of(spark, source))
        .filter(IS_LOCATED)
        .groupBy("bairro_coordenada", incorrect_name)
        .agg(count("*").alias("addresses"))
        .selectExpr(
            "*",
            "addresses / sum(addresses) OVER (PARTITION BY bairro_coordenada) AS share",
        )
        .filter("bairro_original IS NOT NULL")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS position")
    )


def _find_confused_addresses(grader: AddressGrader, *columns: str) -> DataFrame:
    """Return the divergent addresses whose entered name is an official one, materialized for reuse."""
    graded = grader.grade(addresses(grader.sources)).selectExpr(
        *columns, f"mapped AND {IS_DIVERGENT} AS mistaken"
    )
    return materialize(
        with_pushdown_barrier(graded).filter("mistaken").drop("mistaken")
    )


def divergence_distance(
    spark: SparkSession, source: Source, near_miss_m: float = 200.0
) -> DataFrame:
    """Compute the distance from each divergent address to its entered neighbourhood and flag near misses."""
    sources = Sources.of(spark, source)
    grader = AddressGrader(sources)
    divergent = _find_confused_addresses(
        grader, "id", "bairro_original", "bairro_coordenada", "latitude", "longitude"
    )
    distances = distance_to_outline(
        divergent,
        zones(sources, IS_OFFICIAL, "name AS bairro_original"),
        "bairro_original",
    )
    # Where zones overlap, an address can be inside the entered zone but graded against another one.
    in_entered_zone = (
        grader.official_index.join_all(divergent.drop("bairro_coordenada"))
        .filter("bairro_coordenada = bairro_original")
        .selectExpr("id", "true AS inside")
        .distinct()
    )
    distance_sql = f"IF(inside OR distance_m < {DISTANCE_TOLERANCE_M}, 0D, distance_m)"
    return distances.join(in_entered_zone, "id", "left").selectExpr(
        "id",
        "bairro_original",
        "bairro_coordenada",
        f"{distance_sql} AS distance_m",
        f"{distance_sql} <= {near_miss_m} AS near_miss",
    )


def divergence_border_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum border crossings between each divergent address's actual and entered neighbourhoods."""
    sources = Sources.of(spark, source)
    columns = ("id", "objectid", "bairro_original", "bairro_coordenada")
    divergent = _find_confused_addresses(AddressGrader(sources), *columns)
    edges = explode_ring_edges(
        explode_polygon_rings(zones(sources, IS_OFFICIAL, "objectid")), close=False
    )
    adjacency = shared_edges(edges, [], "objectid").select("zone_a", "zone_b")

    target_zones = features(sources, IS_OFFICIAL).selectExpr(
        "name AS bairro_original", "objectid AS target"
    )
    zone_pairs = divergent.selectExpr("objectid AS start", "bairro_original").distinct()
    min_hops = (
        with_hop_counts(zone_pairs.join(target_zones, "bairro_original"), adjacency)
        .groupBy(col("start").alias("objectid"), "bairro_original")
        .agg(F.min("hops").alias("hops"))
    )
    return skew_safe_join(
        divergent, materialize(min_hops), ["objectid", "bairro_original"]
    ).select(*columns, "hops")


def stacked_coordinates(
    spark: SparkSession,
    source: Source,
    min_postal_codes: int = DEFAULT_POINT_MIN_POSTAL_CODES,
) -> DataFrame:
    """Find default coordinates shared by unrelated addresses, identified by their many distinct postal codes."""
    sources = Sources.of(spark, source)
    cleaned = with_pushdown_barrier(
        addresses(sources).select(
            "latitude", "longitude", "cep", name_key("bairro").alias("name")
        )
    )
    default_points = (
        cleaned.filter(is_finite("latitude") & is_finite("longitude"))
        .groupBy("latitude", "longitude")
        .agg(
            count("*").alias("addresses"),
            count_distinct("cep").alias("postal_codes"),
            count_distinct("name").alias("typed_names"),
        )
        .filter(f"postal_codes >= {min_postal_codes}")
    )
    return (
        AddressGrader(sources)
        .official_index.join_first(default_points)
        .drop("objectid")
    )


def postal_code_outliers(
    spark: SparkSession,
    source: Source,
    radius_m: float = 2000.0,
    min_addresses: int = 5,
) -> DataFrame:
    """Find addresses more than ``radius_m`` from the median position of their postal code."""
    cleaned = with_pushdown_barrier(addresses(Sources.of(spark, source)).drop("bairro"))
    valid_addresses = materialize(
        cleaned.filter(
            f"abs(latitude) <= 90 AND abs(longitude) <= 180 AND cep != '{CITY_WIDE_POSTAL_CODE}'"
        )
    )
    medians = exact_medians(valid_addresses, "cep", ["latitude", "longitude"]).filter(
        f"members >= {min_addresses}"
    )
    distances = skew_safe_join(
        valid_addresses, materialize(medians), "cep", "inner"
    ).selectExpr(
        "id",
        "cep",
        "median_latitude AS centre_latitude",
        "median_longitude AS centre_longitude",
        f"{distance_to_point('median_longitude', 'median_latitude')} AS distance_m",
    )
    return distances.filter(f"distance_m > {radius_m}")


def region_hierarchy_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each neighbourhood's recorded region with the region polygons that contain its addresses."""
    sources = Sources.of(spark, source)
    recorded_regions = features(sources, IN_NEIGHBOURHOOD_LAYER, "nm_regiona").select(
        col("objectid").alias("bairro_objectid"),
        sentence_case("nm_regiona").alias("region_on_record"),
    )
    pair_counts = (
        locate_two_layers(spark, sources)
        .filter("regional_objectid IS NOT NULL")
        .groupBy("bairro_objectid", "regional_objectid", "nucleo_coordenada")
        .agg(count("*").alias("addresses"))
    )
    return pair_counts.join(recorded_regions, "bairro_objectid").selectExpr(
        "bairro_objectid",
        "regional_objectid",
        "region_on_record",
        "nucleo_coordenada",
        "addresses",
        "addresses / sum(addresses) OVER (PARTITION BY bairro_objectid) AS share",
        "coalesce(region_on_record != nucleo_coordenada, true) AS conflict",
    )


def verdict_audit_sample(
    spark: SparkSession, source: Source, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted stratified sample of ``size`` addresses per source system and verdict, for manual review.

    Addresses are selected by a seeded hash of their id, so the sample does not depend on row order.
    """
    stratum_cols = ["sistema", "verdict"]
    graded = materialize(
        graded_addresses(Sources.of(spark, source), "sistema").select(
            "id", *stratum_cols, "bairro"
        )
    )
    sample = top_n_per_key(
        graded.selectExpr("*", f"xxhash64({seed}L, id) AS lot"),
        stratum_cols,
        "lot, id",
        size,
    )
    stratum_sizes = graded.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, stratum_cols).selectExpr(
        *graded.columns,
        "stratum_size",
        f"stratum_size / least(stratum_size, {size}) AS weight",
    )
