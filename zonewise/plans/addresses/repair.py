"""Resolve neighbourhoods for addresses whose coordinates do not match an official zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from zonewise.functions.distance import DISTANCE_TOLERANCE_M
from zonewise.functions.text import name_key
from zonewise.operators.columns import with_pushdown_barrier
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.proximity import join_outlines_within_radius
from zonewise.operators.ranking import first_per_key
from zonewise.operators.spatial_join import POINT
from zonewise.plans.addresses.grading import IS_LOCATED, AddressGrader, addresses
from zonewise.plans.addresses.names import suggest_names
from zonewise.plans.boundaries.zones import neighbourhood_zones
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize

# Common coordinate entry errors in priority order, mapped to SQL for the corrected latitude and longitude.
COORDINATE_REPAIRS = {
    "swapped": ("longitude", "latitude"),
    "sign": ("-abs(latitude)", "-abs(longitude)"),
    "scale": ("latitude / 1000000", "longitude / 1000000"),
}
NEARBY_M = 500.0

# A postal code is unambiguous if at least this count and share of its located addresses are in one neighbourhood.
MIN_POSTAL_CODE_ADDRESSES = 3
MIN_POSTAL_CODE_SHARE = 0.8

# A point with at least this many distinct postal codes is treated as a default assigned to unrelated addresses.
DEFAULT_POINT_MIN_POSTAL_CODES = 5


def _locate_addresses(grader: AddressGrader) -> DataFrame:
    return grader.official_index.join_first(addresses(grader.sources))


def _filter_outside_zones(zoned_df: DataFrame) -> DataFrame:
    """Return the addresses that have both coordinates but fall outside every official zone."""
    unlocated_df = with_pushdown_barrier(
        zoned_df.filter(f"NOT {IS_LOCATED}").select("id", "latitude", "longitude")
    )
    return unlocated_df.filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def _find_first_valid_repairs(
    outside_df: DataFrame, grader: AddressGrader
) -> DataFrame:
    repairs = [*COORDINATE_REPAIRS.items(), ("none", ("double(NULL)", "double(NULL)"))]
    candidates_sql = ", ".join(
        f"struct({priority} AS attempt, '{name}' AS repair, {latitude} AS latitude, {longitude} AS longitude)"
        for priority, (name, (latitude, longitude)) in enumerate(repairs)
    )
    candidates_df = grader.official_index.join_first(
        outside_df.selectExpr("id", f"inline(array({candidates_sql}))")
    )
    first_valid_df = first_per_key(
        candidates_df.filter(f"{IS_LOCATED} OR repair = 'none'"), ["id"], "attempt"
    )
    return first_valid_df.select(
        "id", "repair", "latitude", "longitude", "bairro_coordenada"
    )


def _find_nearest_zones(
    outside_df: DataFrame, sources: Sources, radius_m: float
) -> DataFrame:
    """Find each address's nearest zone within ``radius_m``, computing distances once per distinct point."""
    outside_df = materialize(outside_df)
    nearby_df = join_outlines_within_radius(
        outside_df.select(*POINT).distinct(),
        neighbourhood_zones(sources),
        radius_m + DISTANCE_TOLERANCE_M,
    )
    tied_df = nearby_df.selectExpr(
        "*", "min(distance_m) OVER (PARTITION BY longitude, latitude) AS least_m"
    ).filter(
        f"least_m <= {radius_m} AND distance_m <= least_m + {DISTANCE_TOLERANCE_M}"
    )
    nearest_df = first_per_key(tied_df, POINT, "objectid")
    return skew_safe_join(
        outside_df, nearest_df, POINT, "inner", find_hot_keys(outside_df, *POINT)
    ).selectExpr(
        "id",
        "objectid",
        "bairro_coordenada",
        f"IF(least_m < {DISTANCE_TOLERANCE_M}, 0D, least_m) AS distance_m",
    )


def _build_crosswalk(zoned_df: DataFrame) -> DataFrame:
    counts_df = (
        zoned_df.filter(IS_LOCATED)
        .groupBy("cep", "bairro_coordenada")
        .agg(count("cep").alias("addresses"))
    )
    return counts_df.filter("addresses > 0").selectExpr(
        "*",
        "addresses / sum(addresses) OVER (PARTITION BY cep) AS share",
        "row_number() OVER (PARTITION BY cep ORDER BY addresses DESC, bairro_coordenada) = 1 AS is_main",
    )


def _filter_unambiguous_postal_codes(
    zoned_df: DataFrame, min_addresses: int, min_share: float
) -> DataFrame:
    unambiguous_df = _build_crosswalk(zoned_df).filter(
        f"is_main AND addresses >= {min_addresses} AND share >= {min_share}D"
    )
    return unambiguous_df.selectExpr("cep", "bairro_coordenada AS by_postal_code")


def _locate_and_materialize(cleaned_df: DataFrame, grader: AddressGrader) -> DataFrame:
    """Join addresses to official zones and materialize them for reuse. Only unlocated rows keep ``bairro``."""
    zoned_df = grader.official_index.join_first(cleaned_df)
    return materialize(
        zoned_df.withColumn("bairro", expr(f"IF({IS_LOCATED}, NULL, bairro)"))
    )


def _nullify_default_points(cleaned_df: DataFrame) -> DataFrame:
    """Set default coordinates to null, since they do not reflect an address's actual location."""
    cleaned_df = materialize(cleaned_df)
    code_counts_df = cleaned_df.groupBy(*POINT).agg(
        count_distinct("cep").alias("codes")
    )
    flagged_df = skew_safe_join(
        cleaned_df,
        code_counts_df.filter(f"codes >= {DEFAULT_POINT_MIN_POSTAL_CODES}"),
        POINT,
        hot=find_hot_keys(cleaned_df, *POINT),
    )
    return flagged_df.withColumns(
        {axis: expr(f"IF(codes IS NULL, {axis}, NULL)") for axis in POINT}
    ).drop("codes")


def repair_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """For each address outside the city, return the first coordinate repair that moves it inside, or ``none``."""
    grader = AddressGrader(Sources.of(spark, source))
    return _find_first_valid_repairs(
        _filter_outside_zones(_locate_addresses(grader)), grader
    )


def nearest_zone_for_outside_points(
    spark: SparkSession, source: Source, radius_m: float = NEARBY_M
) -> DataFrame:
    """Return the nearest official zone for each address on a border, in a gap or just outside the city."""
    sources = Sources.of(spark, source)
    return _find_nearest_zones(
        _filter_outside_zones(_locate_addresses(AddressGrader(sources))),
        sources,
        radius_m,
    )


def postal_code_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each postal code to the neighbourhoods it covers, based on its located addresses."""
    return _build_crosswalk(_locate_addresses(AddressGrader(Sources.of(spark, source))))


def fill_neighbourhood_from_postal_code(
    spark: SparkSession,
    source: Source,
    min_addresses: int = MIN_POSTAL_CODE_ADDRESSES,
    min_share: float = MIN_POSTAL_CODE_SHARE,
) -> DataFrame:
    """Impute each unlocated address's neighbourhood from its postal code if unambiguous, else use the entered name."""
    grader = AddressGrader(Sources.of(spark, source))
    zoned_df = _locate_and_materialize(addresses(grader.sources), grader)
    unlocated_df = zoned_df.filter(f"NOT {IS_LOCATED}")
    postal_codes_df = _filter_unambiguous_postal_codes(
        zoned_df, min_addresses, min_share
    )
    return skew_safe_join(
        grader.spell(unlocated_df),
        postal_codes_df,
        "cep",
        hot=find_hot_keys(unlocated_df, "cep"),
    ).selectExpr(
        "id",
        "cep",
        *_coalesce_with_basis_sql(
            postal_code="by_postal_code", typed="bairro_original"
        ),
    )


def resolve_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the best available official neighbourhood for every address, with the match method in ``basis``.

    Methods are applied from most to least reliable: the coordinate, a repaired coordinate, the
    nearest zone, the postal code, and a fuzzy match on the entered name. A default point shared by
    unrelated addresses is treated as a missing coordinate.
    """
    sources = Sources.of(spark, source)
    grader = AddressGrader(sources)
    zoned_df = _locate_and_materialize(
        _nullify_default_points(addresses(sources)), grader
    )
    unlocated_df = zoned_df.filter(f"NOT {IS_LOCATED}").withColumn(
        "bairro_chave", name_key("bairro")
    )
    repaired_df = _find_first_valid_repairs(
        _filter_outside_zones(zoned_df), grader
    ).selectExpr("id", "bairro_coordenada AS by_repair")
    nearest_df = _find_nearest_zones(
        _filter_outside_zones(zoned_df), sources, NEARBY_M
    ).selectExpr("id", "bairro_coordenada AS by_nearness")
    suggestions_df = suggest_names(
        unlocated_df.select("bairro_chave").distinct(), grader.names
    )
    postal_codes_df = _filter_unambiguous_postal_codes(
        zoned_df, MIN_POSTAL_CODE_ADDRESSES, MIN_POSTAL_CODE_SHARE
    )

    with_postal_match_df = skew_safe_join(
        unlocated_df, postal_codes_df, "cep", hot=find_hot_keys(unlocated_df, "cep")
    )
    with_name_match_df = skew_safe_join(
        with_postal_match_df,
        suggestions_df,
        "bairro_chave",
        hot=find_hot_keys(unlocated_df, "bairro_chave"),
    )
    result_exprs = _coalesce_with_basis_sql(
        repaired_coordinate="by_repair",
        nearest_zone="by_nearness",
        postal_code="by_postal_code",
        typed="suggested_name",
    )
    fallback_df = (
        with_name_match_df.join(repaired_df, "id", "left")
        .join(nearest_df, "id", "left")
        .selectExpr("id", *result_exprs)
    )
    return fallback_df.union(
        zoned_df.filter(IS_LOCATED).selectExpr(
            "id", "bairro_coordenada", "'coordinate'"
        )
    )


def _coalesce_with_basis_sql(**columns: str) -> tuple[str, str]:
    """Build SQL for ``bairro`` (the first non-null column) and ``basis`` (that column's keyword, or ``none``)."""
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{basis}'" for basis, column in columns.items()
    )
    return (
        f"coalesce({', '.join(columns.values())}) AS bairro",
        f"CASE {when_clauses} ELSE 'none' END AS basis",
    )
