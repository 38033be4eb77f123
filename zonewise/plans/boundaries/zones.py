"""Build zones for spatial joins and the official neighbourhood name lookup from the city's boundary dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zonewise.functions.geometry import bounds, from_wkt, vertex_count
from zonewise.functions.text import name_key, sentence_case
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.ranking import top_n_per_key
from zonewise.operators.spatial_join import ZoneIndex
from zonewise.sources.catalog import NEIGHBOURHOODS, REGIONS, Source, Sources
from zonewise.sources.zone_indexes import get_or_build_zone_index

# The neighbourhood layer also contains parks and other areas. This ``tipo`` value identifies actual neighbourhoods.
NEIGHBOURHOOD_KIND = "DIVISA DE BAIRROS"

IN_NEIGHBOURHOOD_LAYER = f"camada = '{NEIGHBOURHOODS}'"
IN_REGION_LAYER = f"camada = '{REGIONS}'"
IS_NEIGHBOURHOOD = f"{IN_NEIGHBOURHOOD_LAYER} AND tipo = '{NEIGHBOURHOOD_KIND}'"
IS_OFFICIAL = f"{IS_NEIGHBOURHOOD} AND name != ''"
NEIGHBOURHOOD_ATTRIBUTES = ("objectid", "name AS bairro_coordenada")


def features(sources: Sources, condition: str, *columns: str) -> DataFrame:
    """Return the dimension's features that match a SQL condition, with their display ``name``."""
    dimension_df = sources.read(
        "dim_geometria", "camada", "objectid", "tipo", "nome", *columns
    )
    return dimension_df.withColumn("name", sentence_case("nome")).filter(condition)


def zones(sources: Sources, condition: str, *attributes: str) -> DataFrame:
    """Select the SQL ``attributes`` and parsed ``geometry`` of features that have WKT. Malformed WKT fails the job."""
    features_df = features(
        sources, f"({condition}) AND geometry_wkt IS NOT NULL", "geometry_wkt"
    )
    geometry = from_wkt("geometry_wkt", feature="camada || '/' || string(objectid)")
    return features_df.select(*map(expr, attributes), geometry.alias("geometry"))


def get_zone_index(sources: Sources, condition: str, *attributes: str) -> ZoneIndex:
    """Return the index of the matching :func:`zones`, built once per version of the data and reused by later jobs."""
    content_df = features(sources, condition, "geometry_wkt").selectExpr(
        *attributes, "geometry_wkt"
    )
    return get_or_build_zone_index(
        content_df, lambda: zones(sources, condition, *attributes)
    )


def neighbourhood_zones(sources: Sources, condition: str = IS_OFFICIAL) -> DataFrame:
    """Return zones with ``objectid`` and their name as ``bairro_coordenada``. Defaults to the official zones."""
    return zones(sources, condition, *NEIGHBOURHOOD_ATTRIBUTES)


class CombinedLayerIndex:
    """Spatial index over all features of the neighbourhood and region layers, built in one pass."""

    def __init__(self, sources: Sources):
        in_either_layer = f"{IN_NEIGHBOURHOOD_LAYER} OR {IN_REGION_LAYER}"
        neighbourhood_flag_sql = f"{IS_NEIGHBOURHOOD} AS proper"
        self._both = combined_index = get_zone_index(
            sources,
            in_either_layer,
            "camada",
            "objectid",
            "name",
            neighbourhood_flag_sql,
        )
        self._indexes = (
            combined_index.narrowed(
                IN_NEIGHBOURHOOD_LAYER,
                bairro_objectid="objectid",
                bairro_coordenada="name",
            ),
            combined_index.narrowed(
                IN_REGION_LAYER, regional_objectid="objectid", nucleo_coordenada="name"
            ),
        )

    def neighbourhoods(self) -> ZoneIndex:
        """Return an index of actual neighbourhoods, with ``objectid`` and ``bairro_coordenada`` (null if blank)."""
        return self._both.narrowed(
            "proper", objectid="objectid", bairro_coordenada="nullif(name, '')"
        )

    def locate(self, points_df: DataFrame) -> DataFrame:
        """Return one row per combination of point, containing neighbourhood feature and containing region feature.

        The region is matched against the region polygons, never taken from the neighbourhood's region attribute.
        """
        for index in self._indexes:
            points_df = index.join_all(points_df)
        return points_df


def name_map(sources: Sources) -> DataFrame:
    """Map each name key ``bairro_chave`` to one ``official_name``, taking the maximum if several share a key."""
    official_df = features(sources, IS_OFFICIAL)
    return official_df.groupBy(name_key("name").alias("bairro_chave")).agg(
        F.max("name").alias("official_name")
    )


def validate_aliases(aliases_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add ``bairro_chave``, ``official_name`` and ``rejection`` (null if valid) to distinct ``typed, target`` rows.

    Both columns are joined by name key to the official names in ``names_df``. An alias is rejected if it is blank,
    shadows an official name, has an unknown target, or conflicts with an otherwise valid alias with the same key.
    """
    key_cols = name_key("typed").alias("bairro_chave"), name_key("target").alias(
        "target_key"
    )
    keyed_df = aliases_df.select("typed", "target").distinct().select("*", *key_cols)
    flagged_df = skew_safe_join(
        keyed_df, names_df.selectExpr("bairro_chave", "true AS shadows"), "bairro_chave"
    )
    validated_df = skew_safe_join(
        flagged_df,
        names_df.withColumnRenamed("bairro_chave", "target_key"),
        "target_key",
    ).selectExpr(
        "*",
        """CASE WHEN bairro_chave IS NULL THEN 'blank' WHEN shadows THEN 'already_official'
            WHEN official_name IS NULL THEN 'unknown_target' END AS fault""",
    )
    target_count_sql = "size(collect_set(IF(fault IS NULL, target_key, NULL)) OVER (PARTITION BY bairro_chave))"
    rejection_sql = (
        f"coalesce(fault, IF({target_count_sql} > 1, 'ambiguous', NULL)) AS rejection"
    )
    return validated_df.selectExpr(
        "typed", "target", "bairro_chave", "official_name", rejection_sql
    )


def prepare_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each feature with geometry in both layers: display name, official flag, structure and bounding box."""
    official_flag_sql = f"coalesce({IS_OFFICIAL}, false) AS official"
    return zones(
        Sources.of(spark, source),
        "true",
        "camada",
        "objectid",
        "name",
        official_flag_sql,
    ).select(
        expr("* EXCEPT (geometry)"),
        expr("size(geometry) AS polygons"),
        expr("size(flatten(geometry)) - size(geometry) AS holes"),
        vertex_count("geometry").alias("vertices"),
        *bounds("geometry"),
    )


def boundary_preview(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` features of each layer exactly as stored, as a spot check after a load."""
    columns = (
        "camada",
        "objectid",
        "codigo",
        "tipo",
        "nome",
        "fonte",
        "shape_area",
        "shape_len",
        "geometry_wkt",
    )
    dimension_df = Sources.of(spark, source).read("dim_geometria", *columns)
    return top_n_per_key(dimension_df, ["camada"], "objectid", rows).drop("position")
