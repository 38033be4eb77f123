"""Spatially join addresses to delivered boundaries without loading them into the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from zonewise.functions.geometry import to_geojson
from zonewise.functions.text import sentence_case
from zonewise.operators.spatial_join import POINT, ZoneIndex, filter_zones_near_points
from zonewise.plans.addresses.grading import AddressGrader, addresses
from zonewise.plans.boundaries.loading import (
    NEIGHBOURHOOD_LAYER,
    read_city_records,
    read_delivered_records,
    to_layer_features,
)
from zonewise.plans.boundaries.zones import NEIGHBOURHOOD_KIND
from zonewise.session import run_concurrently
from zonewise.sources.archives import geometry_from_rings, reproject
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import materialize


def _locate_in_records(sources: Sources, records_df: DataFrame) -> DataFrame:
    # Delivered rings may self-intersect or have the wrong winding order, so apply the even-odd rule
    # across all of a record's rings at once.
    zones_df = records_df.selectExpr(
        "caminho", "record", "bairro_coordenada", "array(rings) AS geometry"
    )
    points_df = addresses(sources).select("id", *POINT)
    return (
        ZoneIndex.build(filter_zones_near_points(zones_df, points_df), even_odd=True)
        .join_all(points_df)
        .drop(*POINT)
    )


def _read_delivered_neighbourhoods(sources: Sources) -> DataFrame:
    name_col = sentence_case(col("attributes")["nome"]).alias("bairro_coordenada")
    records_df = reproject(read_delivered_records(sources, NEIGHBOURHOOD_LAYER))
    return records_df.select("caminho", "record", name_col, "rings", "polygons")


def locate_in_delivered_boundaries(spark: SparkSession, source: Source) -> DataFrame:
    """Join each address to every delivered neighbourhood containing it, in any town. Unmatched addresses get nulls."""
    sources = Sources.of(spark, source)
    return _locate_in_records(sources, _read_delivered_neighbourhoods(sources))


def neighbourhood_map_features(
    spark: SparkSession, source: Source, decimals: int = 6
) -> DataFrame:
    """Return a GeoJSON feature and address count per delivered neighbourhood with geometry, for a choropleth map."""
    sources = Sources.of(spark, source)
    records_df = materialize(_read_delivered_neighbourhoods(sources)).filter(
        "size(rings) > 0"
    )
    counts_df = (
        _locate_in_records(sources, records_df)
        .groupBy("caminho", "record")
        .agg(count("*").alias("addresses"))
    )
    features_df = (
        records_df.join(counts_df, ["caminho", "record"], "left")
        .fillna(0)
        .withColumn("geometry", geometry_from_rings())
    )
    geojson_col = to_geojson(
        "geometry", "struct(bairro_coordenada AS bairro, addresses)", decimals
    )
    return features_df.select(
        "caminho", "record", "addresses", geojson_col.alias("feature")
    )


def _build_revised_index(sources: Sources) -> ZoneIndex:
    """Index the official zones in the city's delivered archive. Zones with a null ``objectid`` rank last."""
    features_df = to_layer_features(
        read_city_records(sources, NEIGHBOURHOOD_LAYER), NEIGHBOURHOOD_LAYER
    )
    named_df = features_df.withColumn("new_bairro", sentence_case("nome"))
    official_df = named_df.filter(f"tipo = '{NEIGHBOURHOOD_KIND}' AND new_bairro != ''")
    return ZoneIndex.build(
        official_df.selectExpr(
            "objectid IS NULL AS unnumbered", "objectid", "new_bairro", "geometry"
        )
    )


def boundary_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return addresses whose neighbourhood changes under the city's new boundaries, with incident and child counts."""
    sources = Sources.of(spark, source)
    current_index, revised_index = run_concurrently(
        spark,
        lambda: AddressGrader(sources).official_index,
        lambda: _build_revised_index(sources),
    )
    current_df = current_index.join_first(addresses(sources)).drop("objectid")
    changed_df = revised_index.join_first(current_df).filter(
        "NOT bairro_coordenada <=> new_bairro"
    )

    for table, count_column in (("atendimento", "incidents"), ("crianca", "children")):
        records_df = sources.read(table, "id", "enderecoid").distinct()
        changed_df = changed_df.join(
            records_df.groupBy("enderecoid").count().toDF("id", count_column),
            "id",
            "left",
        )
    return changed_df.selectExpr(
        "id",
        "bairro_coordenada AS old_bairro",
        "new_bairro",
        "CASE WHEN old_bairro IS NULL THEN 'entered' WHEN new_bairro IS NULL THEN 'left' ELSE 'moved' END AS change",
        "coalesce(incidents, 0) AS incidents",
        "coalesce(children, 0) AS children",
    )
