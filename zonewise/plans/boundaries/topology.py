"""Validate, simplify and repair the geometries of delivered boundary layers. Each archive is one layer.

Every job can read the zip files in ``archive_folder`` instead. Archives larger than ``split_bytes`` are split
across tasks, so that no single row holds their entire layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from zonewise.functions.geometry import to_wkt, vertex_count
from zonewise.operators.edges import (
    explode_ring_edges,
    find_self_intersections,
    shared_edges,
)
from zonewise.operators.gaps import close_slivers
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.outlines import trace_outlines
from zonewise.operators.overlay import (
    POINTS_PER_STRIP,
    even_odd_area,
    overlay,
    sampled_strip_boundaries,
    intersection_areas,
    strip_boundaries,
)
from zonewise.operators.simplify import simplify_layers
from zonewise.plans.boundaries.loading import (
    NEIGHBOURHOOD_LAYER,
    Archives,
    read_delivered_records,
    validate_archives,
    to_layer_features,
)
from zonewise.sources.archives import (
    explode_archive_records,
    geometry_from_rings,
    reproject,
)
from zonewise.sources.catalog import Source, Sources
from zonewise.workspace import checkpoint

RECORD_KEY = ["caminho", "record"]

# Length of one degree of a great circle on a sphere with the Earth's mean radius.
_METRES_PER_DEGREE = 111_195
_MIN_AREA_M2 = 0.01


def boundary_ring_faults(
    spark: SparkSession,
    source: Source,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Find delivered records with no geometry, repeated vertices, or unclosed, degenerate or self-intersecting rings."""
    records_df = read_delivered_records(
        Sources.of(spark, source), None, archive_folder, split_bytes
    )
    records_df = checkpoint(records_df.select(*RECORD_KEY, "rings"))
    rings_df = records_df.selectExpr(
        *RECORD_KEY, "posexplode_outer(rings) AS (ring_number, ring)"
    )
    structural_faults_df = rings_df.selectExpr(
        *RECORD_KEY,
        "ring IS NULL AS no_shape",
        "coalesce(array_size(filter(ring, (v, i) -> i > 0 AND v = ring[i - 1])), 0) AS repeated",
        "size(ring) < 4 OR ring[0] != element_at(ring, -1) AS broken",
    ).filter("no_shape OR repeated > 0 OR broken")

    self_intersecting_df = find_self_intersections(
        rings_df, [*RECORD_KEY, "ring_number"]
    ).distinct()
    return (
        structural_faults_df.unionByName(self_intersecting_df, allowMissingColumns=True)
        .groupBy(*RECORD_KEY)
        .agg(
            expr("count_if(no_shape) > 0 AS no_shape"),
            expr("int(coalesce(sum(repeated), 0)) AS repeated_vertices"),
            expr("int(count_if(broken AND NOT no_shape)) AS broken_rings"),
            expr("int(count(ring_number)) AS crossing_rings"),
        )
    )


def boundary_adjacency(
    spark: SparkSession,
    source: Source,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return the pairs of adjacent records in each layer, with their number of shared edges."""
    records_df = read_delivered_records(
        Sources.of(spark, source), None, archive_folder, split_bytes
    )
    rings_df = records_df.selectExpr(*RECORD_KEY, "explode_outer(rings) AS ring")
    pairs_df = shared_edges(
        explode_ring_edges(rings_df, close=False), ["caminho"], "record"
    )
    return pairs_df.withColumnsRenamed({"zone_a": "record_a", "zone_b": "record_b"})


def _read_shapes_with_strips(archives: Archives, points_per_strip: int) -> DataFrame:
    """Read each record as a ``shape``, with its layer's strip boundaries (``layout``) and y midpoint (``middle_y``)."""
    points_sql = "flatten(flatten(shapes))"
    middle_y = expr(f"(array_min({points_sql}.y) + array_max({points_sql}.y)) / 2")
    layer_cols = {
        "layout": strip_boundaries(points_sql, points_per_strip),
        "middle_y": middle_y,
    }
    records_df = explode_archive_records(
        validate_archives(archives.small).withColumns(layer_cols)
    )
    if (split_df := archives.split) is not None:
        layouts_df = split_df.groupBy("caminho").agg(
            sampled_strip_boundaries(
                "flatten(rings)", "record", points_per_strip
            ).alias("layout"),
            expr(
                "(min(array_min(flatten(rings).y)) + max(array_max(flatten(rings).y))) / 2 AS middle_y"
            ),
        )
        # Drop ``attributes`` because the join salts rows by their hash, and map columns cannot be hashed.
        with_layout_df = skew_safe_join(
            split_df.drop("attributes"),
            layouts_df,
            "caminho",
            "inner",
            find_hot_keys(split_df, "caminho"),
        )
        records_df = records_df.drop("attributes").unionByName(with_layout_df)
    return records_df.filter("record IS NOT NULL").withColumnRenamed("record", "shape")


def boundary_overlaps(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.001,
    points_per_strip: int = POINTS_PER_STRIP,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return overlapping record pairs in each layer, with the overlap as a share of the smaller record's area.

    Overlaps cause duplicate rows in the data mart.
    """
    archives = Archives.find(
        Sources.of(spark, source), None, archive_folder, split_bytes
    )
    shapes_df = _read_shapes_with_strips(archives, points_per_strip)
    areas_df = intersection_areas(
        shapes_df.select("caminho", "shape", "rings", "layout"), "caminho"
    )
    # Exploding each pair by its two shapes puts it in the same window partition as each shape's own area.
    shape_area_sql = (
        "max(IF(shape_a = shape_b, area, NULL)) OVER (PARTITION BY caminho, shape)"
    )
    return (
        areas_df.selectExpr(
            "*", "explode(array_distinct(array(shape_a, shape_b))) AS shape"
        )
        .selectExpr(
            "caminho",
            "shape_a AS record_a",
            "shape_b AS record_b",
            f"least(area / {shape_area_sql}, 1D) AS share",
        )
        .filter(f"record_a < record_b AND share >= {min_share}D")
        .groupBy("caminho", "record_a", "record_b")
        .agg(F.max("share").alias("overlap_share"))
    )


def simplify_boundaries(
    spark: SparkSession,
    source: Source,
    tolerance: float = 0.0003,
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Simplify neighbourhood boundaries to ``tolerance`` degrees for display, without gaps between neighbours."""
    records_df = read_delivered_records(
        Sources.of(spark, source), NEIGHBOURHOOD_LAYER, archive_folder, split_bytes
    )
    features_df = to_layer_features(records_df, NEIGHBOURHOOD_LAYER)
    shapes_df = checkpoint(features_df.select(*RECORD_KEY, "geometry")).filter(
        "geometry IS NOT NULL"
    )
    return simplify_layers(shapes_df, *RECORD_KEY, tolerance).select(
        *RECORD_KEY,
        vertex_count("geometry").alias("vertices_before"),
        vertex_count("simplified").alias("vertices_after"),
        to_wkt("simplified").alias("simplified_wkt"),
    )


def _with_unit_scale(shapes_df: DataFrame) -> DataFrame:
    """Add the metres per unit of each archive's CRS, and the decimal places needed for 0.01 mm precision."""
    is_geographic = "crs.central_meridian IS NULL"
    return shapes_df.selectExpr(
        "*",
        f"IF({is_geographic}, {_METRES_PER_DEGREE}D, 1D) AS y_metres",
        f"IF({is_geographic}, y_metres * cos(radians(middle_y)), 1D) AS x_metres",
        f"IF({is_geographic}, 10, 5) AS decimals",
    )


def repair_boundary_coverage(
    spark: SparkSession,
    source: Source,
    sliver_width_m: float = 2.0,
    points_per_strip: int = POINTS_PER_STRIP,
    archive_tables: Sequence[str] = ("arquivo_limites", "arquivo_tracado"),
    archive_folder: str | None = None,
    split_bytes: int | None = None,
) -> DataFrame:
    """Rebuild the geometry of every delivered or hand-traced record so that no two records in a layer overlap.

    A record's interior follows the even-odd rule, with open rings treated as closed. An overlap is assigned to the
    smallest record, with ties broken by record order, so a record nested in another is preserved. An enclosed gap
    with a mean width up to ``sliver_width_m`` is merged into the record with the longest shared border. The before,
    after, lost and gained areas are measured in the source CRS, and values under 0.01 square metres become zero.
    ``geometry_wkt`` is in longitude and latitude, and is null for a record with no remaining area.
    """
    sources = Sources.of(spark, source)
    if not archive_folder:
        archive_dfs = (
            sources.read(table, "caminho", "camada", "conteudo")
            for table in archive_tables
        )
        sources = sources.replacing(
            arquivo_limites=reduce(DataFrame.union, archive_dfs)
        )
    archives = Archives.find(sources, None, archive_folder, split_bytes)
    key_cols = ["caminho", "shape"]
    geometry_cols = ["rings", "layout", "x_metres", "y_metres", "decimals"]
    area_before = (even_odd_area("rings") * col("x_metres") * col("y_metres")).alias(
        "before"
    )
    with_scale_df = _with_unit_scale(
        _read_shapes_with_strips(archives, points_per_strip)
    )
    shapes_df = checkpoint(
        with_scale_df.select(*key_cols, *geometry_cols, "crs", area_before)
    )
    # Cast to single precision so that equal areas tie despite floating-point error.
    overlay_result = overlay(
        shapes_df.selectExpr(*key_cols, *geometry_cols, "float(before) AS precedence"),
        "caminho",
    )
    edges_df, gains_df = close_slivers(overlay_result, "caminho", sliver_width_m)

    area_changes_df = overlay_result.losses.selectExpr(
        *key_cols, "area AS lost", "0D AS gained"
    ).union(gains_df.selectExpr(*key_cols, "0D", "area"))
    change_totals_df = area_changes_df.groupBy(*key_cols).agg(
        F.sum("lost").alias("lost"), F.sum("gained").alias("gained")
    )
    areas_df = (
        shapes_df.drop(*geometry_cols)
        .join(change_totals_df.hint("merge"), key_cols, "left")
        .fillna(0.0, ["lost", "gained"])
    )
    repaired_df = reproject(
        areas_df.join(
            trace_outlines(edges_df, "caminho").hint("merge"), key_cols, "left"
        )
    )
    area_exprs = {
        "area_before": "before",
        "lost": "lost",
        "gained": "gained",
        "area_after": "before - lost + gained",
    }
    return repaired_df.withColumn("geometry", geometry_from_rings()).select(
        "caminho",
        col("shape").alias("record"),
        *(
            expr(f"IF({area} < {_MIN_AREA_M2}D, 0D, {area}) AS {name}_m2")
            for name, area in area_exprs.items()
        ),
        when(expr(area_exprs["area_after"]) >= _MIN_AREA_M2, to_wkt("geometry")).alias(
            "geometry_wkt"
        ),
    )
