"""Distances in metres from points to the outlines of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from zonewise.functions import distance
from zonewise.functions.distance import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
    DISTANCE_TOLERANCE_M,
)
from zonewise.functions.geometry import steps
from zonewise.operators.edges import (
    explode_edge_cells,
    explode_polygon_rings,
    explode_ring_edges,
)
from zonewise.operators.joins import skew_safe_join
from zonewise.workspace import materialize

_EDGES_PER_CHUNK = 16
_MIN_CELL_DEGREES = 0.0005


def join_outlines_within_radius(
    points: DataFrame, zones: DataFrame, radius_m: float
) -> DataFrame:
    """One row per distinct point row and zone whose outline passes within ``radius_m``, with ``distance_m``.

    A point meets only the edges in the few grid cells that its circle touches.
    """
    attributes = [name for name in zones.columns if name != "geometry"]
    reach = radius_m / min(METRES_PER_DEGREE_LONGITUDE, METRES_PER_DEGREE_LATITUDE)
    size = max(reach, _MIN_CELL_DEGREES)
    edges = explode_edge_cells(
        explode_ring_edges(explode_polygon_rings(zones)).withColumn(
            "cell_size", lit(size)
        )
    )

    def cells_around(axis: str) -> str:
        return f"explode(sequence(floor(({axis} - {reach}D) / {size}D), floor(({axis} + {reach}D) / {size}D)))"

    pairs = (
        points.filter("abs(longitude) <= 360 AND abs(latitude) <= 360")
        .selectExpr("*", f"{cells_around('longitude')} AS cell_x")
        .selectExpr("*", f"{cells_around('latitude')} AS cell_y")
        .join(materialize(edges), ["cell_x", "cell_y"])
    )
    nearest = expr(f"min({distance.distance_to_edge()}) AS distance_m")
    return (
        pairs.groupBy(*points.columns, *attributes)
        .agg(nearest)
        .filter(f"distance_m <= {radius_m}D")
    )


def distance_to_outline(points: DataFrame, zones: DataFrame, key: str) -> DataFrame:
    """Per distinct point row, ``distance_m`` to the nearest edge of the zones with its ``key``, however far.

    Outlines are cut into short runs of edges. The nearest first vertex of a run bounds the distance,
    and only the runs whose boxes lie within that bound are measured edge by edge.
    """
    runs = materialize(_chunk_edges(zones, key))
    landmarks = runs.groupBy(key).agg(expr("collect_list(run[0]) AS landmarks"))
    to_landmark = f"array_min(transform(landmarks, v -> {distance.distance_to_point('v.x', 'v.y')}))"
    # Being non-null spares the bound an inferred filter, which would compute it a second time.
    bound = f"coalesce({to_landmark} + {DISTANCE_TOLERANCE_M}D, 0D) AS bound"
    bounded = skew_safe_join(points, landmarks, key, "inner").selectExpr(
        *points.columns, bound
    )
    edges = (
        skew_safe_join(bounded, runs, key, "inner")
        .filter(f"{distance.min_distance_to_box()} <= bound")
        .selectExpr(*bounded.columns, "inline(edges)")
        .filter(f"{distance.distance_to_point('x1', 'y1')} - length <= bound")
    )
    return edges.groupBy(*points.columns).agg(
        expr(f"min({distance.distance_to_edge()}) AS distance_m")
    )


def _chunk_edges(zones: DataFrame, key: str) -> DataFrame:
    length = distance.offset_length_metres("s.b.x - s.a.x", "s.b.y - s.a.y")
    edge = f"named_struct('x1', s.a.x, 'y1', s.a.y, 'x2', s.b.x, 'y2', s.b.y, 'length', {length})"
    return (
        explode_polygon_rings(zones)
        .filter("ring IS NOT NULL")
        .selectExpr(key, "ring || slice(ring, 1, 1) AS closed")
        .selectExpr(
            "*", f"explode(sequence(1, size(closed) - 1, {_EDGES_PER_CHUNK})) AS start"
        )
        .selectExpr(
            key,
            f"slice(closed, start, {_EDGES_PER_CHUNK + 1}) AS run",
            "array_min(run.x) AS west",
            "array_min(run.y) AS south",
            "array_max(run.x) AS east",
            "array_max(run.y) AS north",
            f"transform({steps('run')}, s -> {edge}) AS edges",
        )
    )
