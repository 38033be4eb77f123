"""Douglas-Peucker simplification that preserves shared borders.

Junctions, where borders merge or diverge, are found across the whole layer and pinned. Between two pinned
vertices the result does not depend on traversal direction, so adjacent shapes keep the same vertices.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr

from zonewise.functions.geometry import GEOMETRY_TYPE
from zonewise.operators.rings import nest_by_lengths

_IS_VALID_RING = "size(ring) >= 4 AND ring[0] = element_at(ring, -1)"


def simplify_layers(
    shapes: DataFrame, layer_col: str, shape_col: str, tolerance: float
) -> DataFrame:
    """Add ``simplified``, the ``geometry`` without the vertices within ``tolerance`` of the simplified outline.

    Every ring keeps at least four points, and short or unclosed rings are left unchanged. ``shapes`` is
    keyed by ``layer_col`` and ``shape_col``, and is read twice.
    """
    drop_repeated_points = "filter(ring, (v, i) -> i = 0 OR v != ring[i - 1])"
    deduped_ring = f"transform(array({drop_repeated_points}), tidy -> IF({_IS_VALID_RING} AND size(tidy) >= 4, tidy, ring))[0]"
    deduped_geometry = expr(
        f"transform(geometry, rings -> transform(rings, ring -> {deduped_ring}))"
    )
    deduped_shapes = shapes.withColumn("simplified", deduped_geometry)

    @arrow_udf(GEOMETRY_TYPE)
    def simplify_udf(geometries: pa.Array, pins: pa.Array) -> pa.Array:
        return _simplify_batch(geometries, pins, tolerance)

    shapes_with_pins = deduped_shapes.join(
        _find_pinned_vertices(deduped_shapes, layer_col, shape_col).hint("merge"),
        [layer_col, shape_col],
    )
    return shapes_with_pins.withColumn(
        "simplified", simplify_udf("simplified", "pins")
    ).drop("pins")


def _find_pinned_vertices(
    shapes: DataFrame, layer_col: str, shape_col: str
) -> DataFrame:
    """Return, per shape, the ring and vertex indices of the vertices that must be preserved."""

    def farthest_vertex_sql(distance_expr: str) -> str:
        return f"array_max(transform(ring, v -> named_struct('measure', {distance_expr}, 'v', v)))"

    dx, dy = "(v.x - ring[0].x)", "(v.y - ring[0].y)"
    start_distance_sq = f"{dx} * {dx} + {dy} * {dy}"
    diagonal_offset = (
        f"abs({dx} * (opposite.y - ring[0].y) - {dy} * (opposite.x - ring[0].x))"
    )
    # To stop a ring collapsing, pin its start, the vertex farthest from it and the one farthest from the line between them.
    rings = (
        shapes.selectExpr(
            layer_col,
            shape_col,
            "posexplode_outer(flatten(simplified)) AS (ring_number, ring)",
        )
        .selectExpr("*", f"{farthest_vertex_sql(start_distance_sq)}.v AS opposite")
        .selectExpr("*", f"{farthest_vertex_sql(diagonal_offset)} AS apex")
        .selectExpr(
            "*",
            f"IF({_IS_VALID_RING} AND apex.measure > 0, array(ring[0], opposite, apex.v), NULL) AS anchors",
        )
    )
    prev_vertex = "get(ring, i - 1)"
    next_vertex = "get(ring, i + 1)"
    vertex_struct = f"""named_struct(
        'point', v,
        'place', named_struct('ring_number', ring_number, 'vertex', i),
        'anchor', coalesce(array_contains(anchors, v), true),
        'neighbours', xxhash64(least({prev_vertex}, {next_vertex}), greatest({prev_vertex}, {next_vertex})))"""
    vertices = rings.selectExpr(
        layer_col, shape_col, f"inline(transform(ring, (v, i) -> {vertex_struct}))"
    )

    # A point is a junction if it does not have the same two neighbours in every ring that contains it.
    point_window = f"OVER (PARTITION BY point.x, point.y, {layer_col})"
    is_pinned = f"bool_or(anchor) {point_window} OR min(neighbours) {point_window} != max(neighbours) {point_window}"
    pins = vertices.selectExpr(
        layer_col, shape_col, "place", f"{is_pinned} AS pin"
    ).filter("pin")
    return pins.groupBy(layer_col, shape_col).agg(collect_list("place").alias("pins"))


def _simplify_batch(
    geometries: pa.ListArray, pins: pa.ListArray, tolerance: float
) -> pa.ListArray:
    """Simplify a whole batch as one flat array of points. Ring endpoints are pinned, so rings stay independent."""
    polygons = geometries.flatten()
    rings = polygons.flatten()
    points = rings.flatten()
    polygon_counts, ring_counts, point_counts = (
        arr.value_lengths().to_numpy() for arr in (geometries, polygons, rings)
    )
    first_polygon, first_ring, first_point = (
        np.cumsum(n) - n for n in (polygon_counts, ring_counts, point_counts)
    )

    ring_idx, vertex_idx = (field.to_numpy() for field in pins.flatten().flatten())
    keep_mask = np.zeros(len(points), bool)
    keep_mask[
        first_point[
            np.repeat(first_ring[first_polygon], pins.value_lengths()) + ring_idx
        ]
        + vertex_idx
    ] = True
    x, y = (axis.to_numpy() for axis in points.flatten())
    _douglas_peucker(x + 1j * y, keep_mask, tolerance)
    simplified_rings = nest_by_lengths(
        points.filter(keep_mask), np.add.reduceat(keep_mask.astype(int), first_point)
    )
    return nest_by_lengths(
        nest_by_lengths(simplified_rings, ring_counts), polygon_counts
    )


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> None:
    """Update ``keep_mask`` in place, adding each segment's farthest point until all are within ``tolerance``."""
    while True:
        kept_idx = np.flatnonzero(keep_mask)
        segment_idx = np.cumsum(keep_mask) - 1
        endpoints = points[kept_idx], points[np.roll(kept_idx, -1)]
        start = np.minimum(*endpoints)[segment_idx]
        end = np.maximum(*endpoints)[segment_idx]
        chord, offset = end - start, points - start
        squared_length = np.maximum(chord.real**2 + chord.imag**2, np.finfo(float).tiny)
        projection = (
            offset.real * chord.real + offset.imag * chord.imag
        ) / squared_length
        residual = offset - projection.clip(0, 1) * chord
        squared_error = np.where(keep_mask, 0, residual.real**2 + residual.imag**2)
        is_farthest = (squared_error > tolerance**2) & (
            squared_error == np.maximum.reduceat(squared_error, kept_idx)[segment_idx]
        )
        if not is_farthest.any():
            return
        keep_mask |= is_farthest
