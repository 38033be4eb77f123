"""Approximate point-in-polygon join by raster lookup, with no per-point geometry test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonewise.functions.distance import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)
from zonewise.operators.edges import explode_polygon_rings, explode_ring_edges
from zonewise.operators.joins import broadcast_if_small, skew_safe_join
from zonewise.operators.range_join import (
    block_id_sql,
    mask_contains_sql,
    build_range_masks,
)
from zonewise.workspace import checkpoint, observe_metrics

_BLOCK_BYTES = 120


def join_first_approximately(
    points: DataFrame, zones: DataFrame, tolerance_m: float
) -> DataFrame:
    """Join each point to the first zone, in attribute order, that contains the centre of the point's pixel.

    The centre is less than ``tolerance_m`` away, so only points that close to a border can be misassigned.
    The raster grows with the zones' area, so this suits a city rather than a country.
    """
    pixel_size = (
        1.98
        * tolerance_m
        / math.hypot(METRES_PER_DEGREE_LONGITUDE, METRES_PER_DEGREE_LATITUDE)
    )
    raster, observation = observe_metrics(
        _rasterize(zones, pixel_size),
        bytes=f"coalesce(sum({_BLOCK_BYTES} + octet_length(to_json(layers))), 0)",
    )
    raster = broadcast_if_small(checkpoint(raster), observation.get["bytes"])

    pixel_x, pixel_y = (
        f"IF(abs({axis}) <= 360, floor({axis} / {pixel_size}D), NULL)"
        for axis in ("longitude", "latitude")
    )
    point_pixels = points.selectExpr(
        "*",
        f"{pixel_x} AS pixel_x",
        f"{pixel_y} AS pixel_y",
        f"{block_id_sql('pixel_x')} AS block",
    )
    matching_layers = (
        f"filter(layers, layer -> {mask_contains_sql('layer.mask', 'pixel_x')})"
    )
    return skew_safe_join(point_pixels, raster, ["pixel_y", "block"]).selectExpr(
        *points.columns, f"inline_outer(slice({matching_layers}, 1, 1).zone)"
    )


def _rasterize(zones: DataFrame, pixel_size: float) -> DataFrame:
    """Scan-convert the zones into ``layers`` of bitmasks, per pixel row and block of 64 pixels."""
    zone_struct = f"struct({', '.join(name for name in zones.columns if name != 'geometry')}) AS zone"
    # In these units, pixel centres have integer coordinates.
    pixel_coords = {
        name: expr(f"{name} / {pixel_size}D - 0.5D")
        for name in ("x1", "y1", "x2", "y2")
    }
    edges = explode_ring_edges(
        explode_polygon_rings(zones.selectExpr(zone_struct, "geometry"))
    ).withColumns(pixel_coords)
    scanline_keys = ["pixel_y", "ring_number", "polygon", "zone"]
    crossings = (
        edges.filter("ceil(y1) != ceil(y2)")
        .selectExpr(
            "*",
            "explode(sequence(ceil(least(y1, y2)), ceil(greatest(y1, y2)) - 1)) AS pixel_y",
        )
        .selectExpr(
            *scanline_keys, "ceil(x1 + (x2 - x1) * (pixel_y - y1) / (y2 - y1)) AS first"
        )
    )
    scanline_window = f"OVER (PARTITION BY {', '.join(scanline_keys)} ORDER BY first)"
    spans = crossings.selectExpr(
        "*",
        f"lead(first) {scanline_window} - 1 AS last",
        f"row_number() {scanline_window} % 2 = 1 AS enters",
    )
    ring_masks = build_range_masks(spans.filter("enters").drop("enters"))
    mask_without_holes = expr(
        "bit_or(IF(ring_number = 0, mask, 0)) & ~bit_or(IF(ring_number = 0, 0, mask)) AS mask"
    )
    polygon_masks = ring_masks.groupBy("pixel_y", "block", "zone", "polygon").agg(
        mask_without_holes
    )
    return polygon_masks.groupBy("pixel_y", "block").agg(
        expr("sort_array(collect_list(struct(zone, mask))) AS layers")
    )
