"""Polygon geometries as nested arrays, with conversion to and from well-known text (WKT).

A geometry is an array of polygons, a polygon is an array of rings with the exterior ring first, and
a ring is an array of ``struct<x, y>``. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from zonewise.functions.address import DECIMAL_PATTERN

RING_TYPE = "array<struct<x: double, y: double>>"
GEOMETRY_TYPE = f"array<array<{RING_TYPE}>>"


def _wkt_list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers keep Java's regex engine from recursing once per vertex.
    return rf"(?:EMPTY|\(\s*+{item_pattern}(?:\s*+,\s*+{item_pattern})*+\s*+\))"


_POLYGON_PATTERN = _wkt_list_pattern(
    _wkt_list_pattern(rf"{DECIMAL_PATTERN}(?:\s++{DECIMAL_PATTERN}){{1,3}}+")
)
_VALID_WKT_PATTERN = rf"(?i)\A\s*(?:POLYGON\s*Z?M?\s*{_POLYGON_PATTERN}|MULTIPOLYGON\s*Z?M?\s*{_wkt_list_pattern(_POLYGON_PATTERN)})\s*\z"


def from_wkt(wkt: str, feature: str) -> Column:
    """Parse ``POLYGON`` or ``MULTIPOLYGON`` WKT. Any other text fails the job with an error naming ``feature``."""
    error_sql = f"raise_error(concat_ws(' ', 'malformed WKT in feature', {feature}))"
    validated_wkt = f"IF({wkt} NOT RLIKE r'{_VALID_WKT_PATTERN}', {error_sql}, {wkt})"
    ring = rf"""CAST(arrays_zip(
        regexp_extract_all(ring, r'[(,]\s*+(\S++)'),
        regexp_extract_all(ring, r'[(,]\s*+\S++\s++([^\s,)]++)')) AS {RING_TYPE})"""
    rings = (
        rf"transform(regexp_extract_all(polygon, r'\([^()]++\)', 0), ring -> {ring})"
    )
    return expr(
        rf"filter(transform(split({validated_wkt}, r'\((?=\s*+\()'), polygon -> {rings}), p -> size(p) > 0)"
    )


def to_wkt(geometry: str, decimals: int | None = None) -> Column:
    """Serialise a geometry to WKT, at full precision unless ``decimals`` is given."""

    def format_list(items: str, lambda_var: str, item_sql: str) -> str:
        return f"'(' || array_join(transform({items}, {lambda_var} -> {item_sql}), ', ') || ')'"

    x, y = (
        f"v.{axis}" if decimals is None else f"round(v.{axis}, {decimals})"
        for axis in "xy"
    )
    ring = format_list("ring", "v", f"string({x}) || ' ' || string({y})")
    return expr(
        f"""CASE array_size({geometry})
            WHEN 0 THEN 'POLYGON EMPTY'
            WHEN 1 THEN 'POLYGON ' || {format_list(f"{geometry}[0]", "ring", ring)}
            ELSE 'MULTIPOLYGON ' || {format_list(geometry, "polygon", format_list("polygon", "ring", ring))} END"""
    )


def to_geojson(geometry: str, properties: str, decimals: int) -> Column:
    """Serialise a geometry and a ``properties`` struct to a GeoJSON feature.

    Rings are reversed because GeoJSON and shapefiles use opposite winding orders.
    """
    ring = f"transform(reverse(ring), v -> array(round(v.x, {decimals}), round(v.y, {decimals})))"
    coordinates = (
        f"transform({geometry}, polygon -> transform(polygon, ring -> {ring}))"
    )
    multipolygon = f"named_struct('type', 'MultiPolygon', 'coordinates', {coordinates})"
    feature = f"named_struct('type', 'Feature', 'properties', {properties}, 'geometry', {multipolygon})"
    return expr(f"to_json({feature}, map('ignoreNullFields', 'false'))")


def vertex_count(geometry: str) -> Column:
    """Count the vertices of a geometry, including each ring's closing vertex. Returns 0 for null."""
    return expr(
        f"coalesce(aggregate(flatten({geometry}), 0, (n, ring) -> n + size(ring)), 0)"
    )


def bounds(geometry: str) -> list[Column]:
    """Return the bounding box as ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat``; null for an empty geometry."""
    return [
        expr(f"array_{agg}(flatten(flatten({geometry})).{axis}) AS {agg}_{suffix}")
        for agg in ("min", "max")
        for axis, suffix in (("x", "lon"), ("y", "lat"))
    ]


def steps(ring: str) -> str:
    """Return SQL for a ring's segments, as an array of ``struct<a, b>`` pairs of consecutive vertices."""
    num_segments = f"greatest(size({ring}) - 1, 0)"
    return f"zip_with(slice({ring}, 1, {num_segments}), slice({ring}, 2, {num_segments}), (a, b) -> named_struct('a', a, 'b', b))"
