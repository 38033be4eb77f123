"""Operators that explode polygon boundaries into edges and map edges to grid cells.

An edge is stored as the columns ``x1, y1, x2, y2``, with the smaller endpoint first. Two rings that
traverse the same border in opposite directions therefore produce identical edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zonewise.functions.geometry import steps

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

_GRID_RATIO = 64


def explode_ring_edges(rings_df: DataFrame, close: bool = True) -> DataFrame:
    """Explode the ``ring`` column into one row per edge. ``close`` adds the closing edge of an open ring."""
    next_vertices_sql = "slice(ring, 2, size(ring))" + (
        " || slice(ring, 1, 1)" if close else ""
    )
    # Outer generators keep Spark from adding a non-empty filter that would recompute the ring.
    vertex_pairs_df = rings_df.selectExpr(
        "* EXCEPT (ring)",
        f"inline_outer(arrays_zip(ring, {next_vertices_sql})) AS (a, b)",
    )
    return vertex_pairs_df.filter("a != b").selectExpr(
        "* EXCEPT (a, b)",
        "least(a, b).x AS x1",
        "least(a, b).y AS y1",
        "greatest(a, b).x AS x2",
        "greatest(a, b).y AS y2",
    )


def explode_polygon_rings(shapes_df: DataFrame) -> DataFrame:
    """Explode ``geometry`` into one row per ``ring``, with zero-based ``polygon`` and ``ring_number`` indices."""
    polygons_df = shapes_df.selectExpr(
        "* EXCEPT (geometry)", "posexplode_outer(geometry) AS (polygon, rings)"
    )
    return polygons_df.selectExpr(
        "* EXCEPT (rings)", "posexplode_outer(rings) AS (ring_number, ring)"
    )


def explode_edge_cells(edges_df: DataFrame) -> DataFrame:
    """Explode each edge into one row per square grid cell of side ``cell_size`` that it intersects.

    Adds ``cell_x``, ``cell_y`` and ``last_x``, the edge's last cell in that grid row. The cell count
    of a long diagonal edge is proportional to its length, not to its bounding box.
    """
    # Pad by a millionth of a cell to absorb floating-point error.
    pad = "cell_size * 1e-6"

    def interpolate_x_sql(y: str, horizontal_fallback: int) -> str:
        return f"x1 + (x2 - x1) * least(1, greatest(0, coalesce(try_divide({y} - y1, y2 - y1), {horizontal_fallback})))"

    x_bounds_sql = f"{interpolate_x_sql(f'cell_y * cell_size - {pad}', 0)}, {interpolate_x_sql(f'(cell_y + 1) * cell_size + {pad}', 1)}"
    grid_rows_sql = f"sequence(floor((least(y1, y2) - {pad}) / cell_size), floor((greatest(y1, y2) + {pad}) / cell_size))"
    return (
        edges_df.selectExpr("*", f"explode({grid_rows_sql}) AS cell_y")
        .selectExpr(
            "*", f"floor((greatest({x_bounds_sql}) + {pad}) / cell_size) AS last_x"
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor((least({x_bounds_sql}) - {pad}) / cell_size), last_x)) AS cell_x",
        )
    )


def find_self_intersections(rings_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the ``key_cols`` identifying a ``ring``, at least once per pair of its edges that properly intersect.

    Only edges that share a grid cell are compared. The cell size is a few times the ring's median edge length.
    Much longer or shorter edges get their own grid levels, and each pair is compared at the longer edge's level,
    so neither an outlier vertex nor a densely digitized corner overloads the cells used by the other edges.
    """

    def grid_level_sql(length_sql: str) -> str:
        return f"rint(log({_GRID_RATIO}, ({length_sql}) / usual))"

    lengths_sql = (
        f"transform({steps('ring')}, s -> abs(s.a.x - s.b.x) + abs(s.a.y - s.b.y))"
    )
    ring_levels_df = rings_df.selectExpr(
        *key_cols,
        "ring",
        f"sort_array(array_remove({lengths_sql}, 0D)) AS lengths",
        "get(lengths, int(size(lengths) / 2)) AS usual",
        f"array_distinct(transform(lengths, length -> {grid_level_sql('length')})) AS levels",
    )
    edges_df = explode_ring_edges(
        ring_levels_df.drop("lengths"), close=False
    ).selectExpr("*", f"{grid_level_sql('x2 - x1 + abs(y2 - y1)')} AS own")
    edge_levels_df = edges_df.selectExpr("*", "explode_outer(levels) AS level").filter(
        "level >= own"
    )
    join_keys = [*key_cols, "level", "cell_x", "cell_y"]
    edge_cells_df = explode_edge_cells(
        edge_levels_df.withColumn(
            "cell_size", expr(f"3 * usual * pow({_GRID_RATIO}, level)")
        )
    ).selectExpr(*join_keys, "level = own AS at_home", "struct(x1, y1, x2, y2) AS p")

    def straddles_sql(edge: str, other: str) -> str:
        orientations = (
            f"sign(({edge}.x2 - {edge}.x1) * ({other}.y{endpoint} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({other}.x{endpoint} - {edge}.x1))"
            for endpoint in (1, 2)
        )
        return f"{' * '.join(orientations)} < 0"

    native_level_df = edge_cells_df.filter("at_home").selectExpr(*join_keys, "p AS q")
    pairs_df = edge_cells_df.join(native_level_df.hint("merge"), join_keys)
    x_overlapping_df = pairs_df.filter(
        "p.x1 <= q.x2 AND q.x1 <= p.x2 AND (p.x1 <= q.x1 OR NOT at_home)"
    )
    return x_overlapping_df.filter(
        f"{straddles_sql('p', 'q')} AND {straddles_sql('q', 'p')}"
    ).select(*key_cols)


def shared_edges(
    edges_df: DataFrame, layer_cols: list[str], zone_col: str
) -> DataFrame:
    """Return the pairs ``zone_a < zone_b`` in each layer that share an edge, with their ``shared_edges`` count."""
    edge_zones_df = edges_df.groupBy(*layer_cols, *EDGE_COLUMNS).agg(
        expr(f"sort_array(collect_set({zone_col})) AS owners")
    )
    exploded_df = edge_zones_df.filter("size(owners) > 1").selectExpr(
        *layer_cols, "owners", "posexplode(owners) AS (place, zone_a)"
    )
    pairs_df = exploded_df.selectExpr(
        *layer_cols,
        "zone_a",
        "explode(slice(owners, place + 2, size(owners))) AS zone_b",
    )
    return pairs_df.groupBy(*layer_cols, "zone_a", "zone_b").agg(
        expr("int(count(*)) AS shared_edges")
    )
