"""Exact point-in-polygon join, implemented as an equi-join on grid cells.

Each polygon is split into square cells. Interior cells store no edges, so most points are resolved
by the join alone. Boundary cells store only the few edges that intersect them. The grid resolution
is chosen per zone based on its size, so one very large zone neither inflates the index nor coarsens
the cells of other zones.

A polygon contains the points that are inside its outer ring and outside all its holes. Each ring is
tested by ray casting along an L-shaped ray: north from the point to the top of its cell, then west
along that grid line. Crossings west of the cell are the same for every point in the cell, so they
are precomputed when the index is built. Points on an edge are treated as outside.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from zonewise.operators.edges import (
    explode_edge_cells,
    explode_polygon_rings,
    explode_ring_edges,
)
from zonewise.operators.joins import BROADCAST_BYTES, find_hot_keys, skew_safe_join
from zonewise.workspace import checkpoint, materialize, observe_metrics

POINT = ["longitude", "latitude"]

# Grid g has cells of 2**(3g - 18) degrees. Dividing a coordinate by a power of two is exact.
_GRIDS, _GRID_STEP, _FINEST_LEVEL = 16, 3, -18
_MAX_CELLS_FROM_ORIGIN = 2**28
_CELL_BYTES, _EDGE_BYTES = 140, 64
_MAX_SINGLE_TASK_BYTES = 2**23

# Increment whenever the cell format or semantics change, so that persisted indexes are rebuilt.
CELL_FORMAT_VERSION = 1

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of a polygon layer, for joining with rows that have ``longitude`` and ``latitude``.

    If the index's estimated size fits in ``broadcast_bytes``, it is broadcast and the points are not
    shuffled. Otherwise it is pruned to the cells that contain a point and its size is re-estimated.
    Only if it is still too large does it fall back to a shuffle join on the distinct points.
    """

    cells: DataFrame
    grids: tuple[int, ...]
    size_bytes: int
    broadcast_bytes: float

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        broadcast_bytes: float = BROADCAST_BYTES,
        even_odd: bool = False,
        store: Materializer = checkpoint,
    ) -> ZoneIndex:
        """Build an index from ``zones``, which has a ``geometry`` column and attributes that identify a zone.

        With ``even_odd``, a polygon contains the points inside an odd number of its rings, regardless of ring order.
        ``store`` materializes the cells so that they are computed only once.
        """
        return cls._measured(_split_into_cells(zones, even_odd), broadcast_bytes, store)

    @classmethod
    def _measured(
        cls, cells: DataFrame, broadcast_bytes: float, store: Materializer = checkpoint
    ) -> ZoneIndex:
        cells, observation = observe_metrics(
            cells,
            grids=f"collect_set(pmod(cell, {_GRIDS}))",
            bytes=f"coalesce(sum({_CELL_BYTES} + zone_bytes + {_EDGE_BYTES}L * size(edges)), 0)",
        )
        stored_cells = store(cells)
        metrics = observation.get
        return cls(
            stored_cells,
            tuple(sorted(metrics["grids"])) or (0,),
            metrics["bytes"],
            broadcast_bytes,
        )

    @property
    def broadcast(self) -> bool:
        """Whether the entire index is small enough to broadcast."""
        return self.size_bytes <= self.broadcast_bytes

    def narrowed(self, condition: str, **attributes: str) -> ZoneIndex:
        """Return the index filtered by a SQL ``condition`` on zone attributes, selecting and aliasing ``attributes``."""
        zone = F.expr(
            f"struct({', '.join(f'{expr} AS {alias}' for alias, expr in attributes.items())})"
        )
        filtered_cells = (
            self.cells.select("*", "zone.*").filter(condition).withColumn("zone", zone)
        )
        return replace(self, cells=filtered_cells.select(*self.cells.columns))

    def join_all(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing zone, with the zone's attributes (null for unmatched points)."""
        return self._join(points, first_only=False)

    def join_first(self, points: DataFrame) -> DataFrame:
        """Return one row per point, with the containing zone whose attributes sort first (null if unmatched)."""
        return self._join(points, first_only=True)

    def by_cell(self) -> DataFrame:
        """Return one row per ``cell``, with polygons that fully cover it (``whole``) and rings to test (``cut``)."""
        cells = (
            self.cells.coalesce(1)
            if self.size_bytes <= _MAX_SINGLE_TASK_BYTES
            else self.cells
        )
        polygon_key = "struct(zone, polygon)"
        is_interior = "size(edges) = 0 AND NOT hole"
        ring = f"struct({polygon_key} AS part, hole, crossings, edges)"
        return cells.groupBy("cell").agg(
            F.expr(
                f"collect_list({polygon_key}) FILTER (WHERE {is_interior}) AS whole"
            ),
            F.expr(f"collect_list({ring}) FILTER (WHERE NOT ({is_interior})) AS cut"),
        )

    def _join(self, points: DataFrame, first_only: bool) -> DataFrame:
        index = self
        if not index.broadcast:
            points = materialize(points)
            point_cells = self._with_cells(points).select("cell").distinct()
            index = self._measured(
                self.cells.join(point_cells, "cell", "left_semi"), self.broadcast_bytes
            )
        if not index.broadcast:
            return index._shuffle(points, first_only)
        zones_sql = "array(array_min(_zones))" if first_only else "_zones"
        return index._probe(points).selectExpr(
            "* EXCEPT (_zones)", f"inline_outer({zones_sql})"
        )

    def _probe(self, points: DataFrame) -> DataFrame:
        """Add ``_zones``, the array of zones that contain the point, using one broadcast join per grid."""
        lookup = self.by_cell()
        joined = points
        matches = []
        temp_cols = []
        for grid in self.grids:
            cell_col, interior_col, boundary_col = (
                f"_{name}_{grid}" for name in ("cell", "whole", "cut")
            )
            # With a plain unique join key, Spark would underestimate the output size and might broadcast the points.
            condition = F.expr(f"-{cell_col} = -{cell_of_point(grid)}")
            joined = joined.join(
                F.broadcast(lookup.toDF(cell_col, interior_col, boundary_col)),
                condition,
                "left",
            )
            matches.append(zones_in_cell(interior_col, boundary_col))
            temp_cols += [cell_col, interior_col, boundary_col]
        return joined.selectExpr(
            f"* EXCEPT ({', '.join(temp_cols)})",
            f"array_distinct({' || '.join(matches)}) AS _zones",
        )

    def _shuffle(self, points: DataFrame, first_only: bool) -> DataFrame:
        """Test each distinct point once, then join the result back to all rows with the same coordinates."""
        candidates = self._with_cells(points.select(*POINT).distinct()).join(
            self.cells.hint("merge"), "cell"
        )
        contains = _contains_sql("crossings", "edges")
        hits = candidates.filter(
            f"IF(hole, ({contains}) IS NOT FALSE, {contains})"
        ).groupBy(*POINT, "zone", "polygon")
        inside = (
            hits.agg(bool_or("hole").alias("in_hole"))
            .filter("NOT in_hole")
            .select(*POINT, "zone")
        )
        matches = (
            inside.groupBy(*POINT).agg(F.min("zone").alias("zone"))
            if first_only
            else inside.distinct()
        )
        return skew_safe_join(
            points, matches, POINT, hot=find_hot_keys(points, *POINT)
        ).select(*points.columns, "zone.*")

    def _with_cells(self, points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*", f"explode(array({', '.join(map(cell_of_point, self.grids))})) AS cell"
        )


def filter_zones_near_points(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Prune zones that are not near any half-degree tile containing a point, to avoid the cost of indexing them.

    There are about 260,000 such tiles worldwide, which bounds the broadcast size.
    """

    def tile_sql(degrees: str, limit: int) -> str:
        return f"floor(2 * least({limit}, greatest(-{limit}, {degrees})))"

    point_tiles = points.selectExpr(
        f"{tile_sql('longitude', 180)} AS x", f"{tile_sql('latitude', 90)} AS y"
    ).distinct()
    # A zone spanning at most two tiles per axis uses its south-west tile as the join key.
    corners = point_tiles.selectExpr("explode(array(x - 1, x)) AS _west", "y")
    corners = corners.selectExpr(
        "_west", "explode(array(y - 1, y)) AS _south", "true AS _near"
    ).distinct()
    xs, ys = (f"flatten(flatten(geometry)).{axis}" for axis in "xy")
    bounds = zones.selectExpr(
        "*",
        f"{tile_sql(f'array_min({xs})', 180)} AS _west",
        f"{tile_sql(f'array_min({ys})', 90)} AS _south",
        f"{tile_sql(f'array_max({xs})', 180)} > _west + 1 OR {tile_sql(f'array_max({ys})', 90)} > _south + 1 AS _large",
    )
    return (
        bounds.join(F.broadcast(corners), ["_west", "_south"], "left")
        .filter("_near OR _large")
        .select(*zones.columns)
    )


def cell_of_point(grid: int) -> str:
    """Return SQL for the key of the cell in ``grid`` that contains the row's point."""
    return _cell_key_sql(
        grid,
        f"longitude / {_cell_size_sql(grid)}",
        f"latitude / {_cell_size_sql(grid)}",
    )


def zones_in_cell(interior_col: str, boundary_col: str) -> str:
    """Return SQL for the array of zones containing the row's point, given nullable :meth:`ZoneIndex.by_cell` columns."""
    contains = _contains_sql("p.crossings", "p.edges")
    in_shell = (
        f"{interior_col} || filter({boundary_col}, p -> NOT p.hole AND {contains}).part"
    )
    in_hole = f"filter({boundary_col}, p -> p.hole AND ({contains}) IS NOT FALSE).part"
    return f"IF(size({boundary_col}) > 0, array_except({in_shell}, {in_hole}).zone, coalesce({interior_col}.zone, array()))"


def _cell_key_sql(grid: int | str, x: str, y: str) -> str:
    """Return SQL that packs a grid number and cell coordinates into one bigint, or null if out of bounds."""
    return f"""IF(abs({x}) < {_MAX_CELLS_FROM_ORIGIN} AND abs({y}) < {_MAX_CELLS_FROM_ORIGIN},
        (floor({y}) * {2 * _MAX_CELLS_FROM_ORIGIN} + floor({x})) * {_GRIDS} + {grid}, NULL)"""


def _cell_size_sql(grid: int | str) -> str:
    return f"pow(2, {_GRID_STEP} * {grid} + {_FINEST_LEVEL})"


def _zone_grid_sql() -> str:
    """Return SQL that selects the grid on which a geometry covers about as many cells as it has vertices."""
    extent = (
        "greatest(array_max(v.x) - array_min(v.x), array_max(v.y) - array_min(v.y))"
    )
    level = f"transform(array(flatten(flatten(geometry))), v -> log2(try_divide({extent}, sqrt(size(v)))))[0]"
    return f"int(least({_GRIDS - 1}, greatest(0, rint(({level} - {_FINEST_LEVEL}) / {_GRID_STEP}))))"


def _contains_sql(crossings: str, edges: str) -> str:
    """Return SQL that completes the ray-casting test using the cell's edges; null if the point is on an edge."""
    cross_product = (
        "((e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1))"
    )
    return f"""aggregate({edges}, {crossings}, (n, e) -> n + CASE
        WHEN longitude < e.x1 THEN 0
        WHEN longitude > e.x2 THEN e.cuts_top
        WHEN {cross_product} = 0 AND latitude >= least(e.y1, e.y2) AND latitude <= greatest(e.y1, e.y2) THEN NULL
        WHEN longitude = e.x2 THEN e.cuts_top
        ELSE int({cross_product} < 0) + e.starts_above END) % 2 = 1"""


def _split_into_cells(zones: DataFrame, even_odd: bool) -> DataFrame:
    """Return one row per ring and overlapping ``cell``, with the ``crossings`` west of the cell and its ``edges``."""
    zone = f"struct({', '.join(name for name in zones.columns if name != 'geometry')})"
    gridded = zones.selectExpr(
        f"{zone} AS zone",
        f"octet_length(to_json({zone})) AS zone_bytes",
        "geometry",
        f"{_zone_grid_sql()} AS grid",
        f"{_cell_size_sql('grid')} AS cell_size",
    )
    starts_above, ends_above = (
        f"({y} >= (cell_y + 1) * cell_size)" for y in ("y1", "y2")
    )
    crosses_top = f"{starts_above} != {ends_above}"
    edge = f"struct(x1, y1, x2, y2, int({starts_above}) AS starts_above, int({crosses_top}) AS cuts_top)"
    rings = explode_polygon_rings(gridded).withColumn(
        "ring_number", lit(0) if even_odd else col("ring_number")
    )
    row_window = "PARTITION BY cell_y, ring_number, polygon, zone ORDER BY cell_x"
    crossing_count = f"count_if({crosses_top} AND cell_x = last_x)"
    # Scan each grid row in one sorted pass, keeping only the last edge's record for each boundary cell.
    boundary_cells = (
        explode_edge_cells(explode_ring_edges(rings))
        .selectExpr(
            "*",
            f"collect_list({edge}) OVER ({row_window} RANGE CURRENT ROW) AS edges",
            f"{crossing_count} OVER ({row_window} RANGE CURRENT ROW) AS cuts",
            f"{crossing_count} OVER ({row_window}) AS cuts_so_far",
            f"lead(cell_x) OVER ({row_window}) AS next_x",
        )
        .filter("NOT next_x <=> cell_x")
    )
    # Scanline fill: after an odd number of crossings, every cell up to the next boundary cell is inside the polygon.
    cells = boundary_cells.selectExpr(
        "*",
        "explode(sequence(cell_x, IF(cuts_so_far % 2 = 1, next_x - 1, cell_x))) AS x",
    )
    return cells.selectExpr(
        f"{_cell_key_sql('grid', 'x', 'cell_y')} AS cell",
        "zone",
        "polygon",
        "ring_number > 0 AS hole",
        "zone_bytes",
        "IF(x = cell_x, cuts_so_far - cuts, cuts_so_far) AS crossings",
        "IF(x = cell_x, edges, array()) AS edges",
    )
