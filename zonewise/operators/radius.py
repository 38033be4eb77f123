"""Aggregation of the points within a radius of each site, without joining every site to each of its points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zonewise.functions import distance
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.spatial_join import POINT
from zonewise.workspace import materialize

# Cell size at each grid level, as a divisor of the radius. Individual points form the level below the last.
_GRID_SUBDIVISIONS = (1, 8, 64)


def aggregate_within_radius(
    sites: DataFrame, points: DataFrame, radius_m: float, /, **aggregations: str
) -> DataFrame:
    """Add aggregates of the points within ``radius_m`` to each site, or nulls if there are none.

    ``aggregations`` maps point columns to ``sum``, ``min`` or ``max``. Points are pre-aggregated in a hierarchical
    grid. Cells fully inside the radius are used directly, and only cells on the circle's boundary are subdivided.
    """
    has_valid_coords = "abs(longitude) <= 360 AND abs(latitude) <= 360"
    agg_exprs = [
        expr(f"{func}({name}) AS {name}") for name, func in aggregations.items()
    ]
    bbox_exprs = [
        F.min("longitude"),
        F.min("latitude"),
        F.max("longitude"),
        F.max("latitude"),
    ]
    x = f"{distance.metres_east('longitude')} / {radius_m}"
    y = f"{distance.metres_north('latitude')} / {radius_m}"
    cell_keys = [
        f"array(floor({x} * {divisions}), floor({y} * {divisions}))"
        for divisions in _GRID_SUBDIVISIONS
    ]

    sites = materialize(sites)
    point_aggs = materialize(
        points.filter(has_valid_coords).groupBy(*POINT).agg(*agg_exprs)
    )
    neighbour_cells = ", ".join(
        f"array(floor({x}) + {i}, floor({y}) + {j})"
        for i in (-1, 0, 1)
        for j in (-1, 0, 1)
    )
    frontier = (
        sites.filter(has_valid_coords)
        .select(*POINT)
        .distinct()
        .selectExpr("*", f"explode(array({neighbour_cells})) AS parent")
    )
    partial_aggs = []
    for parent_key, cell_key in zip(
        cell_keys, [*cell_keys[1:], "array(longitude, latitude)"]
    ):
        cell_aggs = point_aggs.groupBy(expr(parent_key), expr(cell_key)).agg(
            *bbox_exprs, *agg_exprs
        )
        candidates = skew_safe_join(
            frontier,
            cell_aggs.toDF(
                "parent", "cell", "west", "south", "east", "north", *aggregations
            ),
            "parent",
            "inner",
        )
        intersects = f"{distance.min_distance_to_box()} <= {radius_m}"
        is_contained = f"{distance.max_distance_to_box()} <= {radius_m} AS whole"
        matched_cells = materialize(
            candidates.filter(intersects).selectExpr(
                *POINT, *aggregations, "cell", is_contained
            )
        )
        partial_aggs.append(matched_cells.filter("whole").select(*POINT, *aggregations))
        frontier = matched_cells.filter("NOT whole").selectExpr(
            *POINT, "cell AS parent"
        )
    site_aggs = reduce(DataFrame.union, partial_aggs).groupBy(*POINT).agg(*agg_exprs)
    return skew_safe_join(sites, site_aggs, POINT, hot=find_hot_keys(sites, *POINT))
