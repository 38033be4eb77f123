"""An exact k-nearest-neighbour join for two tables that may both be large.

Sites are indexed in a bounding-box tree, stored as a table, which is deeper where they are dense.
All points traverse it together, with one join per level. The maximum distance to any box with at least
k sites bounds a point's k-th nearest distance, and boxes beyond that bound are pruned. Each point thus
visits only a few boxes per level, even when the sites are heavily skewed. See Roussopoulos, Kelley and
Vincent, "Nearest neighbor queries", SIGMOD 1995.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from zonewise.functions import distance
from zonewise.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    find_hot_keys,
    skew_safe_join,
)
from zonewise.operators.ranking import top_n_per_key
from zonewise.session import run_concurrently
from zonewise.workspace import materialize, materialize_with_metrics

# A node that exceeds the leaf capacity is split four ways along each axis.
_MAX_SITES_PER_LEAF = 32
_MAX_TREE_DEPTH = 15
_ENTRY_BYTES = 128

_BBOX_AGGREGATES = {
    "west": ("min", "x"),
    "east": ("max", "x"),
    "south": ("min", "y"),
    "north": ("max", "y"),
}


def find_nearest_sites(
    points_df: DataFrame,
    sites_df: DataFrame,
    category_col: str,
    site_id_col: str,
    k: int,
    broadcast_bytes: float = BROADCAST_BYTES,
) -> DataFrame:
    """Join each point to its ``k`` nearest sites with the same ``category_col``, with no distance limit.

    Both inputs must have a valid ``longitude`` and ``latitude``. Adds ``site_id_col``, ``distance_m`` and
    ``position``; distance ties are broken by site id.
    """
    location_keys = [category_col, "longitude", "latitude"]
    # Co-located points share one search, and only the first k of any co-located sites can be in the result.
    eligible_sites_df = top_n_per_key(sites_df, location_keys, site_id_col, k)
    materialized_points_df, level_dfs = run_concurrently(
        points_df.sparkSession,
        lambda: materialize(points_df),
        lambda: _build_tree_levels(
            eligible_sites_df, category_col, site_id_col, broadcast_bytes
        ),
    )

    upper_bound_sql = f"IF(sites >= {k}, {distance.max_distance_to_box()}, NULL)"
    frontier_df = (
        materialized_points_df.select(*location_keys)
        .distinct()
        .selectExpr(
            "*",
            "0L AS parent",
            "NULL AS found",
            "NULL AS distance_m",
            "double('inf') AS reach",
        )
    )
    for level_df in level_dfs:
        # A row that has already reached a site matches no children and passes through unchanged.
        children_df = frontier_df.join(
            level_df, [category_col, "parent"], "left"
        ).selectExpr(
            *location_keys,
            "node AS parent",
            f"coalesce(found, {site_id_col}) AS found",
            f"IF(sites IS NULL, distance_m, {distance.min_distance_to_box()}) AS distance_m",
            f"least(reach, {upper_bound_sql}) AS reach",
        )
        min_upper_bound = expr(
            f"min(reach) OVER (PARTITION BY {', '.join(location_keys)})"
        )
        frontier_df = (
            children_df.filter("distance_m <= reach")
            .withColumn("reach", min_upper_bound)
            .filter("distance_m <= reach")
        )

    candidates_df = frontier_df.selectExpr(
        *location_keys, f"found AS {site_id_col}", "distance_m"
    )
    nearest_df = top_n_per_key(
        candidates_df, location_keys, f"distance_m, {site_id_col}", k
    )
    return skew_safe_join(
        materialized_points_df,
        nearest_df,
        location_keys,
        "inner",
        find_hot_keys(materialized_points_df, *location_keys),
    )


def _build_tree_levels(
    sites_df: DataFrame, category_col: str, site_id_col: str, broadcast_bytes: float
) -> list[DataFrame]:
    """Build one DataFrame per tree level, holding each ``parent``'s child boxes or individual sites."""
    sites_df, extent = materialize_with_metrics(
        sites_df.selectExpr(
            category_col, site_id_col, "longitude AS x", "latitude AS y"
        ),
        x="coalesce(min(x), 0)",
        y="coalesce(min(y), 0)",
        side="greatest(max(x) - min(x), max(y) - min(y), 0) + 1e-6",
    )

    def node_id_sql(depth: str) -> str:
        cell_x, cell_y = (
            f"floor(({axis} - ({extent[axis]}D)) / {extent['side']}D * pow(4, {depth}))"
            for axis in "xy"
        )
        return f"{cell_x} * {4**_MAX_TREE_DEPTH} + {cell_y}"

    paths_df = sites_df.selectExpr(
        "*", f"explode(sequence(1, {_MAX_TREE_DEPTH})) AS depth"
    ).selectExpr(
        "*", f"{node_id_sql('depth - 1')} AS parent", f"{node_id_sql('depth')} AS node"
    )
    bbox_exprs = (
        expr(f"{agg_func}({axis}) AS {bound}")
        for bound, (agg_func, axis) in _BBOX_AGGREGATES.items()
    )
    boxes_df = (
        paths_df.groupBy(category_col, "depth", "parent", "node")
        .agg(count("*").alias("sites"), *bbox_exprs)
        .withColumn(
            "in_parent",
            expr(f"sum(sites) OVER (PARTITION BY {category_col}, depth, parent)"),
        )
        .filter(f"depth = 1 OR in_parent > {_MAX_SITES_PER_LEAF}")
        .drop("in_parent")
    )
    leaves_df = boxes_df.filter(
        f"sites <= {_MAX_SITES_PER_LEAF} OR depth = {_MAX_TREE_DEPTH}"
    )
    site_entries_df = skew_safe_join(
        paths_df, leaves_df, [category_col, "depth", "node"], "left_semi"
    ).selectExpr(
        category_col,
        site_id_col,
        "depth + 1 AS depth",
        "node AS parent",
        "1L AS sites",
        *(f"{axis} AS {bound}" for bound, (_, axis) in _BBOX_AGGREGATES.items()),
    )

    depth_counts_sql = ", ".join(
        f"count_if(depth = {depth})" for depth in range(1, _MAX_TREE_DEPTH + 2)
    )
    tree_df, metrics = materialize_with_metrics(
        boxes_df.unionByName(site_entries_df, allowMissingColumns=True),
        entries=f"array({depth_counts_sql})",
    )
    # The upper levels, where many points share a box, are small and therefore broadcast.
    return [
        broadcast_if_small(
            tree_df.filter(f"depth = {depth}"),
            num_entries * _ENTRY_BYTES,
            broadcast_bytes,
        )
        for depth, num_entries in enumerate(metrics["entries"], start=1)
        if num_entries or depth == 1
    ]
