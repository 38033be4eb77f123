"""Sliver elimination for overlays. A gap may span any number of strips and is never collected into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from zonewise.operators.components import connected_components, relabel
from zonewise.operators.edges import EDGE_COLUMNS
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.overlay import NO_OWNER, Overlay
from zonewise.operators.ranking import first_per_key
from zonewise.workspace import materialize


def close_slivers(
    overlay: Overlay, layer_col: str, max_width_m: float
) -> tuple[DataFrame, DataFrame]:
    """Merge each enclosed gap with a mean width up to ``max_width_m`` into the shape with the longest shared border.

    Returns the sides of every ``shape``, each a directed segment of an ``edge`` with the shape on its right and
    ``other`` on its left, and the ``area`` that shapes have gained. Gap parts are connected across strips through
    ``overlay.doors``. The exterior is a flag on the parts that touch it rather than a graph node, so it does not
    merge a layer's gaps into one component.
    """
    links_df = materialize(_link_gaps_across_strips(overlay.doors, layer_col))
    components_df = connected_components(
        links_df.select("gap", "other").dropna(), materialize
    )
    gap_parts_df = overlay.gaps.selectExpr(
        _gap_id_sql(layer_col, "above"), "area", "length", "false AS open"
    ).union(
        links_df.selectExpr(
            "coalesce(gap, other)", "0D", "-2 * shared", "gap IS NULL OR other IS NULL"
        )
    )
    aggregations = (
        F.sum("area").alias("area"),
        F.sum("length").alias("perimeter"),
        bool_or("open").alias("open"),
    )
    gaps_df = (
        relabel(gap_parts_df, "gap", components_df).groupBy("gap").agg(*aggregations)
    )
    slivers_df = gaps_df.filter(
        f"NOT open AND area > 0 AND 2 * area <= {max_width_m}D * perimeter"
    )

    sides_df = overlay.borders.selectExpr(
        layer_col,
        "strip",
        "edge",
        "length",
        """inline(array(
            struct(below AS shape, above AS other, x1, y1, x2, y2),
            struct(above AS shape, below AS other, x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2)))""",
    )
    gap_sides_df = sides_df.filter(f"shape < {NO_OWNER}").selectExpr(
        "* EXCEPT (shape)", _gap_id_sql(layer_col, "shape")
    )
    gap_sides_df = relabel(gap_sides_df, "gap", components_df)
    border_lengths_df = gap_sides_df.groupBy(
        "gap", layer_col, col("other").alias("shape")
    ).agg(F.sum("length").alias("front"))
    assignments_df = materialize(
        first_per_key(border_lengths_df, ["gap"], "float(front) DESC, shape").join(
            slivers_df, "gap"
        )
    )

    side_exprs = [
        layer_col,
        "shape",
        "edge",
        f"greatest(other, {NO_OWNER}) AS other",
        *EDGE_COLUMNS,
    ]
    reassigned_sides_df = skew_safe_join(
        gap_sides_df, assignments_df.select("gap", "shape"), "gap", "inner"
    ).selectExpr(*side_exprs)
    return sides_df.filter(f"shape > {NO_OWNER}").selectExpr(*side_exprs).union(
        reassigned_sides_df
    ), assignments_df.select(layer_col, "shape", "area")


def _gap_id_sql(layer_col: str, owner_col: str) -> str:
    return f"IF({owner_col} < {NO_OWNER}, concat_ws(':', string(strip), string({owner_col}), {layer_col}), NULL) AS gap"


def _link_gaps_across_strips(intervals_df: DataFrame, layer_col: str) -> DataFrame:
    """Return ``gap, other, shared``: gap parts adjacent across a strip boundary and their overlap in metres.

    A null id denotes the exterior. Scanning north along a boundary, an interval can overlap only the last one
    that started on the opposite side, or later ones. If a boundary has intervals on only one side, the opposite
    side is the exterior.
    """
    partition_sql = f"PARTITION BY {layer_col}, x1"

    def last_interval_sql(side_condition: str) -> str:
        return f"last(IF({side_condition}, struct(gap, y2), NULL), true) OVER ({partition_sql} ORDER BY y1, strip ROWS UNBOUNDED PRECEDING)"

    return (
        intervals_df.selectExpr("*", _gap_id_sql(layer_col, "above"))
        .selectExpr(
            "*",
            f"min(strip) OVER ({partition_sql}) AS west",
            f"max(strip) OVER ({partition_sql}) AS east",
        )
        .selectExpr(
            "*",
            f"IF(strip = west, {last_interval_sql('strip > west')}, {last_interval_sql('strip = west')}) AS met",
        )
        .filter("west = east OR met IS NOT NULL AND least(y2, met.y2) - y1 > slack")
        .selectExpr(
            "gap", "met.gap AS other", "(least(y2, met.y2) - y1) * y_metres AS shared"
        )
        .filter("coalesce(gap, other) IS NOT NULL")
    )
