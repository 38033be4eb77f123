"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from zonewise.operators.joins import skew_safe_join


def connected_components(
    links_df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest id in its component.

    ``links_df`` has two id columns. Each step is a partial aggregation and a join that Spark can split, so
    no adjacency list has to fit in one task, and the number of steps is polylogarithmic. ``materialize_fn``
    computes the result of a step once and writes it to the shared folder.
    """
    pairs_df = links_df.toDF("a", "b").filter("a != b")
    edges_df = materialize_fn(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize_fn(_small_star(_large_star(edges_df)))
    return edges_df


def relabel(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the node id in ``node_col`` with the root of its component."""
    joined_df = skew_safe_join(
        df, components_df.withColumnRenamed("node", node_col), node_col
    )
    return joined_df.withColumn(node_col, coalesce("root", node_col)).drop("root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return skew_safe_join(edges_df, min_neighbours_df, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df), "node", "inner")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    return (
        endpoints_df.groupBy("id")
        .agg(expr("max(has_root) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
