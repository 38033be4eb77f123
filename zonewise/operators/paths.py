"""Shortest paths on an unweighted, undirected graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from zonewise.workspace import materialize, materialize_with_metrics


def with_hop_counts(node_pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``hops``, the shortest path length from each row's ``start`` to its ``target``, or null if unreachable.

    ``edges`` has two node columns. Breadth-first search runs from all start nodes at once, with one join per hop.
    """
    node_pairs = materialize(node_pairs)
    join_keys = ["start", "target"]
    adjacency = materialize(
        edges.toDF("target", "next").unionByName(edges.toDF("next", "target"))
    )
    levels = [materialize(node_pairs.selectExpr("start", "start AS target").distinct())]
    while True:
        neighbours = (
            levels[-1]
            .join(adjacency, "target")
            .selectExpr("start", "next AS target")
            .distinct()
        )
        # In an undirected graph, any neighbour that was already visited is in one of the last two levels.
        unvisited = neighbours.join(
            reduce(DataFrame.union, levels[-2:]), join_keys, "left_anti"
        )
        level, metrics = materialize_with_metrics(unvisited, nodes="count(*)")
        if not metrics["nodes"]:
            break
        levels.append(level)
    hop_counts = reduce(
        DataFrame.union,
        (level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)),
    )
    return node_pairs.join(hop_counts, join_keys, "left").select(
        *node_pairs.columns, "hops"
    )
