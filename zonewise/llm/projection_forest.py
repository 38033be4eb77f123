"""Build a forest of random-projection spill trees (Dasgupta and Freund, 2008; Liu et al., 2004) with Spark."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    get,
    sqrt,
    var_pop,
    xxhash64,
)

from zonewise.llm.corpus import split_batches
from zonewise.llm.scratch import ScratchTables
from zonewise.operators.joins import broadcast_if_small, skew_safe_join

# Each pass over the points adds up to _LEVELS levels to every tree.
_LEVELS, _PASSES = 6, 6
# The next three are in units of the typical projected distance between two points at the similarity threshold.
# Points within this margin of a split go to both children:
_SPILL_FACTOR = 0.25
# A split is offset from the node's mean by up to this much, so that it rarely divides a cluster centred there:
_JITTER = 1.5
# A node with a standard deviation below this is a single cluster, and splitting would only duplicate its points:
_TIGHTNESS_THRESHOLD = 1.0


def to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a float64 matrix of L2-normalized rows."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_forest(
    points: DataFrame,
    cosine_threshold: float,
    num_trees: int,
    leaf_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Assign each ``point, label, embedding`` row to its leaves and return ``point, leaf, leaf_size``.

    Separate trees are built for each label and vector dimension. A leaf exceeds ``leaf_size`` only if random splits
    fail to separate its points, and oversized leaves with nearly the same points are merged across trees. The
    overlap at each split is sized for pairs with a cosine similarity of ``cosine_threshold``.
    """
    assignments_df = scratch.table(_project(points, cosine_threshold, num_trees))
    leaf_dfs, num_oversized = [], 0
    counts_expr = f"array(count(*), count_if(levels > 0), count_if(levels = 0 AND points > {leaf_size}))"
    for passes_left in reversed(range(_PASSES + 1)):
        nodes_df, counts = scratch.measured(
            _plan_splits(assignments_df, leaf_size, _LEVELS if passes_left else 0),
            counts_expr,
        )
        num_oversized += counts[2]
        planned_df = assignments_df.join(
            broadcast_if_small(nodes_df, 256 * counts[0]), "node"
        )
        leaf_dfs.append(
            planned_df.filter("levels = 0").selectExpr(
                "point", "node AS leaf", "points AS leaf_size"
            )
        )
        if not counts[1]:
            break
        assignments_df = scratch.table(_descend(planned_df.filter("levels > 0")))
    forest_df = scratch.table(reduce(DataFrame.unionByName, leaf_dfs))
    if num_oversized < 2:
        return forest_df
    merged_df = _merge_overlapping_leaves(
        forest_df.filter(f"leaf_size > {leaf_size}"), scratch
    )
    return scratch.table(
        forest_df.filter(f"leaf_size <= {leaf_size}").unionByName(merged_df)
    )


def _merge_overlapping_leaves(
    oversized_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Replace leaves that hold nearly the same points with their union, unless that increases the pair count.

    Leaves are grouped by the MinHash of their points, which tends to match for similar leaves. Points that shared
    a leaf still do after merging, so no candidate pair is lost.
    """
    signatures_df = scratch.table(
        oversized_df.groupBy("leaf", "leaf_size").agg(
            F.min(xxhash64("point")).alias("crowd")
        )
    )
    members_df = skew_safe_join(
        oversized_df, signatures_df.drop("leaf_size"), "leaf", "inner"
    )
    union_sizes_df = members_df.groupBy("crowd").agg(
        count_distinct("point").alias("union_size")
    )
    pair_counts_df = signatures_df.groupBy("crowd").agg(
        F.min("leaf").alias("first"), F.sum(F.pow("leaf_size", 2)).alias("pairs")
    )
    mergeable_df = union_sizes_df.join(pair_counts_df, "crowd").filter(
        "pow(union_size, 2) <= pairs"
    )
    leaf_mapping_df = signatures_df.join(mergeable_df, "crowd", "left").selectExpr(
        "leaf",
        "coalesce(first, leaf) AS shared",
        "coalesce(union_size, leaf_size) AS leaf_size",
    )
    remapped_df = skew_safe_join(
        oversized_df.drop("leaf_size"), leaf_mapping_df, "leaf", "inner"
    )
    return remapped_df.selectExpr("point", "shared AS leaf", "leaf_size").distinct()


def _project(points: DataFrame, cosine_threshold: float, num_trees: int) -> DataFrame:
    """Return ``point, node, heights`` for each point and tree root, with one random projection per tree level."""
    distance_threshold = math.sqrt(2 - 2 * cosine_threshold)
    max_depth = _LEVELS * _PASSES

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                unit_vectors = to_unit_vectors(dim_batch["embedding"])
                for tree in range(num_trees):
                    projections = (
                        unit_vectors
                        @ np.random.default_rng(tree).normal(size=(dim, max_depth))
                        / distance_threshold
                    )
                    projection_lists = pa.ListArray.from_arrays(
                        np.arange(len(unit_vectors) + 1) * max_depth,
                        projections.astype("f4").ravel(),
                    )
                    root_ids = dim_batch["family"].to_numpy() + tree
                    yield pa.record_batch(
                        {
                            "point": dim_batch["point"],
                            "node": root_ids,
                            "heights": projection_lists,
                        }
                    )

    keyed_df = points.selectExpr(
        "point", "xxhash64(label, size(embedding)) AS family", "embedding"
    )
    return keyed_df.mapInArrow(
        project_batches, "point long, node long, heights array<float>"
    )


def _plan_splits(df: DataFrame, leaf_size: int, max_levels: int) -> DataFrame:
    """Return ``node, points, levels, means``: each node's size, levels to add below it, and mean projection per level.

    Splits are unbalanced, so they target half of ``leaf_size``.
    """
    projections = [get("heights", level) for level in range(_LEVELS)]
    stats_df = df.groupBy("node").agg(
        count("*").alias("points"),
        array(*map(avg, projections)).alias("means"),
        sqrt(sum(map(var_pop, projections)) / _LEVELS).alias("deviation"),
    )
    split_depth_expr = f"least({max_levels}, ceil(log2(2 * points / {leaf_size})))"
    levels_expr = f"if(points > {leaf_size} AND deviation >= {_TIGHTNESS_THRESHOLD}, {split_depth_expr}, 0) AS levels"
    return stats_df.selectExpr("node", "points", levels_expr, "means")


def _descend(df: DataFrame) -> DataFrame:
    for level in range(_LEVELS):
        offset_expr = f"heights[{level}] - means[{level}] - {_JITTER} * (xxhash64(node) / pow(2, 63))"
        sides_expr = f"""CASE WHEN levels <= {level} OR {offset_expr} < -{_SPILL_FACTOR} THEN array(0)
                         WHEN {offset_expr} > {_SPILL_FACTOR} THEN array(1) ELSE array(0, 1) END"""
        df = df.selectExpr("*", f"explode({sides_expr}) AS side")
        df = df.withColumn("node", xxhash64("node", "side")).drop("side")
    return df.selectExpr(
        "point",
        "node",
        f"slice(heights, {_LEVELS + 1}, {_LEVELS * _PASSES}) AS heights",
    )
