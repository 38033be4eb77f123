"""Cluster near-duplicate embeddings by comparing vectors within the leaves of a random-projection forest.

Pairs are never emitted as rows. Each pair is counted in the first leaf that contains both points, and tasks output
only counts and a spanning forest. Four optimizations keep large duplicate groups cheap. Identical vectors are
deduplicated into one weighted point. A dense group that no tree can split becomes one oversized leaf shared by all
trees. Points within half the threshold angle of that leaf's centroid form a core, in which all pairs are linked by
the triangle inequality. The leaf's remaining pairs are compared in bounded tiles, one strip of rows at a time, so
each shuffled vector is reused for thousands of comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr

from zonewise.llm.projection_forest import build_forest, to_unit_vectors
from zonewise.llm.scratch import ScratchTables
from zonewise.operators.components import connected_components, relabel
from zonewise.operators.joins import skew_safe_join
from zonewise.operators.ranking import first_per_key

_VALID_EMBEDDING_FILTER = """label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"""
_NO_CORE = 0
_STRIP_ROWS = 256


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    cosine: float = 0.98,
    trees: int = 8,
    leaf_size: int = 512,
    block_size: int = 4096,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id, n_links, component_id, kept`` for each.

    Two vectors with the same label and dimension are linked if they share a leaf and their double-precision cosine
    similarity is at least ``cosine``. There are no false positives, and more ``trees`` improve recall.
    ``component_id`` is the smallest id in a vector's connected component, and that vector is marked ``kept``.
    A task holds about twice ``block_size`` vectors of an oversized leaf; this setting does not affect the result.

    A vector has no links if its label is null, or if it is null, empty or all zeros or has a null or non-finite
    element. Identical vectors are linked to each other. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest label and embedding. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < cosine < 1 or min(trees, leaf_size, block_size) < 1:
        raise ValueError(
            "cosine must lie between 0 and 1, and trees, leaf_size and block_size be positive"
        )
    input_df = embeddings.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).filter("vec_id IS NOT NULL")
    vectors = first_per_key(input_df, ["vec_id"], "label DESC, embedding DESC")
    with ScratchTables(embeddings.sparkSession) as scratch:
        grouped_vectors = vectors.filter(_VALID_EMBEDDING_FILTER).groupBy(
            "label", "embedding"
        )
        points = scratch.table(
            grouped_vectors.agg(
                F.min("vec_id").alias("point"), count("*").alias("weight")
            )
        )
        leaves = build_forest(points, cosine, trees, leaf_size, scratch)
        cores = scratch.table(
            _assign_cores(points, leaves.filter(f"leaf_size > {leaf_size}"), cosine)
        )
        tiles = _tiles(points, leaves, cores, leaf_size, block_size).groupBy(
            "leaf", "low_block", "high_block"
        )
        tile_links = tiles.applyInArrow(
            lambda tile: _compare(tile, cosine), "point long, links long, root long"
        )
        all_links = scratch.table(tile_links.unionByName(_count_core_links(cores)))

        link_totals = all_links.groupBy("point").agg(F.sum("links").alias("links"))
        link_counts = points.join(link_totals, "point", "left").selectExpr(
            "label", "embedding", "coalesce(links, 0) + weight - 1 AS links", "point"
        )
        clustered_points = relabel(
            link_counts,
            "point",
            connected_components(all_links.select("point", "root"), scratch.table),
        )
        clustered_vectors = skew_safe_join(
            vectors, clustered_points, ["label", "embedding"]
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(point, vec_id) AS component_id",
        )
        return scratch.result(
            clustered_vectors.selectExpr("*", "vec_id = component_id AS kept")
        )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"


def _assign_cores(
    points: DataFrame, oversized_leaves: DataFrame, cosine: float
) -> DataFrame:
    """Return ``point, weight, core`` for the points that belong to a core.

    ``core`` is the point's largest oversized leaf whose centroid is within half the threshold angle of it.
    """
    members = oversized_leaves.join(points, "point").withColumn(
        "norm", expr(f"sqrt({_dot('embedding', 'embedding')})")
    )
    elements = members.selectExpr(
        "leaf", "norm", "posexplode(embedding) AS (place, value)"
    )
    means = elements.groupBy("leaf", "place").agg(
        expr("avg(try_divide(value, norm)) AS value")
    )
    centroids = means.groupBy("leaf").agg(
        expr("sort_array(collect_list(struct(place, value))).value AS centre")
    )
    similarity = expr(
        f"try_divide({_dot('embedding', 'centre')}, norm * sqrt({_dot('centre', 'centre')}))"
    )
    # The margin exceeds any rounding error, and the upper bound filters out overflowed values.
    core_members = skew_safe_join(members, centroids, "leaf", "inner").filter(
        similarity.between(math.sqrt((1 + cosine) / 2) + 1e-9, 2)
    )
    return core_members.groupBy("point", "weight").agg(
        expr("max(struct(leaf_size, leaf)).leaf AS core")
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    core_totals = cores.groupBy("core").agg(
        F.sum("weight").alias("total"), F.min("point").alias("root")
    )
    return skew_safe_join(cores, core_totals, "core", "inner").selectExpr(
        "point", "total - weight AS links", "root"
    )


def _tiles(
    points: DataFrame,
    leaves: DataFrame,
    cores: DataFrame,
    leaf_size: int,
    block_size: int,
) -> DataFrame:
    """Replicate each point to every tile it is compared in. A tile pairs two blocks of a leaf, or a block with itself.

    A regular leaf is a single block. An oversized leaf is partitioned into one ``side`` per core and one for the
    remaining points, and each side is split into blocks. Pairs of blocks from the same core need no tile.
    """
    assignments = leaves.join(cores.drop("weight"), "point", "left").fillna(
        {"core": _NO_CORE}
    )
    assignments = assignments.selectExpr(
        "point",
        "leaf",
        "core",
        f"if(leaf_size > {leaf_size}, core, {_NO_CORE}) AS side",
    )
    block_counts = assignments.groupBy("leaf", "side").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    leaf_layouts = block_counts.groupBy("leaf").agg(
        expr("map_from_entries(collect_list(struct(side, blocks))) AS blocks")
    )
    partner_blocks_sql = f"""flatten(transform(
        filter(map_keys(blocks), other -> other != side OR side = {_NO_CORE}),
        other -> transform(sequence(0L, blocks[other] - 1), number -> xxhash64(other, number))))"""
    block_pairs = skew_safe_join(assignments, leaf_layouts, "leaf", "inner").selectExpr(
        "*",
        "xxhash64(side, pmod(xxhash64(point), blocks[side])) AS block",
        f"explode({partner_blocks_sql}) AS partner",
    )
    tile_members = block_pairs.selectExpr(
        "point",
        "leaf",
        "core",
        "block",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    leaves_by_point = leaves.groupBy("point").agg(collect_list("leaf").alias("leaves"))
    return tile_members.join(
        points.drop("label").join(leaves_by_point, "point"), "point"
    )


def _compare(tile: pa.Table, cosine: float) -> pa.Table:
    """Compare the points in a tile and return ``point, links, root`` for those with links.

    ``links`` is the total weight of a point's neighbours, and ``root`` is the smallest point in its local component.
    """
    tile = tile.sort_by("point")
    ids = tile["point"].to_numpy()
    weights = tile["weight"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, adjacency in _iter_link_strips(tile, cosine):
        link_counts[rows] += adjacency @ weights[columns]
        link_counts[columns] += np.einsum("r,rc->c", weights[rows], adjacency)
        for row, neighbour_mask in zip(rows, adjacency):
            _union_components(roots, row, columns[neighbour_mask])
    return pa.table({"point": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _iter_link_strips(
    tile: pa.Table, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and an adjacency matrix per strip. Each link counted in this tile appears once."""
    unit_vectors = to_unit_vectors(tile["embedding"])
    cores = tile["core"].to_numpy()
    leaf_lists = tile["leaves"].combine_chunks()
    blocks = tile["block"].to_numpy()
    leaf = tile["leaf"][0].as_py()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_indices = np.flatnonzero(blocks == low_block)
    high_indices = np.flatnonzero(blocks == high_block)
    for start in range(0, len(low_indices), _STRIP_ROWS):
        rows = low_indices[start : start + _STRIP_ROWS]
        columns = high_indices[start if low_block == high_block else 0 :]
        adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= cosine
        adjacency &= (cores[rows, None] != cores[columns]) | (
            cores[columns] == _NO_CORE
        )
        if low_block == high_block:
            adjacency = np.triu(adjacency, 1)
        row_mask = adjacency.any(axis=1)
        column_mask = adjacency.any(axis=0)
        if row_mask.any():
            rows = rows[row_mask]
            columns = columns[column_mask]
            yield rows, columns, adjacency[row_mask][
                :, column_mask
            ] & ~_shares_earlier_leaf(
                leaf_lists.take(rows), leaf_lists.take(columns), leaf
            )


def _shares_earlier_leaf(
    left: pa.ListArray, right: pa.ListArray, leaf: int
) -> np.ndarray:
    """Given the leaf ids of two sets of points, return a mask of the pairs that share a leaf id below ``leaf``."""
    earlier_leaves = np.intersect1d(left.flatten(), right.flatten())
    earlier_leaves = earlier_leaves[earlier_leaves < leaf]

    def build_membership_matrix(leaf_lists: pa.ListArray) -> np.ndarray:
        leaves = leaf_lists.flatten().to_numpy()
        point_indices = pc.list_parent_indices(leaf_lists).to_numpy()
        is_earlier = np.isin(leaves, earlier_leaves)
        membership = np.zeros((len(leaf_lists), len(earlier_leaves)), np.float32)
        membership[
            point_indices[is_earlier],
            np.searchsorted(earlier_leaves, leaves[is_earlier]),
        ] = 1
        return membership

    return build_membership_matrix(left) @ build_membership_matrix(right).T > 0


def _union_components(roots: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the components of a row and its neighbours in place, under the smallest of their roots."""
    if (roots[neighbours] != roots[row]).any():
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[roots[neighbours]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
