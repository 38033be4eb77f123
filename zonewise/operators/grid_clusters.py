"""Tile-based connected-component labelling of grid cells.

Each task first labels the cells of one tile. Tiles are then merged into progressively larger ones,
using only their boundary cells. The number of passes is logarithmic in the grid's width,
regardless of a component's length or shape.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from zonewise.operators.joins import skew_safe_join
from zonewise.workspace import checkpoint, observe_metrics

TILE_SIDE = 256
_TILES_MERGED_PER_SIDE = 4


def label_connected_cells(cells_df: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Add ``first_x`` and ``first_y``, the minimum cell of each cell's 8-connected component.

    ``cells_df`` must be unique on the integer columns ``cell_x`` and ``cell_y``.
    """
    cells_df, extent = observe_metrics(
        cells_df,
        west="min(cell_x)",
        south="min(cell_y)",
        east="max(cell_x)",
        north="max(cell_y)",
    )
    cells_df = checkpoint(cells_df)
    west, south, east, north = (
        extent.get[bound] or 0 for bound in ("west", "south", "east", "north")
    )
    height = north - south + 1
    labelled_df = cells_df.selectExpr(
        "*",
        f"cell_x - ({west}L) AS x",
        f"cell_y - ({south}L) AS y",
        f"x * {height} + y AS label",
    )

    merged_side, next_side = 1, tile_side
    while merged_side <= max(east - west, north - south):
        boundary_cells_df = labelled_df.filter(
            f"(x + 1) % {merged_side} < 2 OR (y + 1) % {merged_side} < 2"
        )
        tiled_df = boundary_cells_df.selectExpr(
            "x",
            "y",
            "label",
            f"x DIV {next_side} AS tile_x",
            f"y DIV {next_side} AS tile_y",
        )
        label_mapping_df = tiled_df.groupBy("tile_x", "tile_y").applyInArrow(
            _merge_labels, "label bigint, merged bigint"
        )
        relabelled_df = skew_safe_join(
            labelled_df, label_mapping_df, "label"
        ).withColumn("label", coalesce("merged", "label"))
        labelled_df = checkpoint(relabelled_df.drop("merged"))
        merged_side = next_side
        next_side = next_side * _TILES_MERGED_PER_SIDE
    return labelled_df.selectExpr(
        *cells_df.columns,
        f"int(label DIV {height} + {west}) AS first_x",
        f"int(label % {height} + {south}) AS first_y",
    )


def _merge_labels(tile: pa.Table) -> pa.Table:
    """Run union-find over the labels of adjacent cells, mapping each to the minimum label of its component."""
    label_by_cell = dict(
        zip(
            zip(tile["x"].to_pylist(), tile["y"].to_pylist()), tile["label"].to_pylist()
        )
    )
    parent = {label: label for label in label_by_cell.values()}

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for (x, y), label in label_by_cell.items():
        for neighbour in ((x, y + 1), (x + 1, y - 1), (x + 1, y), (x + 1, y + 1)):
            if neighbour in label_by_cell:
                min_root, max_root = sorted(
                    (find_root(label), find_root(label_by_cell[neighbour]))
                )
                parent[max_root] = min_root
    return pa.table(
        {"label": list(parent), "merged": [find_root(label) for label in parent]}
    )
