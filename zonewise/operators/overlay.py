"""Polygon overlay within a layer, used to measure or remove overlaps between shapes.

A layer's edges are partitioned into vertical strips with equal vertex counts, so a large layer is distributed
across many tasks. Each task splits its strips into slabs at every vertex and edge intersection. No edges cross
within a slab, so they decompose it into trapezoids, each fully inside or outside every shape by the even-odd rule.
A small layer is a single small strip, so tasks process strips in batches, as groups within one set of arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonewise.operators.edges import EDGE_COLUMNS, explode_ring_edges
from zonewise.operators.groups import apply_to_groups
from zonewise.workspace import materialize

POINTS_PER_STRIP = 2000
_SAMPLES_PER_STRIP = 32
NO_OWNER = 0

_UNBOUNDED_COORDINATE = 1e30
_OVERLAY_SCHEMA = """layer string, strip int, kind string, edge bigint, below int, above int,
    x1 double, y1 double, x2 double, y2 double, area double, length double, slack double, y_metres double"""

Columns = dict[str, np.ndarray]


class Overlay(NamedTuple):
    """The result of assigning every location to exactly one owner. All rows include their layer and ``strip``.

    An owner is a shape ID, ``NO_OWNER`` for uncovered area connected to the exterior, or a negative gap ID
    local to the strip. ``area`` is in square metres and ``length`` in metres.

    - ``borders``: segments ``x1, y1, x2, y2`` of an original ``edge``, with their ``length`` and the owners ``below``
      and ``above``. Vertical borders are omitted because they can be derived from the others.
    - ``gaps``: the ``area`` and perimeter ``length`` of the gap identified by ``above``.
    - ``doors``: intervals ``y1`` to ``y2`` where the uncovered region ``above`` meets the strip boundary ``x1``.
      Intervals that overlap by at most ``slack`` are treated as only touching.
    - ``losses``: the ``area`` that a ``shape`` covers but does not own.
    """

    borders: DataFrame
    gaps: DataFrame
    doors: DataFrame
    losses: DataFrame


def strip_boundaries(points: str, points_per_strip: int = POINTS_PER_STRIP) -> Column:
    """Return the ascending longitudes that partition a layer into strips, given a SQL array of all its points.

    The boundaries are quantiles, so at most ``points_per_strip`` vertices lie between two of them,
    however skewed the layer is.
    """
    every_nth = f"(x, place) -> place > 0 AND place % {points_per_strip} = 0"
    return expr(f"array_distinct(filter(sort_array({points}.x), {every_nth}))")


def sampled_strip_boundaries(
    points: str, row_key: str, points_per_strip: int = POINTS_PER_STRIP
) -> Column:
    """Approximate :func:`strip_boundaries` as an aggregate over rows that each hold some of a layer's ``points``.

    The boundaries are quantiles of a few dozen points per strip, sampled by hashing ``row_key`` and the point index.
    Strips therefore hold about ``points_per_strip`` vertices, and no task has to load the whole layer.
    """
    samples_per_strip = min(_SAMPLES_PER_STRIP, points_per_strip)
    sampled_points = f"filter({points}, (point, place) -> pmod(xxhash64({row_key}, place), {points_per_strip}) < {samples_per_strip})"
    return strip_boundaries(
        f"flatten(collect_list(IF(size({sampled_points}) > 0, {sampled_points}, NULL)))",
        samples_per_strip,
    )


def intersection_areas(shapes: DataFrame, layer_col: str) -> DataFrame:
    """Return the intersection ``area`` of each overlapping pair ``shape_a <= shape_b``, including self-pairs.

    ``shapes`` must have ``layer_col``, an integer ``shape``, ``rings`` and the layer's strip boundaries in ``layout``.
    """
    partial_areas = _apply_to_strips(
        shapes,
        layer_col,
        _compute_intersection_areas,
        "layer string, shape_a int, shape_b int, area double",
    )
    return partial_areas.groupBy(
        col("layer").alias(layer_col), "shape_a", "shape_b"
    ).agg(F.sum("area").alias("area"))


def even_odd_area(rings_col: str) -> Column:
    """Return a shape's area by the even-odd rule. Signed area is unsuitable because a bow tie's lobes cancel out."""

    def compute_areas(shapes: pa.Array) -> pa.Array:
        return pa.array(_compute_shape_areas(shapes))

    return arrow_udf(compute_areas, "double")(rings_col)


def overlay(shapes: DataFrame, layer_col: str) -> Overlay:
    """Assign each location to the covering shape with the lowest ``precedence``, in one pass over the strips.

    ``shapes`` must also have ``x_metres`` and ``y_metres``, the layer's metres per coordinate unit, and ``decimals``,
    the rounding precision for new vertices.
    """
    schema = to_arrow_schema(StructType.fromDDL(_OVERLAY_SCHEMA))

    def overlay_batch(strips: pa.Table, group: np.ndarray) -> pa.Table:
        tables = []
        for kind, columns in _overlay_strips(strips, group).items():
            first_rows = group.searchsorted(columns["group"])
            defaults = dict.fromkeys(schema.names, pa.nulls(len(first_rows))) | {
                "kind": pa.repeat(kind, len(first_rows))
            }
            defaults |= {
                name: strips[name].take(first_rows)
                for name in ("layer", "strip", "y_metres")
            }
            tables.append(
                pa.table(defaults | columns).select(schema.names).cast(schema)
            )
        return pa.concat_tables(tables)

    results = materialize(
        _apply_to_strips(shapes, layer_col, overlay_batch, _OVERLAY_SCHEMA)
    ).withColumnRenamed("layer", layer_col)
    borders, gaps, doors, losses = (
        results.where(col("kind") == kind) for kind in Overlay._fields
    )
    return Overlay(
        borders, gaps, doors, losses.selectExpr(layer_col, "above AS shape", "area")
    )


def _apply_to_strips(
    shapes: DataFrame,
    layer_col: str,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the edges of a batch of complete strips, with a ``group`` array identifying each row's strip."""
    edges = explode_ring_edges(
        shapes.selectExpr("* EXCEPT (rings)", "explode_outer(rings) AS ring")
    ).where("x1 < x2")
    first_strip = "size(filter(layout, cut -> cut <= x1))"
    last_strip = "size(filter(layout, cut -> cut < x2))"
    strip_edges = edges.selectExpr(
        "*", f"explode_outer(sequence({first_strip}, {last_strip})) AS strip"
    ).selectExpr(
        "* EXCEPT (layout)",
        "xxhash64(x1, y1, x2, y2) AS edge",
        "coalesce(get(layout, strip - 1), double('-inf')) AS strip_west",
        "coalesce(get(layout, strip), double('inf')) AS strip_east",
    )
    return apply_to_groups(
        strip_edges.withColumnRenamed(layer_col, "layer"),
        ["layer", "strip"],
        func,
        schema,
    )


class _SlabSegments(NamedTuple):
    """Edge segments clipped to slabs, sorted by ``group``, then by slab, then from south to north.

    ``noise`` is the group's floating-point tolerance: interpolated positions closer than this are considered equal.
    """

    row: np.ndarray
    group: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    noise: np.ndarray


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``start:stop`` and return ``(range index of each value, values)``."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(lengths))[range_idx],
    )


def _complex_sort_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode pairs as complex numbers for lexicographic sorting and searching. Either part may be infinite."""
    keys = major.astype(complex)
    keys.imag = minor
    return keys


def _sorted_union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted union of the arrays, using a stable sort because it is fast on presorted input."""
    values = np.sort(np.concatenate(arrays), kind="stable")
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _split_strips_into_slabs(strips: pa.Table, group: np.ndarray) -> _SlabSegments:
    bounds = (strips[name].to_numpy() for name in ("strip_west", "strip_east"))
    return _cut(
        np.array([strips[name].to_numpy() for name in EDGE_COLUMNS]), group, *bounds
    )


def _cut(
    edges: np.ndarray, group: np.ndarray, *bounds: np.ndarray | float
) -> _SlabSegments:
    """Clip each group of edges to its west and east ``bounds`` and split it at its own vertices and intersections."""
    x1, y1, x2, y2 = edges
    start_keys = _complex_sort_keys(group, x1.clip(*bounds))
    end_keys = _complex_sort_keys(group, x2.clip(*bounds))
    slope = (y2 - y1) / (x2 - x1)
    extent = np.zeros(group.max(initial=0) + 1)
    row, cuts, completed = (
        np.arange(len(group)),
        _sorted_union(start_keys, end_keys),
        [],
    )
    while len(row) or not completed:
        range_idx, slab = _expand_ranges(
            cuts.searchsorted(start_keys), cuts.searchsorted(end_keys)
        )
        row, west, east = row[range_idx], cuts.imag[slab], cuts.imag[slab + 1]
        y_west = y1[row] + slope[row] * (west - x1[row])
        y_east = np.where(
            east == x2[row], y2[row], y1[row] + slope[row] * (east - x1[row])
        )
        order = np.lexsort((y_west + y_east, slab))
        slab, row, west, y_west, east, y_east = (
            arr[order] for arr in (slab, row, west, y_west, east, y_east)
        )
        np.maximum.at(extent, group[row], np.maximum(abs(west), abs(y_west)))
        tolerance = 16 * np.spacing(extent)

        # If any edges in a slab cross, so does a pair that is adjacent at its midpoint. Only those slabs are split again.
        dy_west = np.diff(y_west)
        dy_east = np.diff(y_east)
        crossed = np.flatnonzero(
            (np.diff(slab) == 0)
            & (np.minimum(dy_west, dy_east) < -tolerance[group[row[1:]]])
        )
        fraction = dy_west[crossed] / (dy_west[crossed] - dy_east[crossed])
        crossing_x = west[crossed] + fraction * (east[crossed] - west[crossed])
        is_inside = (west[crossed] < crossing_x) & (crossing_x < east[crossed])
        needs_split = (
            np.bincount(slab[crossed[is_inside]], minlength=len(cuts))[slab] > 0
        )
        completed.append(
            [arr[~needs_split] for arr in (row, west, y_west, east, y_east)]
        )
        pending = np.flatnonzero(needs_split)[row[needs_split].argsort(kind="stable")]
        crossing_keys = _complex_sort_keys(group[row[crossed]], crossing_x)[is_inside]
        row, start_keys, end_keys = (
            row[pending],
            cuts[slab[pending]],
            cuts[slab[pending] + 1],
        )
        cuts = _sorted_union(cuts, crossing_keys)

    row, *coords = map(np.concatenate, zip(*completed))
    order = _complex_sort_keys(group[row], coords[0]).argsort(kind="stable")
    row = row[order]
    return _SlabSegments(
        row, group[row], *(arr[order] for arr in coords), tolerance[group[row]]
    )


def _find_covering_shapes(
    shape_ids: np.ndarray, segments: _SlabSegments
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each trapezoid, indexed by its lower segment, with an input row of every shape that covers it."""
    # A shape has an even number of segments in every slab, which alternately enter and exit it.
    by_shape = np.argsort(shape_ids[segments.row], kind="stable")
    span, trapezoid = _expand_ranges(by_shape[0::2], by_shape[1::2])
    return trapezoid, segments.row[by_shape[0::2]][span]


def _trapezoid_areas(segments: _SlabSegments) -> np.ndarray:
    """Return the area between each segment and the next, or zero where they differ only by rounding error."""
    height = (np.diff(segments.y1) + np.diff(segments.y2)) / 2
    return (
        np.where(height > segments.noise[:-1], height, 0)
        * (segments.x2 - segments.x1)[:-1]
    )


def _compute_shape_areas(shapes: pa.ListArray) -> np.ndarray:
    """Compute even-odd areas, batching small shapes and processing each large shape strip by strip."""
    rings = shapes.flatten()
    x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
    ring_offsets = np.append(0, rings.value_lengths().to_numpy().cumsum())
    next_idx = np.arange(1, len(x) + 1)
    next_idx[ring_offsets[1:] - 1] = ring_offsets[:-1]
    edges = np.where(
        x < x[next_idx],
        [x, y, x[next_idx], y[next_idx]],
        [x[next_idx], y[next_idx], x, y],
    )

    shape_offsets = ring_offsets[
        np.append(0, shapes.value_lengths().fill_null(0).to_numpy().cumsum())
    ]
    sizes = np.diff(shape_offsets)
    areas = np.zeros(len(shapes))
    is_batch_start = (
        np.diff(shape_offsets[:-1] // POINTS_PER_STRIP, prepend=-1) > 0
    ) | (sizes > POINTS_PER_STRIP)
    for start, stop in pairwise([*np.flatnonzero(is_batch_start), len(shapes)]):
        batch = slice(shape_offsets[start], shape_offsets[stop])
        group = np.repeat(np.arange(stop - start), sizes[start:stop])
        boundaries = (
            np.unique(np.sort(x[batch])[POINTS_PER_STRIP::POINTS_PER_STRIP])
            if stop - start == 1
            else []
        )
        for west, east in pairwise([-np.inf, *boundaries, np.inf]):
            in_strip = np.maximum(edges[0, batch], west) < np.minimum(
                edges[2, batch], east
            )
            segments = _cut(edges[:, batch][:, in_strip], group[in_strip], west, east)
            parts = np.split(
                _trapezoid_areas(segments)[::2],
                segments.group[::2].searchsorted(np.arange(1, stop - start)),
            )
            areas[start:stop] += [part.sum() for part in parts]
    return areas


def _compute_intersection_areas(strips: pa.Table, group: np.ndarray) -> pa.Table:
    segments = _split_strips_into_slabs(strips, group)
    shape_ids = strips["shape"].to_numpy()
    areas = _trapezoid_areas(segments)
    trapezoid, row = _find_covering_shapes(shape_ids, segments)
    order = np.argsort(trapezoid, kind="stable")
    order = order[areas[trapezoid[order]] > 0]
    _, first_rows, shape_idx = np.unique(
        _complex_sort_keys(group, shape_ids), return_index=True, return_inverse=True
    )
    trapezoid = trapezoid[order]
    shape_idx = shape_idx[row[order]]

    a, b = _expand_ranges(
        np.arange(len(trapezoid)), trapezoid.searchsorted(trapezoid, side="right")
    )
    pair_keys, pair_idx = np.unique(
        shape_idx[a] * len(first_rows) + shape_idx[b], return_inverse=True
    )
    row_a, row_b = (first_rows[idx] for idx in divmod(pair_keys, len(first_rows)))
    return pa.table(
        {
            "layer": strips["layer"].take(row_a),
            "shape_a": shape_ids[row_a].astype(np.int32),
            "shape_b": shape_ids[row_b].astype(np.int32),
            "area": np.bincount(pair_idx, areas[trapezoid[a]]).astype(float),
        }
    )


def _overlay_strips(strips: pa.Table, group: np.ndarray) -> dict[str, Columns]:
    strips = strips.take(
        np.lexsort((strips["shape"].to_numpy(), strips["precedence"].to_numpy(), group))
    )
    setting_cols = ("decimals", "strip_west", "strip_east", "x_metres", "y_metres")
    first_rows = np.flatnonzero(np.diff(group, prepend=-1))
    decimals, west, east, *metres_per_unit = (
        strips[name].to_numpy()[first_rows] for name in setting_cols
    )
    segments = _split_strips_into_slabs(strips, group)
    shape_ids = strips["shape"].to_numpy()
    trapezoid, row = _find_covering_shapes(shape_ids, segments)
    owner_row = np.full(len(segments.row), len(strips))
    np.minimum.at(owner_row, trapezoid, row)
    owner = np.append(shape_ids, np.int32(NO_OWNER))[owner_row]
    is_lost = shape_ids[row] != owner[trapezoid]
    loss_keys, loss_idx = np.unique(
        _complex_sort_keys(group[row[is_lost]], shape_ids[row[is_lost]]),
        return_inverse=True,
    )
    losses = {"group": loss_keys.real.astype(int), "above": loss_keys.imag.astype(int)}
    lost_area = np.bincount(loss_idx, _trapezoid_areas(segments)[trapezoid[is_lost]])
    losses["area"] = (
        lost_area * (metres_per_unit[0] * metres_per_unit[1])[losses["group"]]
    )

    scale = np.array([10.0**places for places in decimals.tolist()])
    borders = {
        name: np.rint(getattr(segments, name) * scale[segments.group])
        / scale[segments.group]
        for name in EDGE_COLUMNS
    }
    borders |= {
        "group": segments.group,
        "edge": strips["edge"].to_numpy()[segments.row],
        "above": owner,
    }
    # Deduplicate coincident segments, keeping the topmost.
    unique_idx = np.flatnonzero(
        np.diff(
            [segments.group, segments.x1, borders["y1"], borders["y2"]], append=np.inf
        ).any(axis=0)
    )
    borders = _take(
        borders,
        unique_idx[
            (np.roll(owner[unique_idx], 1) != owner[unique_idx])
            & (borders["x1"] != borders["x2"])[unique_idx]
        ],
    )
    borders, gaps, doors = _label_gaps(
        borders,
        np.rint([west * scale, east * scale]) / scale,
        1.5 / scale,
        metres_per_unit,
    )
    borders = _merge_adjacent_segments(borders)
    x_metres, y_metres = (axis[borders["group"]] for axis in metres_per_unit)
    borders["length"] = np.hypot(
        (borders["x2"] - borders["x1"]) * x_metres,
        (borders["y2"] - borders["y1"]) * y_metres,
    )
    return {"borders": borders, "gaps": gaps, "doors": doors, "losses": losses}


def _label_gaps(
    borders: Columns,
    bounds: np.ndarray,
    tolerance: np.ndarray,
    metres_per_unit: list[np.ndarray],
) -> tuple[Columns, Columns, Columns]:
    """Label the connected components of uncovered trapezoids. Return the borders with their owners, gaps and doors.

    Trapezoids are connected if they share part of a side. ``bounds``, ``tolerance`` and ``metres_per_unit`` are
    per group. The borders also get ``cut``, the index of the slab boundary at which each segment starts.
    """
    # Add a sentinel segment far to the south of every slab, even an empty one, so the exterior is also trapezoids.
    endpoint_keys = [
        _complex_sort_keys(borders["group"], borders[name]) for name in ("x1", "x2")
    ]
    cuts = _sorted_union(
        *endpoint_keys,
        *(_complex_sort_keys(np.arange(len(tolerance)), bound) for bound in bounds),
    )
    slabs = np.flatnonzero(np.diff(cuts.real) == 0)
    slab_starts = endpoint_keys[0].searchsorted(cuts[slabs])
    low = np.insert(
        [borders["y1"], borders["y2"]], slab_starts, -_UNBOUNDED_COORDINATE, axis=1
    )
    owner = np.insert(borders["above"], slab_starts, NO_OWNER)
    is_sentinel = low[0] == -_UNBOUNDED_COORDINATE
    high = np.where(
        np.roll(is_sentinel, -1), _UNBOUNDED_COORDINATE, np.roll(low, -1, axis=1)
    )
    cut = np.repeat(slabs, np.diff(slab_starts, append=len(endpoint_keys[0])) + 1)
    group = cuts.real.astype(int)[cut]
    x = cuts.imag[[cut, cut + 1]]
    tolerance = tolerance[group]

    is_open_side = (owner == NO_OWNER) & (high - low > tolerance)
    west, east = map(np.flatnonzero, is_open_side)
    starts = _complex_sort_keys(cut[west], high[0, west]).searchsorted(
        _complex_sort_keys(cut[east] + 1, low[1, east] + tolerance[east]), "right"
    )
    stops = _complex_sort_keys(cut[west], low[0, west]).searchsorted(
        _complex_sort_keys(cut[east] + 1, high[1, east] - tolerance[east])
    )
    left, right = _expand_ranges(starts, np.maximum(starts, stops))
    left, right = east[left], west[right]
    labels = _merge_linked_labels(
        np.where(is_sentinel | np.roll(is_sentinel, -1), 0, np.arange(len(owner))),
        left,
        right,
    )
    interior = np.flatnonzero((owner == NO_OWNER) & (labels > 0))
    # Gap IDs are relative to the start of their strip, so they do not depend on the other strips in the batch.
    owner[interior] = group.searchsorted(group[interior]) - labels[interior]

    x_metres, y_metres = (axis[group[interior]] for axis in metres_per_unit)
    shared_height = np.minimum(high[1, left], high[0, right]) - np.maximum(
        low[1, left], low[0, right]
    )
    width = (x[1, interior] - x[0, interior]) * x_metres
    heights = (high[:, interior] - low[:, interior]).sum(axis=0) * y_metres
    perimeter = (
        heights - 2 * y_metres * np.bincount(left, shared_height, len(owner))[interior]
    )
    perimeter += sum(
        np.hypot(width, (y[1, interior] - y[0, interior]) * y_metres)
        for y in (low, high)
    )
    roots, gap_idx = np.unique(labels[interior], return_inverse=True)
    gaps = {"group": group[roots], "above": owner[roots]}
    gaps |= {
        "area": np.bincount(gap_idx, width * heights / 2),
        "length": np.bincount(gap_idx, perimeter),
    }

    is_open_side &= (x == bounds[:, group]) & np.isfinite(x)
    doors = _take(
        {"group": group, "above": owner, "slack": tolerance},
        np.nonzero(is_open_side)[1],
    )
    doors |= {"x1": x[is_open_side], "y1": low[is_open_side], "y2": high[is_open_side]}
    return (
        borders
        | _take({"above": owner, "below": np.roll(owner, 1), "cut": cut}, ~is_sentinel),
        gaps,
        doors,
    )


def _merge_linked_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find over the ``left``/``right`` pairs, labelling each component with its smallest index."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: values[rows] for name, values in columns.items()}


def _merge_adjacent_segments(borders: Columns) -> Columns:
    """Merge consecutive segments of an edge that separate the same two owners, except at junctions."""
    west = _complex_sort_keys(borders["cut"], borders["y1"])
    east = _complex_sort_keys(borders["cut"] + 1, borders["y2"])
    endpoints = np.sort(np.concatenate([west, east, [np.inf] * 2]), kind="stable")
    is_junction = endpoints[endpoints.searchsorted(west) + 2] == west
    order = np.lexsort((borders["edge"], borders["group"]))
    previous = np.roll(order, 1)
    is_start = (east[previous] != west[order]) | is_junction[order]
    for name in ("edge", "below", "above"):
        is_start |= borders[name][previous] != borders[name][order]
    end_idx = order[np.roll(is_start, -1)]
    return _take(borders, order[is_start]) | {
        name: borders[name][end_idx] for name in ("x2", "y2")
    }
