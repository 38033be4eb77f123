"""Reconstruct polygon rings from the border segments of an overlay.

Most outlines have one outgoing step per vertex and are traced with vectorized operations, many shapes at a time.
Self-touching outlines are traversed step by step, because the outgoing step depends on the incoming direction.
"""

from __future__ import annotations

import cmath
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonewise.functions.geometry import RING_TYPE
from zonewise.operators.edges import EDGE_COLUMNS
from zonewise.operators.groups import apply_to_groups
from zonewise.operators.rings import group_into_polygons, shapes_to_arrow

Point = tuple[float, float]
Step = tuple[Point, int | None]
Side = tuple[float, float, float, float]

# Sentinel row index for an implicit vertical step, which has no row in ``sides``.
_VERTICAL = -1


def trace_outlines(sides: DataFrame, layer_col: str) -> DataFrame:
    """Build the ``rings`` and ``polygons`` of each ``shape`` from directed sides with the shape on their right."""
    output_schema = (
        f"layer string, shape int, rings array<{RING_TYPE}>, polygons array<array<int>>"
    )
    outlines_df = apply_to_groups(
        sides.withColumnRenamed(layer_col, "layer"),
        ["layer", "shape"],
        _build_outlines,
        output_schema,
    )
    return outlines_df.withColumnRenamed("layer", layer_col)


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in columns))


def _build_adjacency(sides: Iterable[Side]) -> dict[Point, list[Step]]:
    """Map each vertex to its outgoing steps: the rows of ``sides`` and the vertical steps they imply."""
    adjacency: dict[Point, list[Step]] = defaultdict(list)
    net_in_degree: Counter[Point] = Counter()
    for row_index, (x1, y1, x2, y2) in enumerate(sides):
        start, end = (x1, y1), (x2, y2)
        net_in_degree[start] -= 1
        net_in_degree[end] += 1
        if reverse_steps := [step for step in adjacency[end] if step[0] == start]:
            adjacency[end].remove(reverse_steps[0])
        else:
            adjacency[start].append((end, row_index))
    vertices = sorted(net_in_degree)
    northward_flow = 0
    for south, north in zip(vertices, vertices[1:]):
        northward_flow += net_in_degree[south]
        if northward_flow:
            start, end = (south, north) if northward_flow > 0 else (north, south)
            adjacency[start] += [(end, None)] * abs(northward_flow)
    return adjacency


def _trace_loops(sides: Iterable[Side]) -> list[list[Step]]:
    """Decompose the steps into simple cycles, taking the rightmost turn where a vertex has several outgoing steps."""
    adjacency, loops = _build_adjacency(sides), []
    for start in sorted(adjacency):
        path: list[Step] = [(start, None)]
        visited = {start: 0}
        while outgoing := adjacency[path[-1][0]]:
            if len(outgoing) > 1 and len(path) > 1:
                current, previous = complex(*path[-1][0]), complex(*path[-2][0])
                outgoing.sort(
                    key=lambda step: -(
                        cmath.phase(
                            (complex(*step[0]) - current) / (previous - current)
                        )
                        % math.tau
                    )
                )
            path.append(outgoing.pop())
            first_visit = visited.setdefault(path[-1][0], len(path) - 1)
            if first_visit < len(path) - 1:
                loops.append(path[first_visit + 1 :])
                del path[first_visit + 1 :]
                for vertex, _ in loops[-1][:-1]:
                    del visited[vertex]
    return loops


def _build_rings(sides: list[tuple]) -> list[np.ndarray]:
    """Build one shape's rings from ``(shape, edge, other, x1, y1, x2, y2)`` rows."""
    out_degree = Counter(side[3:5] for side in sides)

    def is_seam(vertex: Point, incoming: int | None, outgoing: int | None) -> bool:
        """Return whether a vertex exists only because an edge was split at a strip boundary."""
        return (
            None not in (incoming, outgoing)
            and sides[incoming][:3] == sides[outgoing][:3]
            and out_degree[vertex] == 1
        )

    rings = []
    for loop in _trace_loops(side[3:] for side in sides):
        step_pairs = zip(loop, loop[1:] + loop[:1])
        corners = [
            vertex
            for (vertex, incoming), (_, outgoing) in step_pairs
            if not is_seam(vertex, incoming, outgoing)
        ]
        if len(corners) >= 3:
            rings.append(np.array(corners[-1:] + corners))
    return rings


def _index_vertices(
    sides: pa.Table, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shape's sorted distinct vertices, their group ids, and the vertex ids of each side's endpoints."""
    x, y = (
        np.concatenate([sides[axis + endpoint].to_numpy() for endpoint in "12"])
        for axis in "xy"
    )
    group = np.tile(group, 2)
    order = np.lexsort((y, x, group))
    is_new = np.diff([group[order], x[order], y[order]], prepend=-1).any(axis=0)
    vertex_ids = np.empty_like(order)
    vertex_ids[order] = is_new.cumsum() - 1
    return (
        np.column_stack([x, y])[order[is_new]],
        group[order[is_new]],
        vertex_ids.reshape(2, -1),
    )


def _build_step_arrays(
    start: np.ndarray, end: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Vectorized :func:`_build_adjacency`, returning the start, end and row index of each step.

    Opposite sides cancel out only when they are the only two sides between their endpoints.
    """
    _, segment_ids, counts = np.unique(
        np.minimum(start, end) * num_vertices + np.maximum(start, end),
        return_inverse=True,
        return_counts=True,
    )
    row_indices = np.flatnonzero(
        ((counts != 2) | (np.bincount(segment_ids, start < end) != 1))[segment_ids]
    )
    northward_flow = np.cumsum(
        np.bincount(end, minlength=num_vertices)
        - np.bincount(start, minlength=num_vertices)
    )
    south = np.repeat(np.arange(num_vertices), abs(northward_flow))
    vertical_steps = (
        south + (northward_flow[south] < 0),
        south + (northward_flow[south] > 0),
        np.full(len(south), _VERTICAL),
    )
    return np.hstack(
        [(start[row_indices], end[row_indices], row_indices), vertical_steps]
    )


def _find_permutation_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each index of a permutation, return the minimum index in its cycle and the number of steps to reach it."""
    min_index = np.arange(len(successor))
    distance = np.zeros_like(successor)
    stride = 1
    while (improved := min_index[successor] < min_index).any():
        distance = np.where(improved, distance[successor] + stride, distance)
        min_index = np.minimum(min_index, min_index[successor])
        successor = successor[successor]
        stride = 2 * stride
    return min_index, distance


def _build_unbranched_rings(
    sides: pa.Table, group: np.ndarray
) -> dict[int, list[np.ndarray]]:
    """Vectorized :func:`_build_rings` for shapes with at most one outgoing step per vertex, keyed by group id."""
    vertices, vertex_group, endpoints = _index_vertices(sides, group)
    steps = _build_step_arrays(*endpoints, len(vertices))
    is_branched = (
        np.bincount(vertex_group, np.bincount(steps[0], minlength=len(vertices)) > 1)
        > 0
    )
    start, end, row_indices = steps[:, ~is_branched[vertex_group[steps[0]]]]
    successor, (incoming, outgoing) = np.arange(len(vertices)), np.full(
        (2, len(vertices)), _VERTICAL
    )
    successor[start], incoming[end], outgoing[start] = end, row_indices, row_indices

    is_seam = (
        (incoming != _VERTICAL)
        & (outgoing != _VERTICAL)
        & (np.bincount(endpoints[0], minlength=len(vertices)) == 1)
    )
    for values in (sides[name].to_numpy() for name in ("edge", "other")):
        is_seam &= values[incoming] == values[outgoing]
    corners, (cycle_ids, distance) = start[~is_seam[start]], _find_permutation_cycles(
        successor
    )
    corners = corners[np.lexsort((-distance[corners], cycle_ids[corners]))]

    rings_by_group: dict[int, list[np.ndarray]] = {
        group_id: [] for group_id in np.flatnonzero(~is_branched).tolist()
    }
    for ring in np.split(corners, np.flatnonzero(np.diff(cycle_ids[corners])) + 1):
        if len(ring) >= 3:
            rings_by_group[vertex_group[ring[0]]].append(
                vertices[np.concatenate([ring[-1:], ring])]
            )
    return rings_by_group


def _build_outlines(sides: pa.Table, group: np.ndarray) -> pa.Table:
    unbranched_rings = _build_unbranched_rings(sides, group)
    group_offsets = group.searchsorted(np.arange(group[-1] + 2))
    shapes = [
        (
            unbranched_rings[group_id]
            if group_id in unbranched_rings
            else _build_rings(
                sorted(_rows(sides[start:end], "shape", "edge", "other", *EDGE_COLUMNS))
            )
        )
        for group_id, (start, end) in enumerate(pairwise(group_offsets))
    ]
    return pa.table(
        {
            "layer": sides["layer"].take(group_offsets[:-1]),
            "shape": sides["shape"].take(group_offsets[:-1]).cast(pa.int32()),
            "rings": shapes_to_arrow(shapes),
            "polygons": pa.array(
                map(group_into_polygons, shapes), pa.list_(pa.list_(pa.int32()))
            ),
        }
    )
