"""NumPy helpers for polygon rings, for use on executors. A ring is an n-by-2 array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_PAIRS_PER_BATCH = 2**20


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a ring, positive if it is anticlockwise."""
    x, y = (ring - ring[:1]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def encloses(outer: np.ndarray, inner: np.ndarray) -> bool:
    """Return whether most edge midpoints of ``inner`` lie inside ``outer``. A majority allows for touching rings."""
    (x1, y1), (x2, y2) = outer.T, np.roll(outer, -1, axis=0).T
    midpoints = (inner + np.roll(inner, -1, axis=0)) / 2
    in_bbox = midpoints[
        ((midpoints >= outer.min(axis=0)) & (midpoints <= outer.max(axis=0))).all(
            axis=1
        )
    ]
    num_inside = 0
    for batch in np.array_split(
        in_bbox, len(in_bbox) * len(outer) // _PAIRS_PER_BATCH + 1
    ):
        x, y = batch.T[:, :, None]
        crossings = ((y1 > y) != (y2 > y)) & (
            ((x2 - x1) * (y - y1) > (y2 - y1) * (x - x1)) == (y2 > y1)
        )
        num_inside += np.count_nonzero(crossings.sum(axis=1) % 2)
    return 2 * num_inside > len(midpoints)


def group_into_polygons(rings: Sequence[np.ndarray]) -> list[list[int]]:
    """Return the ring indices of each polygon: a clockwise shell followed by its holes.

    Each hole is assigned to the smallest shell that encloses it. An anticlockwise ring with no enclosing shell
    becomes its own polygon, so that it is not dropped.
    """
    if len(rings) == 1:
        return [[0]]
    areas = [signed_area(ring) for ring in rings]
    shells_by_area = sorted(
        (i for i, area in enumerate(areas) if area < 0), key=lambda i: -areas[i]
    )
    polygons = {i: [i] for i in shells_by_area}
    for hole, area in enumerate(areas):
        if area >= 0:
            enclosing_shells = (
                i
                for i in shells_by_area
                if -areas[i] >= area and encloses(rings[i], rings[hole])
            )
            polygons.setdefault(next(enclosing_shells, hole), []).append(hole)
    return [polygons[i] for i in sorted(polygons)]


def nest_by_lengths(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split an Arrow array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def points_to_arrow(points: np.ndarray) -> pa.StructArray:
    """Convert an n-by-2 array to ``struct<x, y>`` values."""
    return pa.StructArray.from_arrays(
        [pa.array(points[:, 0]), pa.array(points[:, 1])], ["x", "y"]
    )


def shapes_to_arrow(shapes: Sequence[Sequence[np.ndarray]]) -> pa.ListArray:
    """Convert each shape to an Arrow list of rings, without creating a Python object per point."""
    rings = [ring for shape in shapes for ring in shape]
    points = points_to_arrow(np.concatenate([np.empty((0, 2)), *rings]))
    return nest_by_lengths(
        nest_by_lengths(points, [len(ring) for ring in rings]),
        [len(shape) for shape in shapes],
    )
