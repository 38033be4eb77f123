"""Brute-force reference implementations of planar geometry operations."""

from __future__ import annotations

import json
import re
from fractions import Fraction

import numpy as np


def parse_wkt(wkt: str):
    """Parse WKT into a list of polygons, each a list of rings of ``(x, y)`` points."""
    body = re.sub(r"([^\s(),]+) ([^\s(),]+)", r"(\1, \2)", wkt[wkt.index("(") :])
    coords = json.loads(body.replace("(", "[").replace(")", "]"))
    polygons = coords if wkt.startswith("MULTI") else [coords]
    return [
        [[tuple(point) for point in ring] for ring in polygon] for polygon in polygons
    ]


def parse_rings(wkt: str | None):
    return [ring for polygon in parse_wkt(wkt) for ring in polygon] if wkt else []


def polygon_wkt(*rings) -> str:
    return (
        "POLYGON ("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )
        + ")"
    )


def ring_edges(rings):
    return [(a, b) for ring in rings for a, b in zip(ring, ring[1:]) if a != b]


def contains(rings, x, y) -> np.ndarray:
    """Return a mask of the points strictly inside the rings by the even-odd rule. Open rings are treated as closed."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    inside = np.zeros(x.shape, bool)
    on_boundary = np.zeros(x.shape, bool)
    for (x1, y1), (x2, y2) in ring_edges(ring + ring[:1] for ring in rings):
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        inside ^= ((y1 > y) != (y2 > y)) & ((orientation > 0) == (y2 > y1))
        on_boundary |= (
            (orientation == 0) & ((x - x1) * (x - x2) <= 0) & ((y - y1) * (y - y2) <= 0)
        )
    return inside & ~on_boundary


def crosses_itself(ring) -> bool:
    """Return whether any two edges cross at a point interior to both, using exact arithmetic."""

    def orient(a, b, p):
        (ax, ay), (bx, by), (px, py) = (map(Fraction, point) for point in (a, b, p))
        return (bx - ax) * (py - ay) - (by - ay) * (px - ax)

    edges = ring_edges([ring])
    endpoints = np.array(edges).reshape(-1, 2, 2)
    bbox_min = endpoints.min(axis=1)
    bbox_max = endpoints.max(axis=1)
    bbox_overlaps = (
        (bbox_min[:, None] <= bbox_max) & (bbox_min <= bbox_max[:, None])
    ).all(axis=2)
    pairs = ((*edges[i], *edges[j]) for i, j in np.argwhere(np.triu(bbox_overlaps, 2)))
    return any(
        orient(a, b, c) * orient(a, b, d) < 0 and orient(c, d, a) * orient(c, d, b) < 0
        for a, b, c, d in pairs
    )


def intersection_area(*shapes, num_scanlines: int = 4000) -> float:
    """Approximate the intersection area of all shapes by integrating over evenly spaced horizontal scanlines."""
    edges = [
        np.array(ring_edges(ring + ring[:1] for ring in rings)).reshape(-1, 4)
        for rings in shapes
    ]
    if not all(map(len, edges)):
        return 0.0
    west, south = np.max([e.reshape(-1, 2).min(axis=0) for e in edges], axis=0)
    east, north = np.min([e.reshape(-1, 2).max(axis=0) for e in edges], axis=0)
    if west >= east or south >= north:
        return 0.0
    x1, y1, x2, y2 = np.concatenate(edges).T
    shape_bits = np.repeat(1 << np.arange(len(shapes)), list(map(len, edges)))
    scanline_y = (
        south + (np.arange(num_scanlines) + 0.5) * (north - south) / num_scanlines
    )
    line_idx, edge_idx = np.nonzero(
        (y1 > scanline_y[:, None]) != (y2 > scanline_y[:, None])
    )
    x = (
        x1[edge_idx]
        + (x2 - x1)[edge_idx]
        * (scanline_y[line_idx] - y1[edge_idx])
        / (y2 - y1)[edge_idx]
    )
    order = np.lexsort((x, line_idx))
    inside_all = (
        np.bitwise_xor.accumulate(shape_bits[edge_idx[order]]) == 2 ** len(shapes) - 1
    )
    return float(
        np.diff(x[order])[inside_all[:-1]].sum() * (north - south) / num_scanlines
    )


def distance_to_segment(p, a, b) -> float:
    p, a, b = (complex(*point) for point in (p, a, b))
    t = 0 if a == b else min(1, max(0, ((p - a) / (b - a)).real))
    return abs(p - a - t * (b - a))


def to_metres(longitude, latitude):
    """Convert longitude and latitude to approximate planar coordinates in metres, as complex numbers."""
    return np.asarray(longitude) * 100500 + 1j * np.asarray(latitude) * 110800
