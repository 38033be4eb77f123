"""Tests for point-in-polygon joins and distance calculations against brute-force reference results."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.archives import box
from tests.support.plane import contains, distance_to_segment, ring_edges
from zonewise.functions.geometry import GEOMETRY_TYPE
from zonewise.operators.proximity import (
    distance_to_outline,
    join_outlines_within_radius,
)
from zonewise.operators.radius import aggregate_within_radius
from zonewise.operators.raster import join_first_approximately
from zonewise.operators.spatial_join import ZoneIndex, filter_zones_near_points

BOTH_STRATEGIES = pytest.mark.parametrize(
    "broadcast_bytes", [2**30, 0], ids=["broadcast", "shuffled"]
)


def create_zones_df(spark, geometries):
    rows = [
        (
            zone_id,
            [
                [[(float(x), float(y)) for x, y in ring] for ring in polygon]
                for polygon in geometry
            ],
        )
        for zone_id, geometry in enumerate(geometries)
    ]
    return spark.createDataFrame(
        rows, f"number int, geometry {GEOMETRY_TYPE}"
    ).coalesce(2)


def create_points_df(spark, points):
    rows = [
        (n, *(None if value is None else float(value) for value in point))
        for n, point in enumerate(points)
    ]
    return spark.createDataFrame(
        rows, "id int, longitude double, latitude double"
    ).coalesce(2)


def collect_matches(joined_df):
    zones_by_point = {}
    for point_id, zone_id in (
        joined_df.select("id", "number").orderBy("number").collect()
    ):
        zones_by_point.setdefault(point_id, []).append(zone_id)
    return [zones_by_point[point_id] for point_id in sorted(zones_by_point)]


def brute_force_matches(geometries, points):
    x, y = np.array(points, float).T
    inside = np.array(
        [
            np.any([contains(polygon, x, y) for polygon in geometry], axis=0)
            for geometry in geometries
        ]
    )
    return [np.flatnonzero(column).tolist() or [None] for column in inside.T]


def random_star_ring(rng, x, y, radius, num_vertices):
    ring = [
        (
            x + distance * math.cos(math.tau * n / num_vertices),
            y + distance * math.sin(math.tau * n / num_vertices),
        )
        for n in range(num_vertices)
        for distance in [radius * rng.uniform(0.3, 1)]
    ]
    return ring + ring[:1]


@BOTH_STRATEGIES
def test_join_handles_borders_holes_and_overlaps(spark, broadcast_bytes):
    with_hole, l_shaped, multipart, overlapping, self_overlapping = range(5)
    geometries = [
        [[box(0, 0, 4, 4), box(1, 1, 2, 2)]],
        [[[(4, 0), (8, 0), (8, 2), (6, 2), (6, 4), (4, 4), (4, 0)]]],
        [[box(10, 0, 12, 2)], [[(13, 0), (15, 0), (13, 2), (13, 0)]]],
        [[box(2.5, 2.5, 3.5, 5)]],
        [[box(20, 0, 22, 2)], [box(21, 1, 23, 3)]],
        [],
    ]
    inside = {
        (0.5, 1): [with_hole],
        (5, 2): [l_shaped],
        (11, 1): [multipart],
        (13.5, 0.5): [multipart],
        (3, 3): [with_hole, overlapping],
        (21.5, 1.5): [self_overlapping],
    }
    outside = [
        (1.5, 1.5),
        (1, 1.5),
        (4, 1),
        (0, 0),
        (14, 1),
        (7, 3),
        (None, 1),
        (math.nan, 1),
        (1, math.inf),
        (1e300, 1),
    ]
    expected = inside | dict.fromkeys(outside, [None])
    index = ZoneIndex.build(create_zones_df(spark, geometries), broadcast_bytes)
    assert index.broadcast == bool(broadcast_bytes)
    assert collect_matches(index.join_all(create_points_df(spark, expected))) == list(
        expected.values()
    )
    assert collect_matches(index.join_first(create_points_df(spark, expected))) == [
        zones[:1] for zones in expected.values()
    ]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffled", "raster", "even_odd"])
def test_join_handles_holes_that_overlap_or_extend_outside_shell(spark, strategy):
    def scaled_box(*bounds):
        return box(*(bound / 64 for bound in bounds))

    polygon_with_holes = [
        scaled_box(0, 0, 8, 8),
        scaled_box(1, 1, 4, 4),
        scaled_box(3, 3, 5, 5),
        scaled_box(6, 1, 10, 2),
    ]
    zones_df = create_zones_df(
        spark, [[polygon_with_holes, [scaled_box(1.25, 1.25, 2, 2)]]]
    )
    interior = (7, 7)
    on_island = (1.5, 1.5)
    in_both_holes = (3.5, 3.5)
    outside_shell = (9, 1.5)
    in_one_hole = (2.5, 2.5)
    points_df = create_points_df(
        spark,
        [
            (x / 64, y / 64)
            for x, y in (interior, on_island, in_both_holes, outside_shell, in_one_hole)
        ],
    )
    if strategy == "raster":
        joined_df = join_first_approximately(points_df, zones_df, 50)
    else:
        index = ZoneIndex.build(
            zones_df,
            0 if strategy == "shuffled" else 2**30,
            even_odd=strategy == "even_odd",
        )
        joined_df = index.join_all(points_df)
    ambiguous_match = [0] if strategy == "even_odd" else [None]
    assert collect_matches(joined_df) == [
        [0],
        [0],
        ambiguous_match,
        ambiguous_match,
        [None],
    ]


def test_filter_drops_only_zones_far_from_all_points(spark):
    straddling = box(-0.1, -0.1, 0.1, 0.1)
    large = box(-9, -9, 9, 9)
    far = box(5, 5, 5.1, 5.1)
    zones_df = create_zones_df(
        spark, [[[straddling]], [[large]], [[far]], [[box(400, 0, 400.2, 0.2)]]]
    )
    nearby_df = filter_zones_near_points(
        zones_df,
        create_points_df(spark, [(0.05, 0.05), (400.1, 0.1), (None, math.nan)]),
    )
    assert sorted(row.number for row in nearby_df.collect()) == [0, 1, 3]


@BOTH_STRATEGIES
def test_join_handles_zones_of_very_different_sizes(spark, broadcast_bytes):
    rng = random.Random(1)
    radii = (1e-5, 1e-3, 0.1, 40)
    geometries = [
        [[random_star_ring(rng, -49, -25, radius, num_vertices)]]
        for radius in radii
        for num_vertices in (5, 300)
    ]
    points = [
        (-49 + rng.uniform(-r, r), -25 + rng.uniform(-r, r))
        for r in radii
        for _ in range(400)
    ]
    index = ZoneIndex.build(create_zones_df(spark, geometries), broadcast_bytes)
    assert len(index.grids) > 1 and index.cells.count() < 10_000
    assert collect_matches(
        index.join_all(create_points_df(spark, points))
    ) == brute_force_matches(geometries, points)


def test_large_layer_is_broadcast_when_few_cells_contain_points(spark):
    geometries = [[[box(n, 0, n + 1, 1)]] for n in range(100)]
    index = ZoneIndex.build(create_zones_df(spark, geometries), broadcast_bytes=5000)
    joined_df = index.join_all(
        create_points_df(spark, [(7.5, 0.5), (7.5, 1), (200, 0.5)])
    )
    assert not index.broadcast and collect_matches(joined_df) == [[7], [None], [None]]
    assert (
        "SortMergeJoin" not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-6, 6)] * 2), min_size=3, max_size=25),
        min_size=12,
        max_size=12,
    )
)
def test_join_handles_self_intersecting_rings_on_grid_lines_in_any_winding_order(
    spark, rings
):
    geometries = [
        [[variant]]
        for ring in rings
        for variant in (ring, ring[::-1], ring[2:] + ring[:2])
    ]
    points = [(x / 2, y / 2) for x in range(-13, 14) for y in range(-13, 14)]
    joined_df = ZoneIndex.build(create_zones_df(spark, geometries)).join_all(
        create_points_df(spark, points)
    )
    assert collect_matches(joined_df) == brute_force_matches(geometries, points)


@pytest.fixture(scope="module")
def district():
    """Return two overlapping star polygons, points in and around them, and point-to-outline distances in metres."""
    rng = random.Random(2)
    geometries = [
        [[random_star_ring(rng, -49 + n / 150, -25, 0.01, 40)]] for n in range(2)
    ]
    points = [(rng.gauss(-49, 0.01), rng.gauss(-25, 0.01)) for _ in range(1000)]
    metres_per_degree = np.array([100500, 110800])
    outlines = [
        np.array(ring_edges(geometry[0])) * metres_per_degree for geometry in geometries
    ]
    distances = [
        [min(distance_to_segment(p, *edge) for edge in edges) for edges in outlines]
        for p in points * metres_per_degree
    ]
    return geometries, points, np.array(distances)


def test_raster_join_mismatches_occur_only_near_borders(spark, district):
    geometries, points, distances = district
    invalid_points = [(None, 1), (math.nan, 1), (1e300, 1)]
    matches = collect_matches(
        join_first_approximately(
            create_points_df(spark, points + invalid_points),
            create_zones_df(spark, geometries),
            25,
        )
    )
    mismatched_ids = [
        n
        for n, exact in enumerate(brute_force_matches(geometries, points))
        if matches[n] != exact[:1]
    ]
    assert (distances.min(axis=1)[mismatched_ids] < 25).all()
    assert matches[len(points) :] == [[None]] * len(invalid_points)


def test_join_outlines_within_radius_matches_brute_force(spark, district):
    geometries, points, distances = district
    rows = join_outlines_within_radius(
        create_points_df(spark, points), create_zones_df(spark, geometries), 300
    ).collect()
    expected = {
        (point_id, zone_id): distances[point_id, zone_id]
        for point_id, zone_id in np.argwhere(distances <= 300).tolist()
    }
    assert {(row.id, row.number): row.distance_m for row in rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_distance_to_outline_by_join_key_matches_brute_force(spark, district):
    geometries, points, distances = district
    result_df = distance_to_outline(
        create_points_df(spark, points).selectExpr("*", "id % 2 AS number"),
        create_zones_df(spark, geometries),
        "number",
    )
    expected = {n: distances[n, n % 2] for n in range(len(points))}
    assert dict(result_df.select("id", "distance_m").collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_aggregate_within_radius_matches_brute_force_on_dense_points(spark):
    rng = np.random.default_rng(0)
    points = rng.normal((-49, -25), 0.001, (40, 2)).repeat(100, axis=0) + rng.normal(
        0, 2e-5, (4000, 2)
    )
    sites = np.vstack([rng.normal((-49, -25), 0.002, (100, 2)), [(0, 0), (0, 0)]])
    within_radius = (
        np.linalg.norm((sites[:, None] - points) * (100500, 110800), axis=2) <= 200
    )
    points_df = create_points_df(spark, [*points, (math.nan, 1)]).selectExpr(
        "* EXCEPT (id)", "1 AS points", "id AS last"
    )
    result_df = aggregate_within_radius(
        create_points_df(spark, sites), points_df, 200, points="sum", last="max"
    ).orderBy("id")
    expected = [
        (row.sum(), np.flatnonzero(row)[-1]) if row.any() else (None, None)
        for row in within_radius
    ]
    assert result_df.select("points", "last").collect() == expected
