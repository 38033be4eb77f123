"""Test boundary ring faults, adjacency, overlaps, simplification and repair against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support.archives import (
    UTM_22_SOUTH_PRJ,
    box,
    read_archive,
    make_geometry_archive,
    to_utm_south,
)
from tests.support.plane import (
    intersection_area,
    contains,
    crosses_itself,
    distance_to_segment,
    ring_edges,
    parse_wkt,
    parse_rings,
)
from tests.support.tables import SampleDataset, sorted_rows
from zonewise.operators.overlay import strip_boundaries
from zonewise.plans.boundaries.loading import (
    load_neighbourhood_boundaries,
    reproject_boundary_vertices,
    validate_boundary_archives,
)
from zonewise.plans.boundaries.topology import (
    boundary_adjacency,
    boundary_overlaps,
    boundary_ring_faults,
    repair_boundary_coverage,
    simplify_boundaries,
)
from zonewise.sources.catalog import Sources

# A layer with intentional topology errors.
BOW_TIE = [(10, 0), (12, 2), (12, 0), (10, 2), (10, 0)]
INVALID_TOPOLOGY_LAYER = [
    [box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1]],
    [box(1, 1, 2, 2)],
    [box(4, 0, 8, 4)],
    [box(3, 3, 5, 5)],
    [box(5, 1, 6, 2)],
    [box(5, 1, 6, 2)],
    [BOW_TIE],
    [box(10.5, 0, 13, 1)],
    [],
    [[(20, 0), (20, 1), (20, 1), (21, 1), (21, 0)]],
    [[(0, 0), (3, 3), (0, 0)]],
    [[(30, 0), (30, 2), (31, 0), (32, 2), (32, 0), (30, 0)]],
    [box(40, 0, 40.0001, 0.0001)],
]


@pytest.fixture(scope="module")
def delivery(city, tmp_path_factory):
    rng = random.Random(3)

    def make_random_ring():
        """Return a random ring on a coarse grid, so vertices often touch other edges within rounding error."""
        ring = [
            (-49 + rng.randint(0, 5) * 0.01, -25 + rng.randint(0, 5) * 0.01)
            for _ in range(7)
        ]
        return ring + ring[:1]

    edge_cases = [make_geometry_archive("odd", INVALID_TOPOLOGY_LAYER)]
    edge_cases += [
        make_geometry_archive(
            f"scribbles {n}", [[make_random_ring()] for _ in range(3)]
        )
        for n in range(40)
    ]
    return SampleDataset.of(
        tmp_path_factory.mktemp("delivery"),
        arquivo_limites=city.table("arquivo_limites") + edge_cases,
    )


@pytest.fixture(scope="module")
def layers(spark, delivery):
    """Return the rings of each record in the valid archives, keyed by archive path and record number."""
    valid_paths = {
        row.caminho
        for row in validate_boundary_archives(spark, delivery.path).collect()
        if row.status == "ok"
    }
    files = {
        row["caminho"]: row["conteudo"] for row in delivery.table("arquivo_limites")
    }
    return {
        path: dict(enumerate(read_archive(files[path])[1], 1)) for path in valid_paths
    }


@pytest.fixture(scope="module")
def loaded(spark, delivery):
    return {
        row[:2]: row.geometry_wkt
        for row in load_neighbourhood_boundaries(spark, delivery.path).collect()
    }


def test_ring_faults(spark, delivery, layers):
    faults = {
        (path, record): (
            not rings,
            sum(a == b for ring in rings for a, b in zip(ring, ring[1:])),
            sum(len(ring) < 4 or ring[0] != ring[-1] for ring in rings),
            sum(map(crosses_itself, rings)),
        )
        for path, shapes in layers.items()
        for record, rings in shapes.items()
    }
    expected = sorted(
        (*record, *counts) for record, counts in faults.items() if any(counts)
    )
    assert sorted_rows(boundary_ring_faults(spark, delivery.path)) == expected


def test_adjacency(spark, delivery, layers):
    expected = []
    for path, shapes in layers.items():
        edges = {
            record: set(map(frozenset, ring_edges(rings)))
            for record, rings in shapes.items()
        }
        expected += [
            (path, a, b, len(edges[a] & edges[b]))
            for a, b in combinations(edges, 2)
            if edges[a] & edges[b]
        ]
    assert sorted_rows(boundary_adjacency(spark, delivery.path)) == sorted(expected)


def test_overlaps_are_independent_of_strip_size(spark, delivery, layers):
    expected = {}
    for path, shapes in layers.items():
        areas = {record: intersection_area(rings) for record, rings in shapes.items()}
        for a, b in combinations(
            [record for record, area in areas.items() if area > 1e-12], 2
        ):
            if (
                ratio := intersection_area(shapes[a], shapes[b])
                / min(areas[a], areas[b])
            ) >= 0.001:
                expected[path, a, b] = ratio
    wide_strip_ratios, narrow_strip_ratios = (
        {
            r[:3]: r[3]
            for r in boundary_overlaps(
                spark, delivery.path, points_per_strip=n
            ).collect()
        }
        for n in (2000, 30)
    )
    assert wide_strip_ratios == pytest.approx(expected, abs=1e-3)
    assert narrow_strip_ratios == pytest.approx(wide_strip_ratios, abs=1e-8)
    exact_ratios = {
        (1, 4): 0.25,
        (3, 4): 0.25,
        (3, 5): 1,
        (3, 6): 1,
        (5, 6): 1,
        (7, 8): 0.625 / 2,
    }
    assert {
        key[1:]: ratio for key, ratio in wide_strip_ratios.items() if key[0] == "odd"
    } == pytest.approx(exact_ratios)


def test_simplified_rings_stay_within_tolerance_and_match_on_shared_borders(
    spark, delivery, loaded
):
    rows = simplify_boundaries(spark, delivery.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        record for record, wkt in loaded.items() if wkt
    )
    assert 2 * sum(row.vertices_after for row in rows) <= sum(
        row.vertices_before for row in rows
    )
    retained_endpoints = defaultdict(set)
    for row in rows:
        before, after = loaded[row[:2]], row.simplified_wkt
        assert list(map(len, parse_wkt(before))) == list(map(len, parse_wkt(after)))
        assert row[2:4] == tuple(
            sum(map(len, parse_rings(wkt))) for wkt in (before, after)
        )
        for ring, simplified in zip(parse_rings(before), parse_rings(after)):
            if len(ring) < 4 or ring[0] != ring[-1]:
                assert simplified == ring
                continue
            assert len(simplified) >= 4 and simplified[0] == simplified[-1] == ring[0]
            vertex_idx = 0
            for point in ring[1:]:
                if simplified[vertex_idx + 1 : vertex_idx + 2] == [point]:
                    vertex_idx += 1
                elif point != simplified[vertex_idx]:
                    assert (
                        distance_to_segment(
                            point, simplified[vertex_idx], simplified[vertex_idx + 1]
                        )
                        <= 0.0003
                    )
            assert vertex_idx == len(simplified) - 1
            for edge in map(frozenset, ring_edges([ring])):
                retained_endpoints[row.caminho, edge].add(edge.intersection(simplified))
    assert all(len(variants) == 1 for variants in retained_endpoints.values())


@pytest.mark.parametrize("points_per_strip", [2000, 30])
def test_repair_assigns_each_covered_point_to_exactly_one_original_zone(
    spark, delivery, loaded, points_per_strip
):
    rows = repair_boundary_coverage(
        spark, delivery.path, sliver_width_m=0, points_per_strip=points_per_strip
    ).collect()
    repaired = {row[:2]: parse_rings(row.geometry_wkt) for row in rows}
    assert not any(
        crosses_itself(ring) or ring[0] != ring[-1]
        for rings in repaired.values()
        for ring in rings
    )
    rng = np.random.default_rng(0)
    for path in sorted({path for path, _ in loaded}):
        before = {
            record: parse_rings(wkt)
            for record, wkt in loaded.items()
            if record[0] == path and wkt
        }
        zone_vertices = [np.concatenate(rings) for rings in before.values()]
        samples = [
            rng.uniform(points.min(axis=0), points.max(axis=0), (40, 2))
            for points in zone_vertices
        ]
        x, y = np.concatenate(samples).T
        inside_before = np.array([contains(rings, x, y) for rings in before.values()])
        inside_after = np.array([contains(repaired[record], x, y) for record in before])
        assert (inside_after.sum(axis=0) == inside_before.any(axis=0)).all() and (
            inside_before >= inside_after
        ).all(), path


@pytest.mark.parametrize("points_per_strip", [2000, 2])
def test_repair_fills_slivers_and_preserves_holes_and_valid_shapes(
    spark, tmp_path, points_per_strip
):
    def to_degrees(*rings):
        return [[(x / 1e5, y / 1e5) for x, y in ring] for ring in rings]

    layer = [
        to_degrees(box(0, 0, 1000, 1000), box(100, 100, 200, 200)[::-1]),
        to_degrees(
            [(0, 1000), (0, 2000), (1000, 2000), (1000, 1000), (500, 1001), (0, 1000)]
        ),
        to_degrees([(3000, 0), (3100, 700), (3900, 300), (3000, 0)]),
        to_degrees(box(400, 400, 500, 500)),
        [BOW_TIE],
        [],
    ]
    source = SampleDataset.of(
        tmp_path, arquivo_limites=[make_geometry_archive("a", layer)]
    ).path
    repaired_df = repair_boundary_coverage(
        spark, source, points_per_strip=points_per_strip
    )
    south, north, valid, nested, bow_tie, missing = repaired_df.orderBy(
        "record"
    ).collect()

    def find_zones_at(x, y):
        return [
            row.record
            for row in (south, north, nested)
            if contains(parse_rings(row.geometry_wkt), x / 1e5, y / 1e5)
        ]

    assert (
        find_zones_at(500, 1000.5),
        find_zones_at(150, 150),
        find_zones_at(450, 450),
    ) == ([north.record], [], [nested.record])
    assert (parse_rings(valid.geometry_wkt), valid.area_after_m2) == (
        layer[2],
        valid.area_before_m2,
    )
    assert [list(map(len, polygon)) for polygon in parse_wkt(bow_tie.geometry_wkt)] == [
        [4],
        [4],
    ]
    assert missing[2:] == (0, 0, 0, 0, None)


def reference_repair(layer, grid_size):
    """Rasterise rectangles on a 1 m grid and return each record's area and lost area, plus the total sliver area."""
    x, y = np.mgrid[-1 : grid_size + 1, -1 : grid_size + 1] + 0.5
    masks = [
        np.logical_xor.reduce([contains([ring], x, y) for ring in rings])
        for rings in layer
    ]
    covered, areas = np.zeros(x.shape, bool), {}
    for record, mask in sorted(enumerate(masks, 1), key=lambda item: item[1].sum()):
        areas[record] = mask.sum(), (mask & covered).sum()
        covered |= mask
    unvisited = {complex(*cell) for cell in np.argwhere(~covered)}
    sliver_area = 0
    while unvisited:
        gap = [unvisited.pop()]
        for cell in gap:
            neighbours = unvisited.intersection(
                cell + 1j**direction for direction in range(4)
            )
            unvisited -= neighbours
            gap += neighbours
        gap_cells = set(gap)
        perimeter = sum(
            cell + 1j**direction not in gap_cells
            for cell in gap
            for direction in range(4)
        )
        sliver_area += (
            len(gap) if 0 not in gap_cells and 2 * len(gap) <= 1.55 * perimeter else 0
        )
    return areas, sliver_area


@pytest.mark.parametrize("points_per_strip", [2000, 9])
def test_repair_measures_lost_and_sliver_areas_in_source_crs(
    spark, tmp_path, points_per_strip
):
    rng = random.Random(0)

    def make_random_rectangle():
        west, south = rng.randrange(22), rng.randrange(22)
        return box(west, south, west + rng.randint(1, 8), south + rng.randint(1, 8))

    layer_by_path = {
        str(n): [
            [make_random_rectangle() for _ in range(rng.randint(1, 3))]
            for _ in range(15)
        ]
        for n in range(30)
    }
    archives = [
        make_geometry_archive(
            path,
            [[[(x + 6e5, y + 7e6) for x, y in r] for r in rings] for rings in layer],
            prj=UTM_22_SOUTH_PRJ,
        )
        for path, layer in layer_by_path.items()
    ]
    source = SampleDataset.of(
        tmp_path, arquivo_limites=archives[:15], arquivo_tracado=archives[15:]
    ).path
    rows = repair_boundary_coverage(spark, source, 1.55, points_per_strip).collect()
    for path, layer in layer_by_path.items():
        layer_rows, (areas, sliver_area) = [
            row for row in rows if row.caminho == path
        ], reference_repair(layer, 30)
        assert {
            row.record: (row.area_before_m2, row.lost_m2) for row in layer_rows
        } == areas
        assert sum(row.gained_m2 for row in layer_rows) == sliver_area
    for row in rows:
        rings = [
            np.array([to_utm_south(*point, -51) for point in r]) - (6e5, 7e6)
            for r in parse_rings(row.geometry_wkt)
        ]
        geometry_area = sum(np.trapezoid(ring[:, 1], ring[:, 0]) for ring in rings)
        assert row.area_after_m2 == pytest.approx(geometry_area, abs=1e-3)
    assert sum(row.gained_m2 > 0 for row in rows) > len(layer_by_path)


def test_repair_of_hand_traced_layers_closes_gaps_and_preserves_coverage(spark, city):
    sources = Sources(spark, city.path)
    vertices_df = reproject_boundary_vertices(
        spark, sources.replacing(arquivo_limites=sources.stored("arquivo_tracado"))
    )
    traced_layers = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for path, record, ring, _, x, y in sorted_rows(vertices_df):
        traced_layers[path][record][ring].append((x, y))
    rows = repair_boundary_coverage(
        spark, city.path, archive_tables=["arquivo_tracado"]
    ).collect()
    repaired = {row[:2]: parse_rings(row.geometry_wkt) for row in rows}
    assert not any(
        crosses_itself(ring) or ring[0] != ring[-1]
        for rings in repaired.values()
        for ring in rings
    )

    rng = np.random.default_rng(0)
    gaps_closed = 0
    overlaps_resolved = 0
    for path, records in traced_layers.items():
        before = {
            record: [ring + ring[:1] for ring in rings.values()]
            for record, rings in records.items()
        }
        # Gaps and overlaps lie along the borders, so sample points within a few metres of the vertices.
        vertices = np.concatenate([ring for rings in before.values() for ring in rings])
        x, y = rng.normal(rng.choice(vertices, 300), 3e-5).T
        counts_before = sum(
            contains(rings, x, y).astype(int) for rings in before.values()
        )
        counts_after = sum(
            contains(repaired[path, record], x, y).astype(int) for record in before
        )
        assert (counts_after <= 1).all() and counts_after[counts_before > 0].all(), path
        gaps_closed += np.count_nonzero(counts_after > counts_before)
        overlaps_resolved += np.count_nonzero(counts_before > 1)
    assert gaps_closed and overlaps_resolved


def test_repair_preserves_small_zone_inside_bow_tie(spark, tmp_path):
    layer = [[[(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)]], [box(1, 4, 2, 6)]]
    source = SampleDataset.of(
        tmp_path, arquivo_limites=[make_geometry_archive("a", layer)]
    ).path
    areas = [row[2:6] for row in sorted_rows(repair_boundary_coverage(spark, source))]
    m2_per_square_degree = 111_195**2 * np.cos(np.radians(5))
    assert np.array(areas) / m2_per_square_degree == pytest.approx(
        np.array([(50, 2, 0, 48), (2, 0, 0, 2)])
    )


def test_strips_have_equal_vertex_counts_for_skewed_layer(spark):
    skewed_vertices_expr = (
        "transform(sequence(0, 999), n -> named_struct('x', IF(n < 900, n / 1e6, n)))"
    )
    [split_points] = (
        spark.range(1).select(strip_boundaries(skewed_vertices_expr, 100)).first()
    )
    assert split_points == [n / 1e6 for n in range(100, 900, 100)] + [900]


def test_self_intersection_detection_handles_outlier_vertices_and_tiny_loops(
    spark, tmp_path
):
    angles = np.linspace(0, 2 * np.pi, 20_000, endpoint=False)
    circle = list(zip(-49 + 0.01 * np.cos(angles), -25 + 0.01 * np.sin(angles)))
    x, y = circle[0]
    tiny_loop = [
        (x + dx * 1e-9, y + dy * 1e-9) for dx, dy in [(0, 0), (2, 2), (2, 1), (0, 3)]
    ]
    rings = [
        [(0, -25), *circle[1:]],
        [*circle[:10_000], (0, 0), *circle[10_000:]],
        tiny_loop + circle[1:],
    ]
    source = SampleDataset.of(
        tmp_path,
        arquivo_limites=[
            make_geometry_archive("a", [[ring + ring[:1]] for ring in rings])
        ],
    ).path
    assert sorted_rows(
        boundary_ring_faults(spark, source).select("record", "crossing_rings")
    ) == [(2, 1), (3, 1)]
