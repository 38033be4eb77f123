"""Tests that small layers and shapes are processed in batches, with the same results as individual processing."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support.archives import box, make_geometry_archive
from tests.support.tables import SampleDataset
from zonewise.operators import outlines, overlay
from zonewise.operators.edges import EDGE_COLUMNS
from zonewise.operators.groups import ROWS_PER_CALL, apply_to_groups, iter_group_batches
from zonewise.operators.rings import shapes_to_arrow, signed_area
from zonewise.plans.boundaries.topology import (
    boundary_overlaps,
    repair_boundary_coverage,
)


@pytest.fixture(scope="module")
def strips():
    """Generate strips of random, intersecting polygons on one small grid so they share many vertices and edges."""
    rng, tables = random.Random(0), []
    for strip_id in range(150):
        west, east = rng.choice([(-np.inf, np.inf), (-np.inf, 4.0), (2.0, 6.5)])
        strip_fields = {
            "strip": strip_id,
            "strip_west": west,
            "strip_east": east,
            "decimals": rng.choice([5, 10]),
        }
        strip_fields |= {"x_metres": rng.uniform(1, 9), "y_metres": rng.uniform(1, 9)}
        rows = []
        for shape_id in range(1, 5):
            ring = [
                (float(rng.randrange(9)), float(rng.randrange(9)))
                for _ in range(rng.randint(3, 6))
            ]
            shape_fields = strip_fields | {
                "shape": shape_id,
                "precedence": rng.random(),
            }
            for a, b in map(sorted, zip(ring, ring[1:] + ring[:1])):
                if max(a[0], west) < min(b[0], east):
                    rows.append(
                        shape_fields
                        | dict(zip(EDGE_COLUMNS, a + b))
                        | {"edge": hash(a + b)}
                    )
        tables.append(pa.Table.from_pylist(rows))
    return tables


def concat_with_group_ids(tables):
    return pa.concat_tables(tables).combine_chunks(), np.repeat(
        np.arange(len(tables)), list(map(len, tables))
    )


@pytest.mark.parametrize("batch_rows", [7, ROWS_PER_CALL, 10_000])
def test_groups_are_not_split_across_batches(batch_rows):
    sizes = {(None, None): 3, (None, 1): ROWS_PER_CALL - 3, ("a", 1): 3 * ROWS_PER_CALL}
    sizes |= {("b", n): n for n in range(1, 200)}
    table = pa.Table.from_pylist(
        [
            {"name": name, "n": n}
            for (name, n), size in sizes.items()
            for _ in range(size)
        ]
    )
    calls = [
        np.bincount(group_ids)
        for _, group_ids in iter_group_batches(
            table.to_batches(batch_rows), ["name", "n"]
        )
    ]
    assert np.concatenate(calls).tolist() == list(sizes.values())
    assert max(call[1:].sum() for call in calls) <= ROWS_PER_CALL
    assert list(iter_group_batches([], ["name"])) == []


def test_small_groups_are_batched_into_few_calls(spark):
    def count_group_sizes(table, group_ids):
        return pa.table({"sizes": [np.bincount(group_ids)]})

    df = spark.range(15_000).selectExpr("id % 5000 AS key")
    calls = apply_to_groups(
        df, ["key"], count_group_sizes, "sizes array<long>"
    ).collect()
    assert [size for call in calls for size in call.sizes] == [3] * 5000 and len(
        calls
    ) < 50


@pytest.mark.parametrize("job", [repair_boundary_coverage, boundary_overlaps])
def test_topology_jobs_avoid_per_layer_python_calls(spark, tmp_path, job):
    source = SampleDataset.of(
        tmp_path,
        arquivo_limites=[
            make_geometry_archive("a", [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]])
        ],
    ).path
    assert (
        "FlatMapGroups"
        not in job(spark, source)._jdf.queryExecution().executedPlan().toString()
    )


def test_batched_overlay_matches_per_strip_overlay(strips):
    batched = overlay._overlay_strips(*concat_with_group_ids(strips))
    for strip_id, strip in enumerate(strips):
        for kind, expected in overlay._overlay_strips(
            *concat_with_group_ids([strip])
        ).items():
            mask = batched[kind]["group"] == strip_id
            for name in expected.keys() - {"group", "cut"}:
                assert batched[kind][name][mask].tolist() == expected[name].tolist(), (
                    strip_id,
                    kind,
                    name,
                )
    assert all(len(result["group"]) > len(strips) for result in batched.values())


def test_vectorized_outlines_match_sequential_traversal(strips):
    columns = ["shape", "edge", "other", *EDGE_COLUMNS]
    edges_by_shape = {}
    for segment in pa.table(
        overlay._overlay_strips(*concat_with_group_ids(strips))["borders"]
    ).to_pylist():
        x1, y1, x2, y2 = map(segment.get, EDGE_COLUMNS)
        # Assign every gap to the first shape so that it has opposing edges that cancel out.
        below, above = (
            1 if segment[side] < 0 else segment[side] for side in ("below", "above")
        )
        for shape, *half_edge in (
            (below, above, x1, y1, x2, y2),
            (above, below, x2, y2, x1, y1),
        ):
            if shape:
                edges_by_shape.setdefault((segment["group"], shape), []).append(
                    (shape, segment["edge"], *half_edge)
                )
    batch = concat_with_group_ids(
        [
            pa.table(list(map(list, zip(*edges))), names=columns)
            for edges in edges_by_shape.values()
        ]
    )
    expected = shapes_to_arrow(
        [outlines._build_rings(sorted(edges)) for edges in edges_by_shape.values()]
    )
    assert (
        outlines._build_outlines(
            batch[0].append_column("layer", batch[0]["shape"]), batch[1]
        )["rings"].chunk(0)
        == expected
    )
    assert (
        len(edges_by_shape) / 10
        < len(outlines._build_unbranched_rings(*batch))
        < len(edges_by_shape)
    )


def test_computes_areas_of_small_empty_and_large_shapes_in_one_batch():
    angles = np.linspace(0, 2 * np.pi, 5000, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    bow_tie = np.array([(0, 0), (4, 4), (4, 0), (0, 4)])
    square_with_hole = [np.array(box(0, 0, 3, 3)), np.array(box(1, 1, 2, 2))]
    shapes = shapes_to_arrow(
        [
            [],
            [bow_tie],
            [circle],
            [],
            *[square_with_hole, [bow_tie]] * 400,
            [circle],
            [],
        ]
    )
    circle_area = signed_area(circle)
    assert overlay._compute_shape_areas(shapes).tolist() == pytest.approx(
        [0, 8, circle_area, 0, *[8] * 800, circle_area, 0]
    )
    assert overlay._compute_shape_areas(shapes[3:5]).tolist() == [0, 8]
