"""Tests for generic operators against brute-force results, with thresholds lowered to force distributed code paths."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby, product

import numpy as np
import pytest

from tests.support.plane import to_metres
from tests.support.tables import configured
from zonewise.operators.centres import geometric_medians
from zonewise.operators.clustering import k_means
from zonewise.operators.fuzzy import fuzzy_join
from zonewise.operators.grid_clusters import label_connected_cells
from zonewise.operators.joins import find_hot_keys, skew_safe_join
from zonewise.operators.matching import allocate_by_priority
from zonewise.operators.medians import exact_medians
from zonewise.operators.nearest import find_nearest_sites
from zonewise.operators.paths import with_hop_counts
from zonewise.operators.range_join import range_join
from zonewise.operators.ranking import top_n_per_key
from zonewise.operators.sequences import sessionize, build_state_intervals


@pytest.fixture
def chance():
    return random.Random(7)


def test_skew_safe_join_splits_hot_key_when_joining_an_aggregate(spark):
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    facts_df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    with configured(spark, low_thresholds):
        totals_df = skew_safe_join(
            facts_df, facts_df.groupBy("key").count(), "key"
        ).selectExpr("max(id)", "sum(count)")
        assert totals_df.collect()[0][1] == 100_000**2 + 200_000
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_skew_safe_join_salts_sampled_hot_keys_without_aqe(spark):
    facts_df = spark.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    dimension_df = spark.range(300_000).selectExpr("id AS key", "id + 1 AS value")
    hot_keys = find_hot_keys(facts_df, "key")
    assert len(hot_keys) == 2
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = skew_safe_join(
            facts_df, dimension_df, "key", hot=hot_keys
        ).selectExpr("spark_partition_id() AS task", "*")
        rows_per_task = dict(
            joined_df.filter("value <=> key + 1").groupBy("task").count().collect()
        ).values()
    assert sum(rows_per_task) == 300_000 and max(rows_per_task) < 300_000 / 4


@pytest.mark.parametrize("count", [2, 1200])
def test_top_n_per_key(spark, count):
    rows = top_n_per_key(
        spark.range(5000).selectExpr("id", "id < 10 AS few"), ["few"], "id DESC", count
    ).collect()
    expected = [(n, True, 10 - n) for n in range(10)][-count:] + [
        (n, False, 5000 - n) for n in range(5000 - count, 5000)
    ]
    assert sorted(rows) == expected


def test_range_join_matches_each_label_once(spark, chance):
    ranges = [
        (n % 9, start, start + chance.randint(-5, 140))
        for n in range(20)
        for start in [chance.randint(-300, 300)]
    ]
    ranges_df = spark.createDataFrame(
        [*ranges, (10, None, 5), (11, 63, 64)], "label int, first int, last int"
    )
    expected = {
        (n, label)
        for label, first, last in [*ranges, (11, 63, 64)]
        for n in range(first, last + 1)
    }
    assert sorted(
        range_join(spark.range(-500, 500), "id", ranges_df).collect()
    ) == sorted(expected)


def test_sessionize_splits_only_when_gap_is_exceeded(spark, chance):
    gap = timedelta(hours=5)
    timestamps = [datetime(1969, 12, 1)]
    for _ in range(600):
        timestamps.append(
            timestamps[-1]
            + chance.choice(
                [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), 3 * gap]
            )
        )
    boundaries = [
        0,
        *(
            n
            for n in range(1, len(timestamps))
            if timestamps[n] - timestamps[n - 1] > gap
        ),
        len(timestamps),
    ]
    events_df = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "key int, at timestamp_ntz"
    )
    expected = [
        (1, timestamps[start], timestamps[end - 1], end - start)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    assert sorted(sessionize(events_df, "key", "at", gap).collect()) == expected


@pytest.mark.parametrize("minutes", [1, 7, 10_000])
def test_state_intervals_are_independent_of_time_bucket_size(spark, chance, minutes):
    start = datetime(2026, 3, 8)
    change_log = [
        (key, start + timedelta(minutes=n), chance.choice("aaaab"))
        for key in range(3)
        for n in range(300)
        if n % 11
    ]
    expected = []
    for key, changes in groupby(change_log, lambda change: change[0]):
        transitions = [
            next(run) for _, run in groupby(changes, lambda change: change[2])
        ]
        end_times = [*(ts for _, ts, _ in transitions[1:]), None]
        expected += [
            (key, n + 1, state, ts, end_times[n])
            for n, (_, ts, state) in enumerate(transitions)
        ]
    changes = spark.createDataFrame(
        change_log, "key int, at timestamp_ntz, state string"
    )
    assert (
        sorted(
            build_state_intervals(
                changes, "key", "at", "state", timedelta(minutes=minutes)
            ).collect()
        )
        == expected
    )


def test_medians_are_exact_for_large_groups(spark, chance):
    groups = {
        size: [
            chance.choice([0.25, chance.random(), chance.random()]) for _ in range(size)
        ]
        for size in (1, 2, 999, 4000)
    }
    groups[0] = [0.0] * 200 + [9.0] * 200
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key int, v double",
    )
    actual = exact_medians(df, "key", ["v"], large_group=100, accuracy=50).collect()
    assert {row.key: row.median_v for row in actual} == pytest.approx(
        {k: statistics.median(v) for k, v in groups.items()}, 1e-15
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, previous[j + 1] + 1, previous[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, chance, max_edits):
    left_words, right_words = (
        {"".join(chance.choices("aç📍", k=chance.randint(1, 9))) for _ in range(120)}
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame([(w,) for w in words], f"{name} string")
        for name, words in (("a", left_words), ("b", right_words))
    ]
    actual = fuzzy_join(dfs[0], "a", dfs[1], "b", max_edits).collect()
    expected = {
        (a, b, edits)
        for a, b in product(left_words, right_words)
        if (edits := edit_distance(a, b)) <= max_edits
    }
    assert {tuple(row) for row in actual if row.edits is not None} == expected
    assert {row.a for row in actual} == left_words


def test_hop_counts(spark):
    edges_df = spark.createDataFrame(
        [(1, 2), (3, 2), (3, 4), (4, 5), (5, 1), (4, 6), (8, 9)], "a long, b long"
    )
    expected = [
        (1, 1, 0),
        (1, 3, 2),
        (1, 6, 3),
        (1, 8, None),
        (6, 2, 3),
        (7, 1, None),
        (9, 8, 1),
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "start long, target long"
    )
    assert sorted(with_hop_counts(pairs_df, edges_df).collect()) == expected


def test_labels_connected_cells_across_tiles(spark, chance):
    cells = {
        (x, y) for x in range(-20, 20) for y in range(-30, 10) if chance.random() < 0.38
    }
    expected = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            x, y = stack.pop()
            if (x, y) in cells and (x, y) not in expected:
                expected[x, y] = root
                stack += product((x - 1, x, x + 1), (y - 1, y, y + 1))
    labelled_df = label_connected_cells(
        spark.createDataFrame(cells, "cell_x int, cell_y int"), tile_side=4
    )
    assert {row[:2]: row[2:] for row in labelled_df.collect()} == expected


@pytest.mark.parametrize("broadcast_bytes", [2**30, 0], ids=["broadcast", "shuffled"])
def test_nearest_sites_with_duplicates_clusters_and_outliers(
    spark, chance, broadcast_bytes
):
    def random_points(count, stddev):
        return [
            (chance.gauss(-49, stddev), chance.gauss(-25, stddev)) for _ in range(count)
        ]

    site_coords = (
        random_points(150, 0.1) + random_points(1500, 1e-5) + [(-49.05, -25.05)] * 30
    )
    sites = [("many", n, *coords) for n, coords in enumerate(site_coords)] + [
        ("two", 1, 10.0, 50.0),
        ("two", 2, -49.0, -25.0),
    ]
    query_coords = (
        random_points(150, 0.1)
        + random_points(50, 1e-3)
        + [(-49.05, -25.05), (170.0, 80.0)]
    )
    points = [
        (n, kind, *coords)
        for n, coords in enumerate(query_coords)
        for kind in ("many", "two", "none")
    ]
    expected = []
    for point_id, kind, *coords in points:
        candidates = np.array([site[1:] for site in sites if site[0] == kind]).reshape(
            -1, 3
        )
        order = np.argsort(
            abs(to_metres(candidates[:, 1] - coords[0], candidates[:, 2] - coords[1])),
            kind="stable",
        )
        expected += [
            (point_id, kind, position + 1, candidates[n, 0])
            for position, n in enumerate(order[:3])
        ]
    result_df = find_nearest_sites(
        spark.createDataFrame(
            points, "id int, kind string, longitude double, latitude double"
        ),
        spark.createDataFrame(
            sites, "kind string, site int, longitude double, latitude double"
        ),
        "kind",
        "site",
        3,
        broadcast_bytes,
    )
    assert sorted(
        result_df.select("id", "kind", "position", "site").collect()
    ) == sorted(expected)


def test_parallel_allocation_matches_sequential_allocation(spark, chance):
    capacity = {offer: chance.randint(1, 9) for offer in range(12)}
    queue = sorted((chance.randint(0, 30), applicant) for applicant in range(80))
    preferences = []
    remaining = dict(capacity)
    expected = {}
    for priority, applicant in queue:
        offers = list(dict.fromkeys(chance.choices(range(12), [9, *[1] * 11], k=3)))
        preferences += [
            (applicant, priority // 5, priority, rank, (offer,), capacity[offer])
            for rank, offer in enumerate(offers)
        ]
        if (
            offer := next((offer for offer in offers if remaining[offer]), None)
        ) is not None:
            remaining[offer] -= 1
            expected[applicant] = (offer,)
    schema = "applicant int, slice int, turn int, preference int, offer struct<id: int>, places bigint"
    allocations_df = allocate_by_priority(spark.createDataFrame(preferences, schema))
    assert sorted(allocations_df.collect()) == sorted(expected.items())


def min_mean_distance(points):
    """Minimize the mean distance to ``points`` by coarse-to-fine grid search; convexity rules out local minima."""
    best = points.mean()
    radius = abs(points - points.mean()).max()
    grid = np.add.outer(np.linspace(-1, 1, 21), 1j * np.linspace(-1, 1, 21)).ravel()
    for _ in range(40):
        candidates = best + radius * grid
        best = candidates[abs(candidates[:, None] - points).mean(axis=1).argmin()]
        radius = radius / 2
    return abs(points - best).mean()


def test_geometric_medians(spark, chance):
    point_cloud = [
        (chance.gauss(-49, 0.01), chance.gauss(-25, 0.02)) for _ in range(400)
    ]
    groups = {
        "cloud": point_cloud,
        "pile": point_cloud[:50] + [(-49.03, -25.0)] * 49,
        "outlier": [*point_cloud[:30], (10.0, 40.0)],
        "line": [(-49.0 + n**3 / 1e4, -25.0) for n in range(9)],
        "pair": point_cloud[:2],
        "single": [(-49.1, -25.3)] * 3,
    }
    df = spark.createDataFrame(
        [(k, *p) for k, ps in groups.items() for p in ps],
        "name string, longitude double, latitude double",
    )
    medians = {row.name: row for row in geometric_medians(df, "name").collect()}
    for name, members in groups.items():
        row, points = medians[name], to_metres(*np.array(members).T)
        assert row.points == len(members)
        assert row.mean_distance_m == pytest.approx(
            abs(points - to_metres(row.longitude, row.latitude)).mean()
        )
        assert row.mean_distance_m <= 1.001 * min_mean_distance(points)
    assert medians["single"][2:] == (-25.3, -49.1, 0)


@pytest.mark.parametrize("spots", [0, 3, 11])
def test_k_means_on_few_distinct_points(spark, spots):
    points_df = spark.range(spots * 3).selectExpr(
        "id", "-49 + pow(2, id DIV 3) / 1e4 AS longitude", "-25D AS latitude"
    )
    rows = k_means(points_df, 10, seed=0).collect()
    assert len(rows) == spots * 3
    assert {row.cluster_id for row in rows} == set(range(min(spots, 10)))
