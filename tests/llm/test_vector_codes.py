import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_test_df, sample_data_dir
from zonewise.llm import grid_cells
from zonewise.llm.grid_cells import CellSearch
from zonewise.llm.queries import embedding_codes
from zonewise.llm.vector_codes import ProductQuantizer

COLUMNS = (
    ("vec_id", pa.int64()),
    ("embedding", pa.list_(pa.float32())),
    ("label", pa.int32()),
)


def brute_force_nearest(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_codes(rows):
    """Compute the expected product quantization output by running brute-force Lloyd's algorithm on each subspace."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = 8 * math.ceil(max(len(row[1]) for row in rows) / 8)
    padded = [[*vector, *[0] * (padded_dim - len(vector))] for _, vector, _ in rows]
    codes, errors, codebook_values = [], 0, []
    for points in np.hsplit(
        np.floor(4096 * np.array(padded, np.float32)).astype(int), 8
    ):
        centroids = points[:16].copy()
        for _ in range(6):
            assignments = brute_force_nearest(points, centroids)[0]
            for cluster in set(assignments):
                centroids[cluster] = points[assignments == cluster].sum(
                    axis=0
                ) // np.count_nonzero(assignments == cluster)
        assignments, distances = brute_force_nearest(points, centroids)
        codes.append(assignments.tolist())
        errors, codebook_values = (
            errors + distances,
            codebook_values + centroids.ravel().tolist(),
        )
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    return [
        (r[0], bytes(c).hex(), e, error_by_label[r[2]], digest)
        for r, c, e in zip(rows, zip(*codes), errors.tolist())
    ]


@pytest.mark.parametrize("cache_bytes", [100, 2**22])
@pytest.mark.parametrize("side", [None, 1, 3, 1000])
def test_cell_search_matches_brute_force_with_ties_and_collisions(
    monkeypatch, side, cache_bytes
):
    monkeypatch.setattr(grid_cells, "_CACHE_BYTES", cache_bytes)
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4, 5, (16, 3))[rng.integers(16, size=16)]
    points = rng.integers(-9, 9, (900, 3))
    assert np.array_equal(
        CellSearch(centroids, side).nearest(points),
        brute_force_nearest(points, centroids),
    )


def test_cell_search_caches_bounds_and_prunes_most_centroids_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = rng.choice(centroids, 20_000) + rng.integers(-50, 50, (20_000, 8))
    search = CellSearch(centroids)
    assert np.array_equal(
        search.nearest(points), brute_force_nearest(points, centroids)
    )
    assert search.cells_bounded < len(
        points
    ) / 50 and search.distances_computed < 2 * len(points)


def test_sample_embedding_codes_match_reference(spark):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_data_dir()}/embeddings.parquet").to_pylist()
    ]
    result_df = embedding_codes(spark, sample_data_dir())
    assert result_df.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert sorted(result_df.collect()) == reference_codes(rows)


@pytest.mark.parametrize("ordinary", [0, 90])
def test_edge_case_vectors_match_reference_with_fewer_or_more_rows_than_centroids(
    spark, tmp_path, ordinary
):
    rng = np.random.default_rng(0)
    rows = [
        (i, vector, 1)
        for i, vector in enumerate(
            [None, [1.0, None], [math.nan], [-math.inf], [], [0.0] * 16]
        )
    ]
    rows += [
        (7, [-1e-9] * 13, None),
        (7, [-1e-9] * 13, None),
        (None, [3.0] * 16, 2),
        (2**40, [900.0] * 21, None),
    ]
    rows += [
        (10 + i, (rng.integers(-2, 3, 16) / 4096).tolist(), i % 3)
        for i in range(ordinary)
    ]
    create_test_df(spark, rows, COLUMNS).selectExpr(
        "*", "1 code", "2 error"
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert Counter(
        map(tuple, embedding_codes(spark, str(tmp_path)).collect())
    ) == Counter(reference_codes(rows))


def test_small_input_round_trips_and_extreme_components_saturate(spark):
    vectors_df = create_test_df(
        spark,
        [(1, [0.25, -0.5] * 2000, 0), (2, [0.1] * 4000, 0), (3, [-3e38] * 4000, 0)],
        COLUMNS,
    )
    quantizer = ProductQuantizer.fit(vectors_df, rounds=1)
    first, second, saturated = sorted(
        quantizer.decode(quantizer.encode(vectors_df)).collect()
    )
    assert [row.error for row in (first, second, saturated)] == [0, 0, 0]
    assert first.embedding + second.embedding == pytest.approx(
        [0.25, -0.5] * 2000 + [0.1] * 4000, abs=1 / 8000
    )
    assert -1e4 < saturated.embedding[0] < -1e3


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    for name, rows in (("empty", []), ("unusable", [(1, None, 1)])):
        create_test_df(spark, rows, COLUMNS).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
        assert embedding_codes(spark, f"{tmp_path}/{name}").collect() == []
