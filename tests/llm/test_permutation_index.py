import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import create_test_df, sample_data_dir
from zonewise.llm.permutation_index import PermutationIndex
from zonewise.llm.pivots import Pivots, footrule_distance
from zonewise.llm.queries import nearest_embeddings
from zonewise.llm.vectors import to_list_array

COLUMNS = (("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())))


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate the scores, ordering and row count of the search results, then return recall@k."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    hits = 0
    assert {row.query_id for row in results} == set(query_ids)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, actual_scores = zip(*neighbours)
        assert ranks == tuple(range(1, k + 1)) and len(set(ids) - {query_id}) == k
        assert actual_scores == pytest.approx(scores[list(ids)], rel=1e-12, abs=1e-12)
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(
            set(ids).intersection(
                [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
            )
        )
    return hits / (k * len(query_ids))


def test_permutations_and_footrule_distance_match_brute_force():
    points = np.random.default_rng(0).normal(size=(60, 5))
    pivots, vectors = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [40]
    )
    orders = [
        sorted(range(40), key=lambda pivot: math.dist(vector, pivots[pivot]))
        for vector in vectors
    ]
    fitted_pivots = Pivots(to_list_array(np.vstack([pivots[:1], pivots, vectors])), 40)
    permutations = fitted_pivots.permutations(to_list_array(vectors), 8)
    assert permutations.tolist() == [order[:8] for order in orders]
    assert footrule_distance(
        permutations, fitted_pivots.query_ranks(to_list_array(vectors))
    ).tolist() == [
        [
            sum(abs(query.index(pivot) - rank) for rank, pivot in enumerate(order[:8]))
            for query in orders
        ]
        for order in orders
    ]


def test_pivot_order_is_stable_on_ties_and_footrule_distance_does_not_overflow():
    pivots = Pivots(to_list_array(np.vstack([np.eye(40), -np.eye(40)])), 80)
    assert pivots.permutations(to_list_array(np.eye(40)[[7]]), 80).tolist() == [
        [7, *(pivot for pivot in range(80) if pivot not in (7, 47)), 47]
    ]
    reversed_ranks = np.arange(30_000, dtype=np.int16)[::-1, None]
    assert footrule_distance(np.arange(32)[None], reversed_ranks).item() == sum(
        29_999 - 2 * rank for rank in range(32)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, scale):
    table = pq.read_table(f"{sample_data_dir(scale)}/embeddings.parquet").sort_by(
        "vec_id"
    )
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    result_df = nearest_embeddings(spark, sample_data_dir(scale))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            result_df.collect(),
            table["embedding"].to_pylist(),
            range(0, len(table), 20),
            20,
        )
        >= 0.9
    )


def test_search_probes_few_inverted_files_on_clusters_with_varying_norms_and_duplicates(
    spark, caplog
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    vectors = (
        rng.choice(centres, 4000) + 0.2 * rng.normal(size=(4000, 24))
    ) * rng.uniform(0.8, 1, (4000, 1))
    vectors = rng.permutation(np.vstack([vectors, [vectors[0]] * 2000]))
    vectors_df = create_test_df(spark, list(enumerate(vectors.tolist())), COLUMNS)
    index = PermutationIndex.build(vectors_df)
    assert (
        index.entries.count() == len(vectors) == index.file_sizes.sum() / index.postings
    )
    with caplog.at_level("INFO", "zonewise"):
        results = index.search(
            vectors_df.filter("vec_id % 10 = 0"), 10, trial_queries=100, tile_rows=40
        ).collect()
    assert validate_and_compute_recall(results, vectors, range(0, 6000, 10), 10) >= 0.9
    num_probes, num_files, _ = caplog.records[-1].args
    assert num_probes < num_files / 10


def test_search_handles_edge_case_vectors_ties_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9, 9]),
        (10, [1, 0]),
        (10, [1, 0]),
        (10, None),
        (11, [1]),
        (12, [1, 5]),
    ]
    rows += [(13, [0, 2, *[1] * 5000]), (2**40, [-(2.0**100), 0])]
    vectors_df = create_test_df(spark, rows, COLUMNS)
    empty_df = create_test_df(spark, [], COLUMNS)
    index = PermutationIndex.build(vectors_df)
    results = sorted(index.search(vectors_df).collect())
    assert len(results) == 5 * 4
    assert results[:4] == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, 0),
        (10, 4, 2**40, -(2.0**100)),
    ]
    assert [row[2:] for row in results if row.query_id == 13] == [
        (12, 10),
        (10, 0),
        (11, 0),
        (2**40, 0),
    ]
    assert (
        index.search(empty_df).collect()
        == PermutationIndex.build(empty_df).search(vectors_df).collect()
        == []
    )


def test_search_returns_lowest_ids_when_all_vectors_are_identical(spark):
    duplicates_df = create_test_df(
        spark, [(vec_id, [1, 2]) for vec_id in range(50)], COLUMNS
    )
    results = (
        PermutationIndex.build(duplicates_df)
        .search(duplicates_df.filter("vec_id IN (1, 40)"), 2)
        .collect()
    )
    assert sorted(results) == [(1, 1, 0, 5), (1, 2, 2, 5), (40, 1, 0, 5), (40, 2, 1, 5)]
