import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from tests.llm.corpora import create_test_df, reference_connected_components
from zonewise.llm import embedding_dedup
from zonewise.llm.embedding_dedup import cluster_embeddings

COLUMNS = (
    ("vec_id", pa.int64()),
    ("embedding", pa.list_(pa.float32())),
    ("label", pa.int32()),
)


def test_neighbor_counts_and_clusters_match_brute_force_with_dense_leaves(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(1500, 32))
    near_threshold = random_vectors[:500] + 0.2 * rng.normal(size=(500, 32))
    dense_cluster = random_vectors[0] + rng.uniform(0.01, 0.2, (700, 1)) * rng.normal(
        size=(700, 32)
    )
    vectors = np.concatenate(
        [
            random_vectors,
            near_threshold,
            dense_cluster,
            dense_cluster[:20],
            [random_vectors[7]] * 200,
        ]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    rows = list(zip(range(len(vectors)), vectors, labels))
    actual = sorted(
        cluster_embeddings(
            create_test_df(spark, rows, COLUMNS), leaf_size=128, block_size=300
        ).collect()
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_dense_cluster_just_below_threshold_is_shuffled_once_without_losing_edges(
    spark,
):
    rng = np.random.default_rng(1)
    dense_cluster = (1 + 0.19 * rng.normal(size=(3000, 64))).astype(np.float32)
    unit_vectors = dense_cluster / np.linalg.norm(
        dense_cluster.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    high_dim_vector = rng.normal(size=20_000).astype(np.float32)
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            [*dense_cluster, high_dim_vector, 2 * high_dim_vector, -high_dim_vector]
        )
    ]

    original_tiles = embedding_dedup._tiles
    shuffled_counts = []

    def tiles_spy(*args):
        shuffled_counts.append(original_tiles(*args).filter("point < 3000").count())
        return original_tiles(*args)

    with patch.object(embedding_dedup, "_tiles", tiles_spy):
        actual = sorted(
            cluster_embeddings(create_test_df(spark, rows, COLUMNS)).collect()
        )
    assert shuffled_counts == [3000]
    assert actual[:3000] == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert actual[3000:] == [
        (3000, 1, 3000, True),
        (3001, 1, 3000, False),
        (3002, 0, 3002, True),
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 2),
        (23, [1, 2, 0], 1),
        (24, [-1, -2], 1),
    ]
    rows += [
        (30, [1, 2], 1),
        (30, [1, 2], 1),
        (31, [1e30, 2e30], 1),
        (32, [1, 2], 1),
        (32, None, 1),
        (None, [1, 2], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), *range(20, 25)]]
    actual = sorted(cluster_embeddings(create_test_df(spark, rows, COLUMNS)).collect())
    assert actual == [
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]
    assert cluster_embeddings(create_test_df(spark, [], COLUMNS)).collect() == []
