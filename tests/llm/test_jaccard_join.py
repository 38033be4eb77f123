import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    get_texts_by_id,
    apply_random_edits,
    create_test_df,
    edge_case_rows,
    random_text,
    build_shingles,
    reference_connected_components,
)
from zonewise.llm import jaccard_join
from zonewise.llm.inverted_index import InvertedIndex
from zonewise.llm.jaccard_join import cluster_near_duplicates
from zonewise.llm.scratch import ScratchTables
from zonewise.llm.signatures import Signatures, signature
from zonewise.operators.components import connected_components
from zonewise.sources.files import Folder
from zonewise.workspace import get_checkpoint_dir

SETS = st.sets(st.integers(-9, 9), min_size=1)


def brute_force_components(rows, width=5, threshold_pct=80):
    shingles = {
        doc_id: build_shingles(text, width)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    non_empty_ids = [doc_id for doc_id in shingles if shingles[doc_id]]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(non_empty_ids, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(SETS, min_size=1, max_size=30), SETS, st.integers(1, 100))
def test_inverted_index_search_matches_brute_force(sets, query, threshold_pct):
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    actual = list(
        index.similar(np.array(sorted(query)), threshold_pct, np.ones(len(sets), bool))
    )
    assert actual == [
        i
        for i, other in enumerate(sets)
        if 100 * len(query & other) >= threshold_pct * len(query | other)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(1, 300)), min_size=1, max_size=12
    ),
    st.integers(1, 100),
)
def test_signature_filter_has_no_false_negatives_at_any_length(spans, threshold_pct):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 340)
    sets = [hashes[start : start + size] for start, size in spans]
    indices = np.arange(len(spans))
    signatures = Signatures(list(map(signature, sets)), np.array(list(map(len, sets))))
    for query_idx, query in enumerate(map(set, sets)):
        similar = {
            i
            for i in range(query_idx)
            if 100 * len(query & set(sets[i]))
            >= threshold_pct * len(query | set(sets[i]))
        }
        assert (
            similar
            <= set(
                signatures.may_link(
                    indices, indices[[query_idx]], indices, threshold_pct
                )
            )
            <= set(range(query_idx))
        )


def test_boilerplate_documents_are_routed_only_to_shards_with_candidates(spark):
    rng = random.Random(2)
    paragraphs = [random_text(f"stock {i}", 20) for i in range(40)]
    documents = [rng.sample(paragraphs, 10) for _ in range(500)]
    documents += [
        [*document[:-1], rng.choice(paragraphs)] for document in documents[:100]
    ]
    rows = list(enumerate(map(" ".join, documents)))
    original_search = jaccard_join._search_abroad
    route_counts = []

    def search_spy(sets_df, routes_df, num_shards, threshold_pct):
        assert num_shards > 64
        route_counts.append(routes_df.count())
        return original_search(sets_df, routes_df, num_shards, threshold_pct)

    with patch.object(jaccard_join, "_search_abroad", search_spy):
        clusters_df = cluster_near_duplicates(
            create_test_df(spark, rows), shard_shingles=1200
        )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_components(rows)
    assert 0 < sum(route_counts) <= 120


def test_handles_edge_cases_large_cluster_and_exact_threshold(spark):
    base_text = random_text("base", 120)
    shared_prefix = random_text("line", 30)
    boundary_words = random_text("edge", 14).split()
    rows = edge_case_rows()
    rows += [(100 + i, apply_random_edits(base_text, i, i % 7)) for i in range(250)]
    rows += [(400 + i, f"{shared_prefix} {random_text(i, i)}") for i in range(40)]
    rows += [
        (20, " ".join(boundary_words)),
        (21, " ".join(boundary_words[:12])),
        (22, " ".join(boundary_words[3:])),
    ]
    actual = sorted(
        map(
            tuple,
            cluster_near_duplicates(
                create_test_df(spark, rows), shard_shingles=3000
            ).collect(),
        )
    )
    assert actual == brute_force_components(rows)
    assert {
        (1, 0, 1),
        (2, 0, 2),
        (5, 1, 4),
        (7, 1, 7),
        (9, 36, 8),
        (21, 8, 20),
        (22, 7, 22),
    } <= set(actual)


def test_near_threshold_matches_are_clustered_transitively_across_shards(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(f"w{word}" for word in rng.sample(range(26), 7)))
        for doc_id in range(500)
    ]
    clusters_df = cluster_near_duplicates(
        create_test_df(spark, rows), shingle_words=1, percent=55, shard_shingles=1500
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_components(
        rows, 1, 55
    )


def test_connected_components_of_random_path_and_scratch_table_cleanup(spark):
    nodes = random.Random(1).sample(range(100), 40)
    edges = [*zip(nodes[:30], nodes[1:30]), *((nodes[35], node) for node in nodes[30:])]
    with ScratchTables(spark) as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "x long, y long"), scratch.table
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert not Folder(spark, get_checkpoint_dir(spark)).glob("scratch-*")
