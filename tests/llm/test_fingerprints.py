import statistics

import pytest
from pyspark.sql.functions import collect_list

from tests.llm.corpora import (
    apply_random_edits,
    create_test_df,
    edge_case_rows,
    random_text,
    build_shingles,
)
from zonewise.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge,
    merge_sketches,
    estimate_jaccard,
    sketch,
)


def compute_similarities(spark, pairs):
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    return sketches_df.select(
        estimate_jaccard(sketches_df.a, sketches_df.b),
        estimate_containment(sketches_df.a, sketches_df.b),
    ).collect()


def test_edge_case_rows_are_sketched_and_equal_texts_share_a_fingerprint(spark):
    actual = fingerprint_documents(create_test_df(spark, edge_case_rows())).collect()
    assert len(actual) == len(edge_case_rows())
    by_id = {row.doc_id: row for row in actual}
    assert by_id[1][1:] == by_id[2][1:] == by_id[3][1:] == ([], "", 0)
    assert by_id[8].fingerprint == by_id[9].fingerprint == by_id[None].fingerprint
    assert (
        by_id[4].fingerprint
        == by_id[5].fingerprint
        != by_id[6].fingerprint
        != by_id[7].fingerprint
    )
    assert (by_id[8].n_shingles, by_id[11].n_shingles, len(by_id[14].fingerprint)) == (
        36,
        1,
        64 * 16,
    )
    assert by_id[14].n_shingles == pytest.approx(60_000, rel=0.4)
    assert fingerprint_documents(create_test_df(spark, [])).collect() == []


def test_small_sets_are_compared_exactly(spark):
    pairs = [
        ("a b c d e f", "A b c d e f g h"),
        (None, ""),
        ("", "word"),
        ("word", None),
    ]
    assert compute_similarities(spark, pairs) == [(0.5, 1), (1, 1), (0, 1), (0, 0)]


def test_estimates_are_accurate_and_unbiased(spark):
    pairs = [
        (
            random_text(seed, 900),
            f"{apply_random_edits(random_text(seed, 900), seed, 2 * seed)} {random_text('x', seed)}",
        )
        for seed in range(99)
    ]
    shingle_sets = [(build_shingles(a), build_shingles(b)) for a, b in pairs]
    exact_similarities = [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]
    for estimates, exact_values in zip(
        zip(*compute_similarities(spark, pairs)), zip(*exact_similarities)
    ):
        errors = [estimate - exact for estimate, exact in zip(estimates, exact_values)]
        assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < 0.07


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = random_text(0, 1000).split()
    rows = [
        (1, " ".join(words[:604])),
        (1, " ".join(words[600:])),
        (1, ""),
        (2, " ".join(words)),
        (None, None),
    ]
    sketches_df = fingerprint_documents(create_test_df(spark, rows))
    merged = dict(merge_sketches(sketches_df, "doc_id").collect())
    assert merged[1] == merged[2] and len(merged[2]) == 64 and merged[None] == []
    halves_df = sketches_df.filter("doc_id = 1 AND n_shingles > 0").agg(
        collect_list("sketch").alias("both")
    )
    assert (
        halves_df.select(merge(halves_df.both[0], halves_df.both[1])).first()[0]
        == merged[2]
    )
