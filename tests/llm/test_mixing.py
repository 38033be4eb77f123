import math
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import create_test_df, edge_case_rows, split_words
from zonewise.llm.mixing import mix_sources, plan_mix

COLUMNS = (("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string()))


def reference_targets(sizes, weights):
    """Allocate 150% of the total word count by iterative water-filling, capping each source at twice its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if words_per_weight * source_weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * source_weights[source] for source in uncapped
            }
        capped |= newly_capped


def test_sources_meet_targets_with_exponentially_tilted_sampling_rates(spark):
    doc_counts = {
        "": 40,
        "Z": 300,
        "a": 3000,
        "é": 30,
        "\uffff": 900,
        "😀": 500,
        None: 1200,
    }
    rows = [(doc_id, text, "a") for doc_id, text in edge_case_rows()]
    for source, count in doc_counts.items():
        rows += [
            (100 + len(rows) + i, "w w\t" * (1 + i * 37 % 200), source)
            for i in range(count)
        ]
    documents_df = create_test_df(spark, rows, COLUMNS)
    plan_df = plan_mix(documents_df, (5, 2, 1), volume=1.5)
    assert not any(
        name in plan_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Arrow")
    )

    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
        assert row.size == len(split_words(row.document.text))
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and row.copies <= 2
        )
        assert row.size or row.copies == 1
    assert sum(map(len, rows_by_source.values())) == len(rows)
    targets = reference_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        },
        (5, 2, 1),
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            targets[source], abs=1
        )
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], rel=0.002
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    repartitioned_rows = (
        plan_mix(documents_df.repartition(5), (5, 2, 1), volume=1.5)
        .selectExpr("doc_id", "size * copies")
        .collect()
    )
    assert set(repartitioned_rows) == {
        (row.doc_id, row.size * row.copies)
        for source_rows in rows_by_source.values()
        for row in source_rows
    }


def test_source_without_words_has_zero_target(spark):
    rows = [(1, None, "blank"), (2, "one two", "other"), (3, "three four", "other")]
    totals_df = (
        plan_mix(create_test_df(spark, rows, COLUMNS), (5, 2, 1), volume=1.5)
        .groupBy("source", "target")
        .sum("copies")
    )
    assert sorted(totals_df.collect()) == [("blank", 0, 1), ("other", 6, 3)]


def test_swaps_small_documents_for_a_large_one_to_meet_target(spark):
    sizes = [10] * 80 + [1000] * 3
    rows = [(doc_id, "w " * size, "only") for doc_id, size in enumerate(sizes)]
    # All small documents plus one large one are 400 words short, so the target needs two large ones and fewer small ones.
    plan_df = plan_mix(
        create_test_df(spark, rows, COLUMNS), [1], volume=2200 / sum(sizes)
    )
    assert sum(row.size * row.copies for row in plan_df.collect()) == 2200


def test_sampling_is_order_independent_for_null_and_duplicate_ids(spark):
    rows = [
        (doc_id, f"text number {i}", str(doc_id))
        for doc_id in (None, 1)
        for i in range(200)
    ]
    forward, backward = (
        sorted(
            (row.source, row.text)
            for row in mix_sources(
                create_test_df(spark, input_rows, COLUMNS), [1], volume=0.5
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert len(forward) == 200
    assert forward == backward
