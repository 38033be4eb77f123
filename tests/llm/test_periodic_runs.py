import hashlib
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_test_df, edge_case_rows, random_text, split_words
from zonewise.llm.maximal_pairs import find_gapless_maximal_pairs, find_runs
from zonewise.llm.periodic_runs import collapse_runs, summarize_runs

REPEATED_UNITS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 5)
)
SEQUENCES = st.lists(REPEATED_UNITS, max_size=6).map(
    lambda repeats: [symbol for unit, n in repeats for symbol in unit * n]
)


def reference_runs(words, min_length=12):
    """Find periodic runs by brute force, trying every period in ascending order."""
    words = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(words[:-period] == words[period:], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_length, 2 * period)
        ].tolist():
            runs.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for i, w in enumerate(words) if i not in dropped_positions
    )
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def numbered(sequence):
    return np.unique(np.array(sequence, int), return_inverse=True)[1]


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, st.integers(2, 13))
def test_pairs_and_runs_match_brute_force(sequence, min_length):
    expected_pairs = []
    for second in range(len(sequence)):
        for first in range(second):
            length = len(os.path.commonprefix([sequence[first:], sequence[second:]]))
            left_maximal = first == 0 or sequence[first - 1] != sequence[second - 1]
            if left_maximal and min_length - length <= second - first <= length:
                expected_pairs.append((first, second, length))
    assert sorted(find_gapless_maximal_pairs(numbered(sequence), min_length)) == sorted(
        expected_pairs
    )
    assert find_runs(numbered(sequence), min_length) == reference_runs(
        sequence, min_length
    )


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert find_runs(numbered(word), 12) == reference_runs(word)


def test_handles_long_sequences_with_quadratically_many_pairs():
    assert find_runs(np.zeros(100_000, int), 12) == [(0, 100_000, 1)]
    gapped_repeats = [symbol for i in range(15_000) for symbol in (*range(7), 7 + i)]
    assert find_runs(numbered(gapped_repeats), 12) == []


def test_returns_runs_and_collapsed_text(spark):
    rows = [(1, "Buy\tnow! " * 6 + "Buy later"), (2, "Ha " + "ha " * 11)]
    assert sorted(collapse_runs(create_test_df(spark, rows)).collect()) == [
        (1, 14, [(0, 13, 2)], "Buy now! later"),
        (2, 12, [], "Ha" + " ha" * 11),
    ]


def test_handles_edge_cases_ties_and_empty_input(spark):
    rng = random.Random(0)
    rows = [(doc_id, text and text[:20_000]) for doc_id, text in edge_case_rows()]
    rows += [(20, "a " * 12 + "b c " * 6), (21, f"{random_text(0, 900)} " * 3)]
    rows += [(30 + n, " ".join(rng.choices(["é", "É"], k=300))) for n in range(20)]
    summary_df = summarize_runs(collapse_runs(create_test_df(spark, rows)))
    assert [dtype for _, dtype in summary_df.dtypes] == ["bigint"] * 6 + ["string"] * 2
    expected = [reference_summary(doc_id, split_words(text)) for doc_id, text in rows]
    assert sorted(map(tuple, summary_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert collapse_runs(create_test_df(spark, [])).collect() == []


def test_very_long_text_is_not_truncated(spark):
    repeated_text = random_text("half", 150_000)
    [row] = collapse_runs(
        create_test_df(spark, [(1, f"{repeated_text}\n{repeated_text} end")])
    ).collect()
    assert row == (1, 300_001, [(0, 300_000, 150_000)], f"{repeated_text} end")
