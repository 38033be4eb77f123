import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    get_texts_by_id,
    apply_random_edits,
    create_test_df,
    edge_case_rows,
    random_text,
    split_words,
)
from zonewise.llm.difference_cover import suffix_array
from zonewise.llm.suffix_arrays import remove_repeated_bytes
from zonewise.llm.suffix_trees import remove_repeated_words


def repetitive_rows():
    """Return edge cases, near-duplicates, texts sharing a phrase (about a third), and texts over a two-letter alphabet."""
    base = random_text("base", 200)
    phrase = random_text("phrase", 16)
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (100 + i, apply_random_edits(base, i, i % 5)) for i in range(30)
    ]
    rows += [
        (200 + i, f"{random_text(i, 20)} {phrase} {random_text(f'{i}b', 20)}")
        for i in range(60)
    ]
    rows += [(300 + i, " ".join(rng.choices("ab", k=i * 3))) for i in range(40)]
    passage = random_text("inner", 40)
    return rows + [
        (400, f"{passage} and {passage} or {passage}"),
        (401, f"{passage} {passage}"),
        (402, passage[:99]),
    ]


def mask_to_spans(mask):
    return [(run.start(), len(run[0])) for run in re.finditer(b"\x01+", bytes(mask))]


@settings(max_examples=500, deadline=None)
@given(
    st.one_of(
        *(
            st.lists(st.integers(1, max_symbol), max_size=90)
            for max_symbol in (1, 2, 3, 2**31 - 1)
        )
    )
)
def test_suffix_array_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int32)).tolist() == expected


@pytest.mark.parametrize("width, group", [(13, 2000), (3, 300)])
def test_repeated_words_match_brute_force(spark, width, group):
    rows = repetitive_rows()
    seen = set()
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_mask = bytearray(len(words))
        for start in (i for i, window in enumerate(windows) if window in seen):
            removed_mask[start : start + width] = b"\x01" * width
        seen.update(windows)
        kept_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(words),
                sum(removed_mask),
                mask_to_spans(removed_mask),
                kept_text,
            )
        )
    result_df = remove_repeated_words(
        create_test_df(spark, rows), window_words=width, group_suffixes=group
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("width, shard", [(100, 5000), (9, 2**19)])
def test_repeated_bytes_match_brute_force(spark, width, shard):
    rows = repetitive_rows()
    seen = set()
    expected = []
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\x01" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        mask_iter = iter(removed_mask)
        kept_text = "".join(
            char for char in text if not any([next(mask_iter) for _ in char.encode()])
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                mask_to_spans(removed_mask),
                kept_bytes,
                kept_text,
            )
        )
    result_df = remove_repeated_bytes(
        create_test_df(spark, rows), window_bytes=width, shard_bytes=shard
    )
    assert sorted(result_df.collect()) == expected


def test_repeat_removal_handles_empty_input(spark):
    assert remove_repeated_words(create_test_df(spark, [])).collect() == []
    assert remove_repeated_bytes(create_test_df(spark, [])).collect() == []
