import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import sample_data_dir, split_words
from zonewise.definitions import build_definition_sql
from zonewise.llm import queries
from zonewise.llm.corpus import read_table


@pytest.mark.parametrize("name", ["near_duplicate_documents", "repeated_word_removal"])
def test_query_matches_sql_definition(spark, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data_dir()}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(build_definition_sql(name))
    result_df = getattr(queries, name)(spark, sample_data_dir())
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_repeated_byte_removal_reports_counts_spans_and_digest(spark):
    seen, expected = set(), []
    for row in sorted(
        read_table(spark, sample_data_dir("sf0.001"), "documents").collect()
    ):
        data = (row.text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                removed_mask[start : start + 100] = b"\x01" * 100
            seen.add(data[start : start + 100])
        kept_hash = hashlib.sha256(
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            )
        )
        expected.append(
            (
                row.doc_id,
                len(data),
                sum(removed_mask),
                len(re.findall(b"\x01+", removed_mask)),
                kept_hash.hexdigest(),
            )
        )
    result_df = queries.repeated_byte_removal(spark, sample_data_dir("sf0.001"))
    assert (
        sorted(
            result_df.select(
                "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
            ).collect()
        )
        == expected
    )


def test_source_mix_approximates_per_source_targets(spark):
    documents = {
        row.doc_id: row
        for row in read_table(spark, sample_data_dir(), "documents").collect()
    }
    mix_rows = queries.source_mix(spark, sample_data_dir()).collect()
    sampled_words = Counter()
    targets = {}
    for row in mix_rows:
        document = documents.pop(row.doc_id)
        assert row.size == len(split_words(document.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[document.source] += row.taken
        targets[document.source] = row.target
    assert not documents and dict(sampled_words) == pytest.approx(targets, rel=0.02)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in mix_rows)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    scores = queries.language_model_scores(spark, sample_data_dir()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.2
    )


def test_quality_classifier_predicts_held_out_labels(spark):
    labels_df = read_table(spark, sample_data_dir("sf0.1"), "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_data_dir("sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy, majority_baseline = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(quality)"
    ).first()
    assert accuracy > 0.95 > majority_baseline


def test_page_texts_extracts_article_blocks(spark):
    texts_by_page_id = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_data_dir()).collect()
    }
    for page in read_table(spark, sample_data_dir(), "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert texts_by_page_id[page.page_id] == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
