from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    create_test_df,
    edge_case_rows,
    random_text,
)
from zonewise.workspace import materialize

COLUMNS = (
    ("doc_id", pa.int64()),
    ("text", pa.string()),
    ("source", pa.string()),
    ("n_chars", pa.int64()),
)
PASSAGE = random_text("passage", 60)
CLEAN_DOCS = {doc_id: random_text(doc_id, 150) for doc_id in range(100, 200)}
# Synthetic, deliberately corrupted text.
JUNK_DOCS = {
    doc_id: random_text(doc_id, 150).replace(" ", "### ") for doc_id in range(200, 260)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: apply_random_edits(CLEAN_DOCS[101], 0, 1)}
SHARED_PASSAGE_DOCS = {
    310: f"{random_text('a', 99)}\n{PASSAGE}",
    311: f"{random_text('b', 99)} {PASSAGE}",
    312: PASSAGE,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*range(1, 15), *range(120, 240)]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "quality": [int(doc_id < 200) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_documents_and_preserves_schema(spark, folder):
    texts = [
        *edge_case_rows(),
        *(CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
    ]
    docs_df = create_test_df(
        spark,
        [(*row, ["a", "b", None][i % 3], None) for i, row in enumerate(texts)],
        COLUMNS,
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, _ = (
        {row.doc_id: row for row in rows} for rows in results
    )

    assert (
        filtered.keys()
        >= (CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).keys() | {None, 8}
        and not filtered.keys() & JUNK_DOCS.keys()
    )
    assert {
        doc_id
        for doc_id in filtered.keys() - deduplicated.keys()
        if doc_id is None or 100 <= doc_id < 400
    } == {None, *DUPLICATE_DOCS}
    assert len(deduplicated) == len(results[1])
    assert all(trimmed[doc_id].text == text for doc_id, text in CLEAN_DOCS.items())
    assert (trimmed[310].text, trimmed[311].text, 312 in trimmed) == (
        SHARED_PASSAGE_DOCS[310],
        f"{random_text('b', 99)} ",
        False,
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in trimmed.values()
    )
    assert all(
        row == trimmed[doc_id] and list(row[4:]) == CONFLICTING_COLUMNS
        for doc_id, row in mixed.items()
    )
    copy_counts = Counter(row.doc_id for row in results[3])
    assert max(copy_counts.values()) == 2
    assert (
        Counter(chunk.doc_id for chunk in results[4] if chunk.start == 0) == copy_counts
    )
    assert len(
        {(chunk.doc_id, chunk.copy, chunk.start) for chunk in results[4]}
    ) == len(results[4])


def test_pipeline_handles_empty_input(spark, folder):
    create_test_df(spark, [], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
