import numpy as np
import pytest

from tests.llm.corpora import create_test_df, edge_case_rows, random_text
from zonewise.llm import random_indexing
from zonewise.llm.network import CalibratedMLP, sigmoid
from zonewise.llm.quality import QualityClassifier
from zonewise.llm.text import word_hashes

LABELS_SCHEMA = "doc_id long, quality int"


def test_mlp_is_calibrated_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9000, 4))
    true_probs = sigmoid(3 * np.abs(features[:, 0]) - 2 + features[:, 1])
    model = CalibratedMLP(
        features[:6000], (rng.random(6000) < true_probs[:6000]).astype(float)
    )
    assert (
        np.abs(model.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.04
    )


def test_context_vector_is_sum_of_neighbour_contributions():
    [[row_index, _]] = random_indexing._embedding_indices(
        b"river", word_hashes([b"river"])
    )

    def context_vector(*texts):
        return random_indexing._sum_context_vectors([list(texts)])[row_index]

    assert (
        0 < np.abs(context_vector(b"the river")).sum() <= 2
        and not context_vector(b"river", b"the bank").any()
    )
    expected = (
        2 * context_vector(b"the river")
        + context_vector(b"river rose")
        + context_vector(b"river wide")
    )
    assert (
        context_vector(b"the river rose fast", b"a wide river the end") == expected
    ).all()


def test_classifier_rejects_unseen_junk_and_scores_edge_case_rows(spark):
    # Odd-numbered ids contain synthetic, deliberately corrupted text.
    rows = [
        (doc_id, random_text(doc_id, 80, 50).replace(" ", "$$ " if doc_id % 2 else " "))
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(100, 300)] + [
        (100, 1),
        (101, None),
        (102, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = create_test_df(spark, rows + edge_case_rows())
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=150
    )
    scores = classifier.score(docs_df).collect()
    assert len(scores) == len(rows + edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    rows_by_id = {row.doc_id: row for row in scores}
    assert [rows_by_id[doc_id].predicted for doc_id in range(300, 400)] == [1, 0] * 50
    assert (
        rows_by_id[1].score == rows_by_id[2].score == rows_by_id[3].score
        and rows_by_id[8].score == rows_by_id[None].score
    )


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_empty_or_single_class_labels_fall_back_to_smoothed_mean(spark, marks, score):
    docs_df = create_test_df(spark, [(1, "some words"), (2, None), (3, "others")])
    classifier = QualityClassifier.fit(
        docs_df, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    scores = [row.score for row in classifier.score(docs_df).collect()]
    assert scores == pytest.approx([score] * 3)
    assert [
        row.predicted
        for row in classifier.score(docs_df, threshold=scores[0]).collect()
    ] == [1] * 3
    assert classifier.score(create_test_df(spark, [])).collect() == []
