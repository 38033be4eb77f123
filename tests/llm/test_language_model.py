import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpora import (
    get_texts_by_id,
    split_lowercase_words,
    create_test_df,
    edge_case_rows,
    random_text,
)
from zonewise.llm import language_model
from zonewise.llm.language_model import score_documents
from zonewise.llm.log_bilinear import LogBilinear

HOLDOUT_CONDITION = "doc_id % 5 = 0"


def make_eight_word_model():
    return LogBilinear(
        np.ones(8), np.array([0, 1, 1, 1, 2, 2, 2, 2]), np.arange(8) % 3, 8
    )


def reference_prediction(model, context):
    vectors = [
        model.vectors[word] + model.vectors[model.feature_rows + model.features[word]]
        for word in context
    ]
    return np.concatenate(vectors).astype(float) @ model.vectors[model.position_rows :]


def reference_log_probability(model, first, second, word):
    predicted = reference_prediction(model, (first, second))
    word_class = model.classes[word]
    class_logits = (
        model.vectors[model.class_rows : model.position_rows] @ predicted
        + model.class_biases
    )
    word_logits = (
        model.vectors[model.word_rows : model.class_rows] @ predicted
        + model.word_biases
    )
    return (
        class_logits[word_class]
        - np.logaddexp.reduce(class_logits)
        + word_logits[word]
        - np.logaddexp.reduce(word_logits[model.classes == word_class])
    )


def test_training_learns_both_context_positions_and_stays_normalized():
    rng = np.random.default_rng(0)
    model = make_eight_word_model()
    contexts = rng.integers(8, size=(60_000, 2))
    trigrams = np.column_stack([contexts, contexts[:, 0] % 2 * 4 + contexts[:, 1] % 4])
    model.train(trigrams, rng)
    assert np.exp(model.log_probabilities(trigrams)).min() > 0.9
    all_trigrams = np.array(list(np.ndindex(8, 8, 8)))
    assert np.exp(model.log_probabilities(all_trigrams)).reshape(64, 8).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)
    model.vectors *= 5
    expected_with_large_logits = [
        reference_log_probability(model, *trigram) for trigram in all_trigrams
    ]
    assert model.log_probabilities(all_trigrams) == pytest.approx(
        expected_with_large_logits, rel=1e-4, abs=1e-2
    )


def test_gradient_matches_finite_difference_of_noise_contrastive_loss():
    rng = np.random.default_rng(0)
    model = make_eight_word_model()
    model.vectors = rng.normal(0, 0.3, model.vectors.shape)
    examples = rng.integers(8, size=(3, 16, 3))
    valid_mask = rng.random((3, 16)) < 0.8
    candidate_rows = rng.integers(model.word_rows, model.position_rows, (3, 17))

    def compute_loss():
        total = 0
        for group_idx, example_idx in np.argwhere(valid_mask):
            *context, word = examples[group_idx, example_idx]
            logits = model.vectors[
                [model.word_rows + word, *candidate_rows[group_idx]]
            ] @ reference_prediction(model, context) - np.log(8)
            total += (
                np.logaddexp(0, -logits[:2]).sum() + np.logaddexp(0, logits[2:]).sum()
            )
        return total

    (rows, gradient), initial_loss = (
        model.gradient(examples, valid_mask, candidate_rows),
        compute_loss(),
    )
    perturbation = rng.normal(0, 1e-7, model.vectors.shape)
    model.vectors += perturbation
    assert compute_loss() - initial_loss == pytest.approx(
        (gradient * perturbation[rows]).sum(), rel=1e-4
    )


def test_scores_match_reference_softmax_regardless_of_partitioning(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 20, 150)} {random_text(doc_id % 7, 20, 150)}")
        for doc_id in range(200)
    ]

    def compute_scores(num_partitions):
        documents_df = create_test_df(spark, rows).repartition(num_partitions)
        scores_df = score_documents(
            documents_df,
            expr(HOLDOUT_CONDITION),
            vector_words=280,
            merges=2,
            shard_tokens=1200,
        )
        return [row.score for row in sorted(scores_df.collect())]

    with (
        patch.object(language_model, "_FAN_IN", 2),
        patch.object(
            language_model, "_encode", wraps=language_model._encode
        ) as encode_spy,
        patch.object(
            language_model, "_train", wraps=language_model._train
        ) as train_spy,
    ):
        single_partition_scores = compute_scores(1)
        multi_partition_scores = compute_scores(16)
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-6)
    vocabulary = encode_spy.call_args.args[1]
    model = train_spy.call_args.args[0]
    assert len(vocabulary.masses) == 1 + 280 + 64
    for (_, text), score in zip(rows[:10], single_partition_scores):
        word_ids, counts = vocabulary.read(
            language_model._tokenize(pa.record_batch({"text": [text.encode()]}))[0]
        )
        padded = [word_ids[-1], word_ids[-1], *word_ids]
        log_probs = [
            reference_log_probability(model, *padded[i : i + 3])
            for i in range(len(word_ids))
        ]
        mass_fractions = (counts + 0.1) / vocabulary.masses[word_ids]
        assert score == pytest.approx(
            sum(log_probs) / math.log(10) + np.log10(mass_fractions).sum(), rel=1e-5
        )


def test_counts_and_unigram_score_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark,
):
    rows = edge_case_rows() + [(100 + i, random_text(i, 50, 9000)) for i in range(50)]
    tokens_by_id = {
        doc_id: [*split_lowercase_words(text), ""]
        for doc_id, text in get_texts_by_id(rows).items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % 5
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = score_documents(
        create_test_df(spark, rows), expr(HOLDOUT_CONDITION), broadcast_words=5000
    ).collect()
    assert sorted(row.doc_id for row in scores) == list(tokens_by_id)
    for row in scores:
        tokens = tokens_by_id[row.doc_id]
        assert row[1:5] == (
            row.doc_id % 5 == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row.score < 0
    score_by_id = {row.doc_id: row.score for row in scores}
    assert (score_by_id[1], score_by_id[4], score_by_id[8]) == pytest.approx(
        (score_by_id[3], score_by_id[5], score_by_id[9])
    )


def test_ordered_holdout_text_outscores_shuffled_text_and_unigram_baseline(spark):
    ordered_words = [f"w{i % 12}" for i in range(600)]
    rows = [(doc_id, " ".join(ordered_words)) for doc_id in range(100)]
    rows.append(
        (100, " ".join(random.Random(0).sample(ordered_words, len(ordered_words))))
    )
    scores = {
        row.doc_id: row
        for row in score_documents(
            create_test_df(spark, rows), expr(HOLDOUT_CONDITION)
        ).collect()
    }
    assert scores[0].base_score == pytest.approx(scores[100].base_score)
    assert scores[100].score < scores[0].base_score < 3 * scores[0].score


def test_handles_empty_training_set(spark):
    assert (
        score_documents(create_test_df(spark, []), lit(False), merges=1).collect() == []
    )
    [row] = score_documents(
        create_test_df(spark, [(1, "two words")]), lit(True), merges=1
    ).collect()
    assert row[2:] == pytest.approx((3, 0, 0, 0, -3 * math.log10(65)), abs=1e-5)
