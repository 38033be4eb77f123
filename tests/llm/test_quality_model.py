"""Check the quality classifier's components against naive implementations and numerical gradients."""

import numpy as np

from tests.llm.corpora import create_test_df, random_text
from zonewise.llm import network, random_indexing
from zonewise.llm.network import CalibratedMLP
from zonewise.llm.random_indexing import learn_word_vectors, pool_text_features
from zonewise.llm.text import word_hashes


def table_rows(word):
    return random_indexing._embedding_indices(
        word.encode(), word_hashes([word.encode()])
    )[0]


def test_word_vectors_and_pooled_features_match_naive_implementation(spark):
    texts = [random_text(seed, 5 * seed) for seed in range(12)] + [
        "a b c a b c a",
        "alone",
        None,
    ]
    num_rows = random_indexing._ROWS
    num_dims = random_indexing._DIMENSIONS
    rng = np.random.default_rng(0)
    shape = (random_indexing._SIGNS, num_rows)
    index_vectors = np.zeros((num_rows, num_dims))
    context_sums = np.zeros((num_rows, num_dims))
    for positions, signs in zip(
        rng.integers(num_dims, size=shape), rng.choice([-1, 1], shape)
    ):
        index_vectors[np.arange(num_rows), positions] += signs
    for words in (text.split() for text in texts if text):
        for left, right in zip(map(table_rows, words), map(table_rows, words[1:])):
            context_sums[left] += index_vectors[right]
            context_sums[right] += index_vectors[left]
    expected = context_sums / np.maximum(
        1, np.linalg.norm(context_sums, axis=1, keepdims=True)
    )

    vectors = learn_word_vectors(
        create_test_df(spark, list(enumerate(texts))).repartition(3)
    )
    assert np.allclose(vectors, expected, atol=1e-6)
    mean = np.mean(
        [expected[table_rows(word)] for word in "a b c a b c a".split()], axis=0
    )
    assert np.allclose(
        pool_text_features(b"a b c a b c a", vectors),
        [*mean.ravel(), 4 / 7, 2 / 7, np.log(8)],
        atol=1e-6,
    )


def test_training_converges_to_near_zero_numerical_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = CalibratedMLP(features[:0], labels[:0])
    weight_decay = network._PRIOR_PRECISION / len(labels) + network._LEAST_DECAY

    def loss():
        w1, _, w2, _ = model._parameters
        scores = model.probabilities(features)
        return -np.log(
            np.where(labels, scores, 1 - scores)
        ).mean() + weight_decay / 2 * ((w1**2).sum() + (w2**2).sum())

    def numerical_gradient(step=1e-6):
        for param in model._parameters:
            for index in np.ndindex(param.shape):
                base_loss = loss()
                param[index] += step
                yield (loss() - base_loss) / step
                param[index] -= step

    features += 1.5 * labels[:, None]
    initial_grad_norm = np.linalg.norm(list(numerical_gradient()))
    model._fit(features, labels, rng)
    assert np.linalg.norm(list(numerical_gradient())) < 0.02 * initial_grad_norm
