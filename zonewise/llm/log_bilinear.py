"""A log-bilinear trigram language model (Mnih and Hinton, 2007; Mnih and Teh, 2012).

The softmax is class-factored: it predicts a class and then a word within it. Both levels are trained by
noise-contrastive estimation (NCE; Baltescu and Blunsom, 2015).
"""

from __future__ import annotations

import numpy as np

from zonewise.llm.network import sigmoid

_LEARNING_RATE = 0.15
_RUNS_PER_STEP = 64
# A run is a group of _SHARING examples of one class that share _NOISE noise classes and _NOISE noise words.
_SHARING, _NOISE = 16, 8
_LOGITS_PER_BATCH = 2**16
_CONTEXTS_PER_BATCH = 2**12


class LogBilinear:
    """Predicts the next word's embedding as the sum of the context embeddings, each multiplied by a position matrix.

    Word ids are ordered by ``classes``. A context word's embedding is added to the embedding of its
    entry in ``features``, which lets rare words share parameters with similar ones. The logit of a class, or of a word
    in its class, is the dot product of its output embedding and the prediction, plus the log of its share of
    ``masses``. An untrained model therefore predicts the unigram distribution in every context.

    All parameters are rows of ``vectors``, and ``squares`` holds AdaGrad's sum of squared gradients for each row.
    """

    def __init__(
        self,
        masses: np.ndarray,
        classes: np.ndarray,
        features: np.ndarray,
        dimensions: int,
    ):
        if dimensions < 2 or dimensions % 2:
            raise ValueError("dimensions must be positive and even")
        class_masses = np.bincount(classes, masses)
        self.classes = classes.astype(np.int16)
        self.features = features.astype(np.int32)
        self.class_biases = np.log(class_masses / masses.sum()).astype(np.float32)
        self.word_biases = np.log(masses / class_masses[classes]).astype(np.float32)
        self._class_starts = np.searchsorted(classes, np.arange(len(class_masses) + 1))
        self._mass_before = np.append(0, np.cumsum(masses))

        # Row offsets of the parameter blocks that follow the input word embeddings.
        offsets = np.cumsum(
            [len(masses), features.max() + 1, len(masses), len(class_masses)]
        ).tolist()
        self.feature_rows, self.word_rows, self.class_rows, self.position_rows = offsets
        self.vectors = np.zeros(
            (self.position_rows + 2 * dimensions, dimensions), np.float32
        )
        self.vectors[: self.word_rows] = np.random.default_rng(0).normal(
            0, 0.1, (self.word_rows, dimensions)
        )
        self.vectors[self.position_rows :] = np.tile(np.eye(dimensions), (2, 1))
        # Initialise the AdaGrad accumulators above zero to damp the first updates to a rare word.
        # Every example updates the position matrices, so their accumulators start higher.
        self.squares = np.repeat(
            np.float32([1, 10_000]), [self.position_rows, 2 * dimensions]
        )

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one shuffled epoch of NCE on rows of two context words and a target."""
        runs = self._runs(self.classes[trigrams[:, 2]], rng)
        sampled_rows = self._rivals(self.classes[trigrams[runs[:, 0], 2]], rng)
        # Write each row back as one opaque item, which is much faster than element-wise assignment.
        row_dtype = f"V{self.vectors.strides[0]}"
        mean_weights = np.full_like(self.vectors[0], 1 / self.vectors.shape[1])
        for start in range(0, len(runs), _RUNS_PER_STEP):
            batch = slice(start, start + _RUNS_PER_STEP)
            rows, gradient = self.gradient(
                trigrams.take(runs[batch], axis=0),
                runs[batch] >= 0,
                sampled_rows[batch],
            )
            self.squares[rows] = squares = (
                self.squares.take(rows) + gradient**2 @ mean_weights
            )
            gradient *= (_LEARNING_RATE / np.sqrt(squares))[:, None]
            self.vectors.view(row_dtype).put(
                rows, (self.vectors.take(rows, axis=0) - gradient).view(row_dtype)
            )

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log of each target's normalised probability given its context."""
        order = np.argsort(self.classes[trigrams[:, 2]], kind="stable")
        trigrams = trigrams.take(order, axis=0)
        log_probs = np.empty(len(order))
        bounds = np.searchsorted(
            self.classes[trigrams[:, 2]], np.arange(len(self._class_starts))
        )
        # Append the biases as an extra column so that one matrix product gives all the logits.
        class_weights = np.column_stack(
            [self.vectors[self.class_rows : self.position_rows], self.class_biases]
        )
        word_weights = np.column_stack(
            [self.vectors[self.word_rows : self.class_rows], self.word_biases]
        )
        input_embeddings = self.vectors[: self.feature_rows] + self.vectors.take(
            self.feature_rows + self.features, axis=0
        )
        for class_id in np.flatnonzero(np.diff(bounds)):
            word_start, word_end = self._class_starts[class_id : class_id + 2]
            for start in range(
                bounds[class_id], bounds[class_id + 1], _CONTEXTS_PER_BATCH
            ):
                batch = trigrams[
                    start : min(start + _CONTEXTS_PER_BATCH, bounds[class_id + 1])
                ]
                predicted = np.ones((len(batch), class_weights.shape[1]), np.float32)
                contexts = input_embeddings.take(batch[:, :2], axis=0).reshape(
                    len(batch), -1
                )
                predicted[:, :-1] = contexts @ self.vectors[self.position_rows :]
                batch_log_probs = _log_softmax(
                    predicted, class_weights, np.full(len(batch), class_id)
                )
                if word_end - word_start > 1:
                    batch_log_probs += _log_softmax(
                        predicted,
                        word_weights[word_start:word_end],
                        batch[:, 2] - word_start,
                    )
                log_probs[order[start : start + len(batch)]] = batch_log_probs
        return log_probs

    def gradient(
        self, examples: np.ndarray, valid_mask: np.ndarray, sampled_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameter rows used by a batch of runs, and the gradient of the NCE loss for those rows.

        For each run, ``sampled_rows`` holds the output row of its true class followed by those of its noise samples.
        """
        position_weights = self.vectors[self.position_rows :]
        noise_log_odds = float(np.log(_NOISE))
        context_words = examples[..., :2].astype(np.intp).ravel()
        input_rows = np.stack(
            [context_words, self.feature_rows + self.features.take(context_words)]
        )
        contexts = np.add(*self.vectors.take(input_rows, axis=0)).reshape(
            valid_mask.size, -1
        )
        predicted = (contexts @ position_weights).reshape(*valid_mask.shape, -1)
        target_rows = self.word_rows + examples[..., 2]
        target_vectors = self.vectors.take(target_rows, axis=0)
        sampled_vectors = self.vectors.take(sampled_rows, axis=0)
        target_errors = (
            valid_mask
            * (
                sigmoid(
                    np.einsum("rij,rij->ri", predicted, target_vectors) - noise_log_odds
                )
                - 1
            )
        )[..., None]
        sampled_errors = sigmoid(predicted @ sampled_vectors.mT - noise_log_odds)
        sampled_errors[..., 0] -= 1
        sampled_errors[~valid_mask] = 0

        prediction_grad = (
            target_errors * target_vectors + sampled_errors @ sampled_vectors
        ).reshape(len(contexts), -1)
        context_grad = prediction_grad @ position_weights.T
        rows = (
            input_rows,
            target_rows,
            sampled_rows,
            np.arange(self.position_rows, len(self.vectors)),
        )
        grads = (
            context_grad,
            context_grad,
            target_errors * predicted,
            sampled_errors.mT @ predicted,
            contexts.T @ prediction_grad,
        )
        return self._summed(
            np.concatenate(rows, axis=None), np.concatenate(grads, axis=None)
        )

    def _summed(
        self, rows: np.ndarray, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        dimensions = self.vectors.shape[1]
        slots = np.empty(len(self.vectors), np.intp)
        slots[rows] = np.arange(len(rows))
        unique_rows = rows[slots[rows] == np.arange(len(rows))]
        slots[unique_rows] = np.arange(len(unique_rows))
        # View the gradients as complex numbers to scatter-add two values at a time.
        pairs = grads.view(np.result_type(grads, 1j))
        sums = np.zeros(len(unique_rows) * dimensions // 2, pairs.dtype)
        np.add.at(
            sums,
            np.arange(len(sums))
            .reshape(len(unique_rows), -1)
            .take(slots[rows], axis=0)
            .ravel(),
            pairs,
        )
        return unique_rows, sums.view(grads.dtype).reshape(-1, dimensions)

    @staticmethod
    def _runs(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Group example indices into shuffled single-class runs. The last run of each class is padded with -1."""
        shuffled = rng.permutation(len(classes))
        counts = np.bincount(classes)
        by_class = shuffled[np.argsort(classes[shuffled], kind="stable")]
        runs = np.insert(
            by_class, np.repeat(np.cumsum(counts), -counts % _SHARING), -1
        ).reshape(-1, _SHARING)
        return runs[rng.permutation(len(runs))]

    def _rivals(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the output rows of each run's true class, noise classes and noise words.

        Noise is sampled in proportion to mass, so that its log-probability cancels the bias.
        """

        def sample_words(
            low: np.ndarray | float, high: np.ndarray | float
        ) -> np.ndarray:
            samples = rng.uniform(low, high, (len(classes), _NOISE))
            return np.searchsorted(self._mass_before[:-1], samples, "right") - 1

        bounds, classes = self._mass_before[self._class_starts, None], classes.astype(
            np.intp
        )
        candidate_classes = np.column_stack(
            [classes, self.classes[sample_words(0, bounds[-1])]]
        )
        noise_words = sample_words(bounds[classes], bounds[classes + 1])
        return np.hstack(
            [self.class_rows + candidate_classes, self.word_rows + noise_words]
        )


def _log_softmax(
    predicted: np.ndarray, output_weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each prediction's target under a softmax over ``output_weights``."""
    normalisers = np.empty(len(predicted), np.float32)
    batch_size = max(1, _LOGITS_PER_BATCH // len(output_weights))
    ones = np.ones(len(output_weights), np.float32)
    with np.errstate(over="ignore", divide="ignore"):
        for start in range(0, len(predicted), batch_size):
            logits = predicted[start : start + batch_size] @ output_weights.T
            normalisers[start : start + batch_size] = np.exp(logits, out=logits) @ ones
        normalisers = np.log(normalisers)
    # Training keeps the sums near one, so the slower, numerically stable log-sum-exp is rarely needed.
    for row in np.flatnonzero(~np.isfinite(normalisers)):
        normalisers[row] = np.logaddexp.reduce(output_weights @ predicted[row])
    return (
        np.einsum("ij,ij->i", predicted, output_weights.take(targets, axis=0))
        - normalisers
    )
