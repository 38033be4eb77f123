"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import numpy as np

_HIDDEN_UNITS = 32
_STEPS, _MINIBATCH, _STEP_SIZE = 1500, 256, 0.01
# Weight decay is a Gaussian prior with this precision, plus a floor to avoid fitting label noise in large samples.
_PRIOR_PRECISION, _LEAST_DECAY = 4.0, 0.002
_MIN_SCALE = 0.01
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


class CalibratedMLP:
    """A binary classifier with standardised features, one tanh hidden layer and a temperature-scaled logit.

    One fifth of the examples is held out to fit the temperature. Unless both classes are present, the model
    predicts the smoothed label mean for every input, which is 0.5 for an empty training set.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        num_features = features.shape[1]
        rng = np.random.default_rng(0)
        self._mean = np.zeros(num_features)
        self._scale = np.ones(num_features)
        self.temperature = 1.0
        prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        w1 = rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS))
        self._parameters = [
            w1,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.array([prior_logit]),
        ]
        if len(np.unique(labels)) > 1:
            self._mean = features.mean(axis=0)
            self._scale = features.std(axis=0) + _MIN_SCALE
            holdout_mask = np.zeros(len(labels), bool)
            holdout_mask[
                np.argsort(labels, kind="stable")[
                    _CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS
                ]
            ] = True
            self._fit(features[~holdout_mask], labels[~holdout_mask], rng)
            self._calibrate(features[holdout_mask], labels[holdout_mask])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for a single feature vector or a batch."""
        return sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self._parameters
        inputs = (features - self._mean) / self._scale
        hidden = np.tanh(inputs @ w1 + b1)
        return inputs, hidden, hidden @ w2 + b2[0]

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
        w1, _, w2, _ = self._parameters
        weight_decay = _PRIOR_PRECISION / len(labels) + _LEAST_DECAY
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self._parameters
        ]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_MINIBATCH)
            inputs, hidden, logits = self._layers(features[batch_indices])
            d_logits = (sigmoid(logits) - labels[batch_indices]) / _MINIBATCH
            d_hidden = np.outer(d_logits, w2) * (1 - hidden**2)
            gradients = (
                inputs.T @ d_hidden + weight_decay * w1,
                d_hidden.sum(0),
                d_logits @ hidden + weight_decay * w2,
                d_logits.sum(),
            )
            for param, gradient, (first_moment, second_moment) in zip(
                self._parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                param -= _STEP_SIZE * (1 - step / _STEPS) * update

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Select the MAP temperature by grid search. A log-normal prior keeps it near one for small samples."""
        logits = self._layers(features)[-1] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - labels * logits).sum(axis=1) + 2 * np.log(
            _TEMPERATURES
        ) ** 2
        self.temperature = float(_TEMPERATURES[losses.argmin()])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
