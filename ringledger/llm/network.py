"""A two-layer MLP for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 2e-3
_INPUT_NOISE = 0.3
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(1 / 8, 8, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a logit divided by ``temperature``.

    Inputs are clipped to the training range, ``lowest`` to ``highest``. ReLUs extrapolate without bound
    outside it, so a single outlier feature, such as an extreme length, would dominate the prediction.
    """

    lowest: np.ndarray
    highest: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return (np.clip(features, self.lowest, self.highest) - self.centre) / self.scale

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self.standardised(features))[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.parameters
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy on standardised inputs, including weight decay."""
        hidden_weights, _, output_weights, _ = self.parameters
        hidden, logits = self._forward(inputs)
        output_grad = (_sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            output_grad @ hidden + _WEIGHT_DECAY * output_weights,
            output_grad.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises the cross-entropy of ``logits``.

    Labels are smoothed towards 0.5, as in Platt scaling, so that a small calibration set with no
    errors does not make the model overconfident.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda t: np.sum(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    steps: int,
    seed: int,
    feature_weights: np.ndarray | float = 1,
) -> MLPClassifier:
    """Train with Adam on 80% of the rows and calibrate the temperature on the remaining 20%.

    Each feature is scaled so that its standard deviation equals its entry in ``feature_weights``.

    With fewer than two distinct labels, training is skipped. The model then predicts the smoothed
    label mean for every input, which is 0.5 if there are no labels.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    prior_log_odds = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    parameters = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        prior_log_odds,
    ]
    network = MLPClassifier(
        *np.zeros((3, num_features)), np.ones(num_features), parameters
    )
    if len(np.unique(labels)) < 2:
        return network

    calibration_idx = np.arange(
        _CALIBRATION_STRIDE - 1, len(labels), _CALIBRATION_STRIDE
    )
    train_idx = np.delete(np.arange(len(labels)), calibration_idx)
    for column in range(num_features):
        values = features[train_idx, column].astype(np.float64)
        network.lowest[column], network.highest[column] = values.min(), values.max()
        network.centre[column], network.scale[column] = (
            values.mean(),
            values.std() + 1e-3,
        )
    network.scale /= feature_weights
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.choice(train_idx, _BATCH_SIZE)
        noisy_inputs = network.standardised(features[batch_idx]) + rng.normal(
            0, _INPUT_NOISE, (_BATCH_SIZE, num_features)
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - _SCALE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        gradients = network.gradients(noisy_inputs, labels[batch_idx])
        for param, gradient, first_moment, second_moment in zip(
            network.parameters, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    if len(np.unique(labels[calibration_idx])) > 1:
        batches = np.array_split(
            calibration_idx, 1 + len(calibration_idx) // _BATCH_SIZE
        )
        logits = np.concatenate(
            [network.logits(features[batch_idx]) for batch_idx in batches]
        )
        network.temperature = fit_temperature(logits, labels[calibration_idx])
    return network
