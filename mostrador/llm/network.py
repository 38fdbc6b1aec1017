"""A two-layer neural network for binary classification, with calibrated probabilities.

Calibration uses temperature scaling fitted on held-out examples, as in
Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks" (2017).
"""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 48
TRAINING_STEPS = 3000
BATCH_SIZE = 256
LEARNING_RATE = 0.005
WEIGHT_DECAY = 0.003

# Every fifth example of each class is held out for a grid search over these temperatures.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.1, 20, 200)


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = HIDDEN_UNITS
) -> Network:
    """Train the weights with Adam, then fit the temperature. Examples must already be shuffled.

    If either class is missing, the network always predicts the smoothed positive rate, which is
    0.5 when there are no examples.
    """
    num_features = features.shape[1]
    num_positives = labels.sum()
    num_negatives = len(labels) - num_positives
    rng = np.random.default_rng(0)
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.log([(num_positives + 1) / (num_negatives + 1)]),
    ]
    if not num_positives or not num_negatives:
        return Network(np.zeros(num_features), np.ones(num_features), weights)

    network = Network(features.mean(0, float), features.std(0, float) + 0.01, weights)
    held_out = (
        np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % CALIBRATION_STRIDE
        == 0
    )
    _descend(
        weights,
        (features[~held_out] - network.centre) / network.scale,
        labels[~held_out],
        rng,
    )
    temperature = fit_temperature(network.logits(features[held_out]), labels[held_out])
    return network._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, so a perfectly classified calibration set does not
    push the probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(TEMPERATURES, key=log_loss))


def _descend(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = _compute_gradients(
            weights, inputs[batch_indices], labels[batch_indices]
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _compute_gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden, logits = _forward(weights, inputs)
    logit_grads = (_sigmoid(logits) - labels) / len(labels)
    hidden_grads = np.outer(logit_grads, weights[2]) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + WEIGHT_DECAY * weights[0],
        hidden_grads.sum(0),
        hidden.T @ logit_grads + WEIGHT_DECAY * weights[2],
        logit_grads.sum(keepdims=True),
    ]


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
