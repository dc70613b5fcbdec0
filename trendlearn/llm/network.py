"""A two-layer binary classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from trendlearn.models.storage import Storable

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 121)
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class Network(Storable):
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and one output."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits. A row's result is independent of its position in a batch."""
        inputs = (features - self.center) / self.spread
        hidden = np.einsum("ij,jk->ik", inputs, self.hidden_weights) + self.hidden_bias
        return (np.maximum(hidden, 0) * self.output_weights).sum(
            axis=1
        ) + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> Network:
    """Train on shuffled rows, holding out every fifth row for temperature calibration.

    With no training rows, the network always predicts a probability of 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    network = Network(
        center=np.zeros(num_features),
        spread=np.ones(num_features),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, units)),
        hidden_bias=np.zeros(units),
        output_weights=np.zeros(units),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return network
    std = features.std(axis=0, dtype=np.float64)
    mean = features.mean(axis=0, dtype=np.float64)
    network = replace(network, center=mean, spread=np.where(std > 1e-6, std, 1))
    is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    inputs = (features[~is_held_out] - network.center) / network.spread
    _optimize_adam(network, inputs, labels[~is_held_out], steps, rng)
    temperature = fit_temperature(
        network.logits(features[is_held_out]), labels[is_held_out]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed with one pseudo-count per class. Otherwise a small, perfectly classified
    sample would produce overconfident probabilities.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return np.mean(np.logaddexp(0, scaled_logits) - targets * scaled_logits)

    return float(min(_TEMPERATURES, key=log_loss))


def _optimize_adam(
    network: Network,
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise L2-regularised log loss in place with Adam, decaying the learning rate to zero."""
    params = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _gradients(network, inputs[batch_indices], labels[batch_indices])
        lr = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)


def _gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
    outputs = _sigmoid(hidden @ network.output_weights + network.output_bias)
    errors = (outputs - labels) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _L2_PENALTY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ errors + _L2_PENALTY * network.output_weights,
        errors.sum(keepdims=True),
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
