"""Two-layer neural network for the quality classifier, small enough to train on a bounded sample in one process."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 2e-3
_TEMPERATURES = np.geomspace(0.25, 8, 101)
_MIN_CALIBRATION_ROWS = 20


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU hidden layer and a single logit that is divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardized inputs, hidden activations and logit for each row."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.forward(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray,
    targets: np.ndarray,
    calibration_mask: np.ndarray,
    seed: int = 0,
) -> Network:
    """Train the network, then fit the temperature on the rows held out by ``calibration_mask``.

    If the calibration set is too small or the training set is empty, train on all rows and leave the temperature at 1.
    """
    if calibration_mask.sum() < _MIN_CALIBRATION_ROWS or calibration_mask.all():
        return _train(features, targets, seed)
    network = _train(features[~calibration_mask], targets[~calibration_mask], seed)
    logits = network.forward(features[calibration_mask])[2]
    return replace(
        network, temperature=fit_temperature(logits, targets[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search for the temperature that minimizes the negative log-likelihood (Guo et al., 2017)."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits).mean(axis=1)
            )
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _train(features: np.ndarray, targets: np.ndarray, seed: int) -> Network:
    """Minimize cross-entropy with Adam. The output layer is zero-initialized, so an untrained network predicts 0.5."""
    rng, (n_samples, n_features) = np.random.default_rng(seed), features.shape
    parameters = [
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not n_samples:
        return Network(np.zeros(n_features), np.ones(n_features), *parameters)
    mean = features.mean(axis=0, dtype=np.float64)
    std = features.std(axis=0, dtype=np.float64)
    network = Network(mean, std + 1e-3, *parameters)
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(n_samples, size=_BATCH_SIZE)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(network, features[batch_indices], targets[batch_indices])
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _gradients(
    network: Network, features: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    inputs, hidden, logits = network.forward(features)
    logit_grads = (_sigmoid(logits) - targets) / len(targets)
    hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + _WEIGHT_DECAY * network.hidden_weights,
        hidden_grads.sum(axis=0),
        hidden.T @ logit_grads + _WEIGHT_DECAY * network.output_weights,
        logit_grads.sum(keepdims=True),
    ]
