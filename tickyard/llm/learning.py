"""Small numpy models, fitted on bounded samples and applied inside tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 256
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.25, 8, 101)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradients: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Change the parameters in place by Adam (Kingma and Ba, 2015), at a rate that falls to zero."""
    moments = [(np.zeros_like(values), np.zeros_like(values)) for values in parameters]
    for step in range(1, steps + 1):
        size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for values, (mean, square), gradient in zip(parameters, moments, gradients()):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= size * mean / (np.sqrt(square) + 1e-9)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the least log loss.

    The labels are softened as in Platt scaling, so that a few well-separated rows don't ask for certainty.
    """
    if len(labels) == 0:
        return 1.0
    ones = labels.sum()
    targets = np.where(
        labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin((np.logaddexp(0, scaled) - targets * scaled).sum(axis=1))
        ]
    )


@dataclass(frozen=True)
class Network:
    """Standardised inputs, one hidden layer of rectified units, and a logistic output with a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden: int,
        seed: int,
        steps: int = 2000,
    ) -> "Network":
        """Fit the weights on 80% of the rows and the temperature on the rest. Without rows all scores are 0.5."""
        random = np.random.default_rng(seed)
        width = features.shape[1]
        layers = (
            random.normal(0, width**-0.5, (width, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        )
        if len(labels) == 0:
            return cls(np.zeros(width), np.ones(width), layers)
        calibration, training = np.split(
            random.permutation(len(labels)), [len(labels) // 5]
        )
        network = cls(
            features[training].mean(axis=0),
            features[training].std(axis=0) + 0.01,
            layers,
        )

        def gradients():
            rows = random.choice(training, _BATCH_SIZE)
            inputs, active, logits = network._forward(features[rows])
            errors = (sigmoid(logits) - labels[rows]) / _BATCH_SIZE
            inner = np.outer(errors, layers[2]) * (active > 0)
            first = inputs.T @ inner + _WEIGHT_DECAY * layers[0]
            second = errors @ active + _WEIGHT_DECAY * layers[2]
            return first, inner.sum(axis=0), second, errors.sum()

        optimize_with_adam(layers, gradients, steps, rate=0.01)
        logits = network._forward(features[calibration])[2]
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration])
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[2] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, first_bias, second, second_bias = self.layers
        inputs = (features - self.centre) / self.scale
        active = np.maximum(inputs @ first + first_bias, 0)
        return inputs, active, active @ second + second_bias


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on sparse counts, given as a pair of a row and a feature for each occurrence."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        features: np.ndarray,
        width: int,
        targets: np.ndarray,
        penalty: float = 1.0,
    ) -> "LinearClassifier":
        """Fit probabilities as targets, with a ridge penalty. Without rows all scores are 0.5."""
        model = cls(np.zeros(width), np.zeros(1))

        def gradients():
            errors = model.probabilities(rows, features, len(targets)) - targets
            return (
                np.bincount(features, errors[rows], width) + penalty * model.weights,
                errors.sum(),
            )

        optimize_with_adam((model.weights, model.bias), gradients, steps=600, rate=0.1)
        return model

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, count: int
    ) -> np.ndarray:
        return sigmoid(np.bincount(rows, self.weights[features], count) + self.bias)
