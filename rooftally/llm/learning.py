"""Activation functions and optimiser shared by the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._moments = [
            np.zeros((2, *parameter.shape), parameter.dtype) for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
