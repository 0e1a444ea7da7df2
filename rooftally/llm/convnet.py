"""A byte-level convolutional network: filters of several widths, max pooling over a window, and a softmax layer."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from rooftally.llm.learning import softmax

_BYTE_VALUES = 256


@dataclass(frozen=True)
class ByteConvNet:
    """A CNN classifier over byte windows, one window per input row.

    Each filter bank holds the filters of one width, indexed by (offset, byte, filter).
    The input is one-hot, so a convolution is a sum of one table lookup per offset and needs no multiplication.
    """

    banks: tuple[np.ndarray, ...]
    biases: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        n_filters: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> "ByteConvNet":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        banks = tuple(init_weights(width, _BYTE_VALUES, n_filters) for width in widths)
        n_features = len(widths) * n_filters
        biases = np.zeros(n_features, np.float32)
        intercepts = np.zeros(n_classes, np.float32)
        return cls(banks, biases, init_weights(n_features, n_classes), intercepts)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.banks, self.biases, self.weights, self.intercepts]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(
            [feature_map.max(axis=0) for feature_map in self._responses(windows)]
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the `parameters`."""
        feature_maps = list(self._responses(windows))
        rows = np.arange(len(windows))
        features, logit_grads = self._classify(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        )
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = logit_grads @ self.weights.T * (features > 0)

        # Max pooling backpropagates a filter's gradient only to the bytes that produced its maximum activation.
        bank_grads = [np.zeros_like(bank) for bank in self.banks]
        for bank_grad, feature_map, pooled_grad in zip(
            bank_grads,
            feature_maps,
            np.hsplit(pooled_grads, len(self.banks)),
            strict=True,
        ):
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(pooled_grad.shape[1])
            for offset, offset_grad in enumerate(bank_grad):
                np.add.at(
                    offset_grad,
                    (windows[rows[:, None], max_positions + offset], filters),
                    pooled_grad,
                )
        return [
            *bank_grads,
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each filter bank's feature map, indexed by (position, window, filter)."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        for bank in self.banks:
            n_positions = len(columns) - len(bank) + 1
            feature_map = bank[0].take(columns[:n_positions], axis=0)
            for offset in range(1, len(bank)):
                feature_map += bank[offset].take(
                    columns[offset : offset + n_positions], axis=0
                )
            yield feature_map

    def _classify(self, pooled: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(np.hstack(pooled) + self.biases, 0)
        return features, softmax(features @ self.weights + self.intercepts)
