"""Factorization machine (Rendle, 2010) for binary classification.

Each feature has a linear weight and a low-dimensional latent factor vector. Pairwise interactions are weighted by the
dot product of these vectors, capturing effects that individual features miss in time linear in the features present.
"""

from dataclasses import dataclass

import numpy as np

from rooftally.llm.learning import Adam, sigmoid

_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters: latent factors per feature, L2 penalty and gradient descent schedule."""

    rank: int = 8
    penalty: float = 0.003
    steps: int = 500
    rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Binary classifier with an intercept, plus a linear weight and a latent factor vector per feature."""

    intercept: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty_scales: np.ndarray,
        settings: TrainingSettings,
    ) -> "FactorizationMachine":
        """Fit the model by minimising class-balanced log loss with L2 regularisation.

        `penalty_scales` scales the L2 penalty on each feature's linear weight.
        """
        rng = np.random.default_rng(settings.seed)
        n_features = features.shape[1]
        factors = rng.normal(0, 0.05, (n_features, settings.rank)).astype(np.float32)
        model = cls(np.zeros(1, np.float32), np.zeros(n_features, np.float32), factors)
        optimiser = Adam([model.intercept, model.weights, model.factors])
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        for step in range(settings.steps if class_indices else 0):
            batch = np.concatenate(
                [
                    rng.choice(indices, _BATCH_SIZE // len(class_indices))
                    for indices in class_indices
                ]
            )
            grad_intercept, grad_weights, grad_factors = model.gradients(
                features[batch], labels[batch]
            )
            grad_weights += settings.penalty * penalty_scales * model.weights
            grad_factors += settings.penalty * model.factors
            optimiser.step(
                [grad_intercept, grad_weights, grad_factors],
                settings.rate * (1 - step / settings.steps),
            )
        return model

    def restricted(self, feature_indices: np.ndarray) -> "FactorizationMachine":
        """Return a model over the given feature subset, treating all other features as zero."""
        return FactorizationMachine(
            self.intercept, self.weights[feature_indices], self.factors[feature_indices]
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for a single sample or a batch."""
        interactions = ((features @ self.factors) ** 2).sum(axis=-1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return sigmoid(self.intercept[0] + features @ self.weights + interactions / 2)

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the intercept, weights and factors."""
        errors = ((self.chances(features) - labels) / len(features)).astype(
            features.dtype
        )
        grad_factors = (
            features.T @ (errors[:, None] * (features @ self.factors))
            - (errors @ features**2)[:, None] * self.factors
        )
        return [errors.sum(keepdims=True), errors @ features, grad_factors]
