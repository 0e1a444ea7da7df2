"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split, so scoring a batch takes only a few array operations.
"""

from dataclasses import dataclass

import numpy as np

from rooftally.llm.learning import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as a split feature and threshold (`cuts`) per tree and level, and leaf values per tree."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        rate: float,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss, choosing splits from histograms over each feature's quantiles."""
        quantiles = np.arange(_NUM_BINS) / _NUM_BINS
        bin_edges = np.array(
            [
                np.quantile(np.unique(column), quantiles, method="lower")
                for column in samples.T
            ]
        )
        bins = np.array(
            [
                np.searchsorted(edges[:-1], column)
                for edges, column in zip(bin_edges, samples.T, strict=True)
            ]
        )
        features = np.zeros((n_trees, depth), int)
        thresholds = np.zeros((n_trees, depth))
        leaves = np.zeros((n_trees, 2**depth))
        margins = np.zeros(len(samples))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians, leaf_ids = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(samples), int),
            )
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    bins, leaf_ids, 2**level, residuals, hessians
                )
                features[tree, level], thresholds[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                leaf_ids += (bins[feature] > split_bin) << level
            sums = [
                np.bincount(leaf_ids, weights, 2**depth)
                for weights in (residuals, hessians)
            ]
            leaves[tree] = rate * sums[0] / (sums[1] + _L2_PENALTY)
            margins += leaves[tree, leaf_ids]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each sample."""
        leaf_ids = (samples[:, self.features] > self.cuts) @ (
            1 << np.arange(self.cuts.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margins to probabilities, fitted on held-out samples."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([margins, np.ones(len(margins))])
        coefficients = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(design @ coefficients)
            hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
        return cls(*coefficients.tolist())

    def chances(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 at which the predicted positives, if any, reach `precision`."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5]).tolist()]:
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return threshold
    return np.inf


def _find_best_split(
    bins: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and last left-side bin of the split with the highest total gain across all leaves."""
    histogram_indices = leaf_ids * _NUM_BINS + bins

    def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(indices, weights, n_leaves * _NUM_BINS)
            for indices in histogram_indices
        ]
        return np.reshape(sums, (len(bins), n_leaves, _NUM_BINS)).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residuals)
    left_hessian = build_cumulative_histogram(hessians)
    sides = (
        (left_residual, left_hessian),
        (
            left_residual[..., -1:] - left_residual,
            left_hessian[..., -1:] - left_hessian,
        ),
    )
    gains = sum(
        residual**2 / (hessian + _L2_PENALTY) for residual, hessian in sides
    ).sum(axis=1)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)
