"""Reference implementations of the statistics, using brute-force pairwise comparisons where the definition does."""

from functools import cache

import numpy as np
import pandas as pd

from rooftally.plans.features import STANDARD_FEATURES
from rooftally.queries.features_sql import FEATURE_MATRIX
from tests.support.compare import run_sql


@cache
def model_frame(tables) -> pd.DataFrame:
    """Return the model input joined with its features, indexed by ascending listing id."""
    joined = f"({FEATURE_MATRIX}) f JOIN model_listings USING (listing_id)"
    sql = f"SELECT f.*, district, price_vnd, area_clean FROM {joined}"
    return pd.DataFrame(run_sql(tables, sql)).set_index("listing_id").sort_index()


def standardize(values) -> np.ndarray:
    values = np.asarray(values, float)
    has_variance = np.ptp(values, axis=0) > 0
    return np.where(
        has_variance,
        (values - values.mean(axis=0)) / np.where(has_variance, values.std(axis=0), 1),
        0,
    )


def load_market_points(tables) -> np.ndarray:
    return standardize(model_frame(tables)[["area_clean", "price_per_m2_clean"]])


def within_iqr_fences(values) -> np.ndarray:
    q1, q3 = np.quantile(values, [0.25, 0.75])
    return (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))


def r_squared(actual, predicted) -> float:
    return float(
        1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    )


def fit_ridge(x, y, penalty=10.0) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept, using least squares on a design matrix augmented with the penalty."""
    n_features = x.shape[1]
    design = np.block(
        [
            [x, np.ones((len(x), 1))],
            [np.sqrt(penalty) * np.eye(n_features), np.zeros((n_features, 1))],
        ]
    )
    *weights, intercept = np.linalg.lstsq(
        design, np.r_[y, np.zeros(n_features)], rcond=None
    )[0]
    return np.array(weights), float(intercept)


def load_ridge_inputs(tables) -> tuple[np.ndarray, np.ndarray]:
    df = model_frame(tables)
    return standardize(df[list(STANDARD_FEATURES)]), df.log_price.to_numpy()


def fit_predict_ridge(tables) -> np.ndarray:
    """Fit a ridge model on all listings and return its in-sample log price predictions."""
    x, y = load_ridge_inputs(tables)
    weights, intercept = fit_ridge(x, y)
    return x @ weights + intercept


def knn_mutual_information(x, y, k=3) -> float:
    points = standardize(np.c_[x, y]) + 1e-10 * np.random.default_rng(0).normal(
        size=(len(x), 2)
    )
    digamma = np.r_[
        np.nan, np.cumsum(np.r_[0, 1 / np.arange(1, len(x) + 1)]) - np.euler_gamma
    ]
    xs, ys = points.T.copy()
    total = 0.0
    for px, py in points:
        dx, dy = abs(xs - px), abs(ys - py)
        radius = np.partition(np.maximum(dx, dy), k)[k]
        total += digamma[(dx < radius).sum()] + digamma[(dy < radius).sum()]
    return max(digamma[len(x)] + digamma[k] - total / len(x), 0.0)


def assign_clusters(points, centroids) -> tuple[np.ndarray, float]:
    """Return the index of each point's nearest centroid, and the inertia."""
    squared_distances = ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), float(squared_distances.min(axis=1).sum())


def best_kmeans_inertia(points, k, n_init=12) -> float:
    rng = np.random.default_rng(k)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.r_[
                centroids, rng.choice(points, 1, p=weights / weights.sum())
            ]
        for _ in range(30):
            labels, inertia = assign_clusters(points, centroids)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        best_inertia = min(best_inertia, inertia)
    return best_inertia


def silhouette_scores(points, labels) -> np.ndarray:
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(labels, np.hypot(*(points - point).T))
        if sizes[label] > 1:
            a = distance_sums[label] / (sizes[label] - 1)
            b = np.delete(distance_sums / sizes, label).min()
            scores[index] = (b - a) / max(a, b)
    return scores


def dbscan(points, radius=0.5, min_points=10) -> list[tuple[str, int]]:
    """Return each point's role (core, border or noise) and cluster label. Points must be sorted by id."""

    def get_neighbour_mask(index):
        return ((points - points[index]) ** 2).sum(axis=1) <= radius**2

    is_core = np.array(
        [get_neighbour_mask(index).sum() >= min_points for index in range(len(points))]
    )
    labels = np.full(len(points), -1)
    while (unlabelled := np.flatnonzero(is_core & (labels < 0))).size:
        labels[unlabelled[0]], frontier = labels.max() + 1, [unlabelled[0]]
        while frontier:
            neighbours = np.flatnonzero(
                get_neighbour_mask(frontier.pop()) & is_core & (labels < 0)
            )
            labels[neighbours] = labels[unlabelled[0]]
            frontier += list(neighbours)

    def classify_non_core(index):
        neighbour_labels = labels[get_neighbour_mask(index) & is_core]
        return (
            ("border", int(neighbour_labels.min()))
            if neighbour_labels.size
            else ("noise", -1)
        )

    return [
        ("core", int(labels[index])) if is_core[index] else classify_non_core(index)
        for index in range(len(points))
    ]
