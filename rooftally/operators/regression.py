"""Ridge, random forest and gradient boosting regressors with a common interface.

A learner holds hyperparameters and provides `fit`, `fold_scores`, `validated_fit` (which returns both) and `load`.
A fitted model provides `predict`, which adds a `prediction` column, and `save`.
"""

import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, try_divide, var_pop, when

from rooftally.operators.ensembles import (
    NO_FOLD,
    BinnedRows,
    as_columns,
    binned,
    boost,
    grow_forest,
)
from rooftally.operators.moments import (
    Moments,
    Scaler,
    compute_moments,
    compute_moments_by_group,
)
from rooftally.operators.trees import NODE, Router
from rooftally.runtime import materialize, create_small_df, ensure_min_partitions
from rooftally.sources.folders import Folder

_METADATA_FILE = "model.json"
# Maximum number of quantile bins per feature that both tree learners search for splits.
MAX_BINS = 256
PARTITION_ROWS_SETTING = "spark.rooftally.trainingPartitionRows"
# Training rows binned per task. A forest subtree with at most this many rows is also built in a single task.
_DEFAULT_PARTITION_ROWS = 250_000
_FLAT_NODE_SCHEMA = "treeID int, id int, feature int, cut double, low int, high int, rows double, value double, gain double"
_SAVE_NODE_EXPR = """struct(
    id, value AS prediction, array(rows, rows * value) AS impurityStats, if(low = id, -1, gain) AS gain,
    if(low = id, -1, low) AS leftChild, if(low = id, -1, high) AS rightChild,
    struct(
        if(low = id, -1, feature) AS featureIndex, if(low = id, array(), array(cut)) AS leftCategoriesOrThreshold
    ) AS split
) AS nodeData"""
_LOAD_NODE_EXPRS = (
    "greatest(split.featureIndex, 0) AS feature",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS cut",
    "greatest(leftChild, id) AS low",
    "greatest(rightChild, id) AS high",
    "impurityStats[0] AS rows",
    "prediction AS value",
    "if(leftChild < 0, 0, gain) AS gain",
)


def materialize_training_rows(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort training rows by their unique `key`, then materialize them for reuse across fits.

    Tree learners sample by row position. A deterministic order makes the model independent of the core count and
    input partitioning, and ensures a partition is recomputed with the same rows after executor loss.
    """
    n_partitions = max(
        math.ceil(df.count() / _get_rows_per_partition(df.sparkSession)), 1
    )
    return materialize(df.repartition(n_partitions, key).sortWithinPartitions(key))


def r_squared(target: str) -> Column:
    """Return an aggregate for the R-squared of `prediction` against the group mean; null if the target is constant."""
    residual = col(target) - col("prediction")
    return when(
        F.min(target) < F.max(target),
        1 - try_divide(avg(residual * residual), var_pop(target)),
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per standardized feature."""

    scaler: Scaler
    weights: dict[str, float]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (
            self.scaler.scaled(name) * weight for name, weight in self.weights.items()
        )
        return df.withColumn("prediction", sum(terms, lit(self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_json(_METADATA_FILE, asdict(self))


class Leaf(NamedTuple):
    """A tree leaf that adds `value` to the prediction for rows whose `features` fall in (`lows`, `highs`].

    `shares` holds each feature's cover fraction: the fraction of training rows that pass its splits on the path.
    """

    value: float
    features: tuple[int, ...]
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose weighted predictions are summed, or averaged if `averaged` is set.

    Weights and saved nodes follow MLlib naming, so MLlib forests and boosted trees can also be loaded.
    """

    trees: Sequence[np.ndarray]
    treeWeights: Sequence[float]
    averaged: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, averaged: bool) -> "Ensemble":
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        table = nodes_df.selectExpr("treeID", "id", *_LOAD_NODE_EXPRS).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        nodes = np.zeros(len(table), NODE)
        for name in NODE.names:
            nodes[name] = (
                np.column_stack([table["low"], table["high"]])
                if name == "children"
                else table[name].to_numpy()
            )
        weights = [
            row[-1]
            for row in sorted(spark.read.parquet(f"{path}/treesMetadata").collect())
        ]
        return cls(
            np.split(nodes, np.flatnonzero(table["id"].to_numpy() == 0)[1:]),
            weights,
            averaged,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        def deserialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                tree = np.frombuffer(row["nodes"], NODE)
                node_ids = np.arange(len(tree), dtype=np.int32)
                columns = [
                    np.full_like(node_ids, row["treeID"]),
                    node_ids,
                    tree["feature"].astype(np.int32),
                    tree["cut"],
                ]
                columns += [
                    *tree["children"].T,
                    tree["rows"],
                    tree["value"],
                    tree["gain"],
                ]
                yield pa.record_batch(
                    [column.copy() for column in columns],
                    names=_FLAT_NODE_SCHEMA.split()[::2],
                )

        trees_df = create_small_df(
            spark,
            enumerate(tree.tobytes() for tree in self.trees),
            "treeID int, nodes binary",
        )
        trees_df.mapInArrow(deserialize_trees, _FLAT_NODE_SCHEMA).selectExpr(
            "treeID", _SAVE_NODE_EXPR
        ).write.parquet(f"{path}/data")
        weights_df = create_small_df(
            spark, enumerate(self.treeWeights), "treeID int, weights double"
        )
        weights_df.coalesce(1).write.parquet(f"{path}/treesMetadata")

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's normalized squared-error reduction. Averaged trees are weighted equally."""
        tree_gains = (
            np.bincount(tree["feature"], tree["gain"] * tree["rows"], n_features)
            for tree in self.trees
        )
        return _normalize_weights(
            sum(map(_normalize_weights, tree_gains) if self.averaged else tree_gains)
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted model that averages one or more ensembles, weighted by tree count."""

    features: tuple[str, ...]
    parts: Sequence[Ensemble]

    def predict(self, df: DataFrame) -> DataFrame:
        sc = df.sparkSession.sparkContext
        if sc not in self._shipped:
            routers = [
                tuple(Router.of(tree, weight * tree["value"]))
                for tree, weight in self._weighted_trees()
            ]
            self._shipped[sc] = sc.broadcast(routers)
        broadcast_trees = self._shipped[sc]

        def predict(*columns: pa.Array) -> pa.Array:
            values = as_columns(columns)
            return pa.array(
                sum(Router(*tree).outputs(values) for tree in broadcast_trees.value)
            )

        feature_columns = (col(name).cast("double") for name in self.features)
        return df.withColumn(
            "prediction", arrow_udf(predict, "double")(*feature_columns)
        )

    def release(self) -> None:
        """Destroy the broadcast trees. DataFrames from earlier `predict` calls can no longer be computed afterwards."""
        while self._shipped:
            self._shipped.popitem()[1].destroy()

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized squared-error reduction, keyed by feature name."""
        importances = np.average(
            [part.importances(len(self.features)) for part in self.parts],
            0,
            self._shares(),
        )
        return dict(zip(self.features, importances.tolist()))

    def leaves(self) -> list[Leaf]:
        """Return the leaves of all trees, ordered left to right within each tree."""
        return [
            leaf
            for tree, weight in self._weighted_trees()
            for leaf in _iter_leaves(0, tree, weight, {})
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        for index, part in enumerate(self.parts):
            part.save(spark, f"{path}/part-{index}")
        Folder(spark, path).write_json(
            _METADATA_FILE, {"features": self.features, "parts": len(self.parts)}
        )

    @cached_property
    def _shipped(self) -> dict[object, Broadcast]:
        return {}

    def _weighted_trees(self) -> Iterator[tuple[np.ndarray, float]]:
        for part, part_weight in zip(self.parts, self._shares()):
            scale = part_weight / len(part.trees) if part.averaged else part_weight
            yield from (
                (tree, scale * weight)
                for tree, weight in zip(part.trees, part.treeWeights)
            )

    def _shares(self) -> list[float]:
        tree_counts = [len(part.treeWeights) for part in self.parts]
        return [count / sum(tree_counts) for count in tree_counts]


@dataclass(frozen=True)
class Ridge:
    """Least squares on standardized features with an L2 `penalty`, solved in closed form."""

    name: ClassVar[str] = "Ridge Regression"
    penalty: float = 10.0

    def fit(self, df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
        moments = compute_moments(df, [*features, target])
        scaler = moments.select(features).scaler()
        weights = self._weights(moments, scaler)
        return LinearModel(
            scaler, dict(zip(features, weights.tolist())), moments.mean[-1].item()
        )

    def fold_scores(
        self, df: DataFrame, features: Sequence[str], target: str, n_folds: int
    ) -> list[float | None]:
        """Compute the cross-validation R-squared for each `fold` in a single pass. All folds share one scaler."""
        fold_moments = compute_moments_by_group(df, [*features, target], col("fold"))
        if len(fold_moments) < 2:
            return [None] * n_folds
        scaler = reduce(operator.add, fold_moments.values()).select(features).scaler()

        def score_fold(fold: int) -> float | None:
            holdout = fold_moments.get(fold)
            if holdout is None or holdout.scatter[-1, -1] <= 0:
                return None
            train = reduce(
                operator.add,
                (
                    moments
                    for fold_id, moments in fold_moments.items()
                    if fold_id != fold
                ),
            )
            # The residual is a linear combination of the columns, so its sum of squares follows from their moments.
            coefs = np.append(
                -self._weights(train, scaler) * _inverse_deviations(scaler), 1.0
            )
            sse = (
                coefs @ holdout.scatter @ coefs
                + holdout.n * (coefs @ (holdout.mean - train.mean)) ** 2
            )
            return float(1 - sse / holdout.scatter[-1, -1])

        return [score_fold(fold) for fold in range(n_folds)]

    def validated_fit(
        self, df: DataFrame, features: Sequence[str], target: str, n_folds: int
    ) -> tuple[LinearModel, list[float | None]]:
        return self.fit(df, features, target), self.fold_scores(
            df, features, target, n_folds
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        return LinearModel(
            Scaler(**metadata["scaler"]), metadata["weights"], metadata["intercept"]
        )

    def _weights(self, moments: Moments, scaler: Scaler) -> np.ndarray:
        scale = _inverse_deviations(scaler)
        gram = moments.scatter[:-1, :-1] * np.outer(
            scale, scale
        ) + self.penalty * np.eye(len(scale))
        return np.linalg.solve(gram, moments.scatter[:-1, -1] * scale)


class _TreeLearner(ABC):
    averaged: ClassVar[bool]
    bins: int

    def fit(self, df: DataFrame, features: Sequence[str], target: str) -> TreeModel:
        """Fit the trees on a DataFrame prepared by `materialize_training_rows`."""
        return self.validated_fit(df.withColumn("fold", lit(0)), features, target, 0)[0]

    def fold_scores(
        self, df: DataFrame, features: Sequence[str], target: str, n_folds: int
    ) -> list[float | None]:
        """Compute the cross-validation R-squared for each `fold`."""
        return self.validated_fit(df, features, target, n_folds)[1]

    def validated_fit(
        self, df: DataFrame, features: Sequence[str], target: str, n_folds: int
    ) -> tuple[TreeModel, list[float | None]]:
        """Return the model fitted on all rows and the `fold_scores`. All folds share the same feature bins."""

        def score_fold(fold: int, model: TreeModel) -> float | None:
            (r2,) = (
                model.predict(ensure_min_partitions(df.where(col("fold") == fold)))
                .agg(r_squared(target))
                .first()
            )
            model.release()
            return r2

        with binned(df, features, target, self.bins) as binned_rows:
            fold_ensembles = self._grow(
                df.sparkSession, binned_rows, [*range(n_folds), NO_FOLD]
            )
            scores = [
                score_fold(fold, TreeModel(tuple(features), next(fold_ensembles)))
                for fold in range(n_folds)
            ]
            return TreeModel(tuple(features), next(fold_ensembles)), scores

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        parts = [
            Ensemble.load(spark, f"{path}/part-{index}", cls.averaged)
            for index in range(metadata["parts"])
        ]
        return TreeModel(tuple(metadata["features"]), parts)

    @abstractmethod
    def _grow(
        self, spark: SparkSession, binned_rows: BinnedRows, holdout_folds: list[int]
    ) -> Iterator[list[Ensemble]]:
        """For each holdout fold in order, yield the ensembles trained on the remaining rows."""


@dataclass(frozen=True)
class RandomForest(_TreeLearner):
    """A random forest trained on bootstrap samples, considering all features at every split.

    A forest can have millions of nodes, so it is sharded into `parts` that are saved and loaded sequentially.
    """

    name: ClassVar[str] = "Random Forest"
    averaged: ClassVar[bool] = True
    trees: int = 300
    max_depth: int = 12
    leaf_rows: int = 5
    bins: int = MAX_BINS
    parts: int = 8
    seed: int = 42

    def _grow(
        self, spark: SparkSession, binned_rows: BinnedRows, holdout_folds: list[int]
    ) -> Iterator[list[Ensemble]]:
        def fit_fold(fold: int) -> list[Ensemble]:
            max_task_rows = _get_rows_per_partition(spark)
            trees = grow_forest(
                binned_rows,
                fold,
                self.trees,
                self.max_depth,
                self.leaf_rows,
                self.seed,
                max_task_rows,
            )
            parts = (
                trees[offset :: self.parts]
                for offset in range(min(self.parts, self.trees))
            )
            return [
                Ensemble(part_trees, [1.0] * len(part_trees), self.averaged)
                for part_trees in parts
            ]

        return map(fit_fold, holdout_folds)


@dataclass(frozen=True)
class GradientBoosting(_TreeLearner):
    """Gradient-boosted trees with squared-error loss, each fitted on a random subsample of the rows.

    As in MLlib, the first tree fits the target. Each later tree fits the negative gradient (twice the residual)
    and is weighted by `learning_rate`.
    """

    name: ClassVar[str] = "Gradient Boosting"
    averaged: ClassVar[bool] = False
    trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    bins: int = MAX_BINS
    seed: int = 42

    def _grow(
        self, spark: SparkSession, binned_rows: BinnedRows, holdout_folds: list[int]
    ) -> Iterator[list[Ensemble]]:
        learning_rates = [self.learning_rate] * (self.trees - 1)
        step_sizes = [1.0, *(2 * rate for rate in learning_rates)]
        for trees in boost(
            binned_rows,
            holdout_folds,
            step_sizes,
            self.max_depth,
            self.subsample,
            self.seed,
        ):
            for tree in trees[1:]:
                tree["value"] *= 2
                tree["gain"] *= 4
            yield [Ensemble(trees, [1.0, *learning_rates], self.averaged)]


Learner = Ridge | RandomForest | GradientBoosting
Model = LinearModel | TreeModel


def _get_rows_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_ROWS_SETTING, str(_DEFAULT_PARTITION_ROWS)))


def _normalize_weights(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1.0)


def _iter_leaves(
    node: int, tree: np.ndarray, weight: float, path: dict[int, tuple]
) -> Iterator[Leaf]:
    """Yield the leaves under `node`. `path` maps each feature split on so far to its bounds and cover fraction."""
    feature, threshold, (left, right), n_rows, value, _ = tree[node].item()
    if left == node:
        yield Leaf(
            weight * value, tuple(path), *np.reshape(list(path.values()), (-1, 3)).T
        )
        return
    low, high, cover_fraction = path.get(feature, (-math.inf, math.inf, 1.0))
    for child, *bounds in (left, low, min(high, threshold)), (
        right,
        max(low, threshold),
        high,
    ):
        child_fraction = cover_fraction * tree["rows"][child] / n_rows
        yield from _iter_leaves(
            child, tree, weight, path | {feature: (*bounds, child_fraction)}
        )


def _inverse_deviations(scaler: Scaler) -> np.ndarray:
    return np.array(
        [1 / stddev if stddev else 0.0 for stddev in scaler.deviations.values()]
    )
