"""Exact Shapley (SHAP) values for regression models, computed on the executors.

For trees, the value of a feature subset is the expected prediction given only those features: a split on any other
feature follows both branches, weighted by their training row fractions (Lundberg et al., 2020). This value is a sum
over leaves, where each term is a product with one factor per feature on the leaf's path. The Shapley values of such
a product are integrals of a polynomial (Owen, 1972), which avoids enumerating feature subsets.

The contributions of adjacent leaves depend only on which side of their few splits a row falls on. They are
precomputed for every combination of split outcomes, so each row needs one lookup per leaf group.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit

from rooftally.operators.regression import Leaf, LinearModel, Model, TreeModel

_SPLITS_PER_TABLE = 9
# Memory budget for the lookup tables. Leaves that do not fit are evaluated individually.
TABLE_BYTES = 64 * 2**20

Split = tuple[int, float]


def with_contributions(model: Model, df: DataFrame) -> DataFrame:
    """Add `base_value` and a per-feature `contributions` array, which together sum to the model's prediction."""
    if isinstance(model, LinearModel):
        terms = (
            model.scaler.scaled(name) * weight for name, weight in model.weights.items()
        )
        base_value = model.intercept
        contributions = array(*terms)
    else:
        base_value, contributions = _compute_tree_contributions(df.sparkSession, model)
    return df.withColumns(
        {"base_value": lit(base_value), "contributions": contributions}
    )


def build_contribution_tables(
    leaves: Sequence[Leaf], n_features: int
) -> tuple[list[tuple], list[tuple]]:
    """Return a (features, thresholds, contributions) lookup table per leaf group, and the leaves without a table."""
    tables = []
    fallback_leaves = []
    remaining_bytes = TABLE_BYTES
    add_contributions = _make_contribution_updater()
    for splits, group in _group_leaves(leaves):
        size_bytes = 8 * n_features << len(splits)
        if len(splits) > _SPLITS_PER_TABLE or size_bytes > remaining_bytes:
            fallback_leaves.extend(group)
            continue
        masks, table = dict(
            zip(splits, _binary_combinations(len(splits)).T > 0)
        ), np.zeros((n_features, 2 ** len(splits)))
        add_contributions(
            group,
            lambda *split, masks=masks: masks.get(split, np.bool_(split[1] < 0)),
            table,
        )
        tables.append((*map(np.array, zip(*splits)), table.T.copy()))
        remaining_bytes -= size_bytes
    return tables, fallback_leaves


def _compute_tree_contributions(
    spark: SparkSession, model: TreeModel
) -> tuple[float, Column]:
    leaves = model.leaves()
    # The broadcast size is bounded by the number and depth of the trees, regardless of the row count.
    broadcast_tables = spark.sparkContext.broadcast(
        build_contribution_tables(leaves, len(model.features))
    )

    def explain(*columns: pa.Array) -> pa.Array:
        (tables, fallback_leaves), values = broadcast_tables.value, np.array(
            [column.to_numpy() for column in columns]
        )
        contributions = np.zeros_like(values)
        _make_contribution_updater()(
            fallback_leaves,
            lambda feature, threshold: values[feature] > threshold,
            contributions,
        )
        contributions = contributions.T.copy()
        buffer = np.empty_like(contributions)
        for features, thresholds, table in tables:
            bitmask = np.zeros(len(contributions), np.uint16)
            for feature, threshold in zip(features.tolist(), thresholds.tolist()):
                bitmask += bitmask
                bitmask += values[feature] > threshold
            contributions += table.take(bitmask, axis=0, out=buffer, mode="clip")
        return pa.ListArray.from_arrays(
            np.arange(0, contributions.size + 1, len(columns)), contributions.ravel()
        )

    base_value = sum(leaf.value * leaf.shares.prod() for leaf in leaves)
    return float(base_value), arrow_udf(explain, "array<double>")(
        *(col(name).cast("double") for name in model.features)
    )


def _group_leaves(leaves: Sequence[Leaf]) -> Iterator[tuple[list[Split], list[tuple]]]:
    """Group consecutive leaves up to the per-table split limit. Leaves with no splits contribute 0 and are skipped."""
    splits, group = set(), []
    for leaf in (leaf for leaf in leaves if leaf.features):
        bounds = zip(leaf.features * 2, [*leaf.lows.tolist(), *leaf.highs.tolist()])
        leaf_splits = {
            (feature, threshold)
            for feature, threshold in bounds
            if math.isfinite(threshold)
        }
        if group and len(splits | leaf_splits) > _SPLITS_PER_TABLE:
            yield sorted(splits), group
            splits, group = set(), []
        splits |= leaf_splits
        group.append(tuple(leaf))
    if group:
        yield sorted(splits), group


def _make_contribution_updater() -> Callable:
    """Return a function that adds per-feature leaf contributions to `out`, using `is_above` to evaluate splits."""
    get_combinations = cache(_binary_combinations)
    get_quadrature = cache(np.polynomial.legendre.leggauss)

    def add_contributions(
        leaves: Sequence[tuple],
        is_above: Callable[[int, float], np.ndarray],
        out: np.ndarray,
    ) -> None:
        for value, features, lows, highs, cover_fractions in leaves:
            in_range, (nodes, weights) = get_combinations(
                len(features)
            ), get_quadrature((len(features) + 1) // 2)
            factors = cover_fractions + (nodes[:, None, None] + 1) / 2 * (
                in_range - cover_fractions
            )
            leave_one_out = factors.prod(axis=2, keepdims=True) / factors
            contributions = (
                value
                * (in_range - cover_fractions)
                * (weights[:, None, None] / 2 * leave_one_out).sum(axis=0)
            )
            bitmask = np.zeros(out.shape[1], np.intp)
            for feature, low, high in zip(features, lows, highs):
                bitmask = 2 * bitmask + (
                    is_above(feature, low) & ~is_above(feature, high)
                )
            out[list(features)] += contributions.T.take(bitmask, axis=1)

    return add_contributions


def _binary_combinations(n_ranges: int) -> np.ndarray:
    """Return all 0/1 membership combinations for `n_ranges` ranges. Row i holds the binary digits of i."""
    return np.arange(2**n_ranges)[:, None] >> np.arange(n_ranges)[::-1] & 1
