"""Single-pass means and cross-products, and the statistics derived from them without rescanning the data.

These are sufficient statistics for scaling, correlation, PCA, ridge regression and its cross-validation.
Their size depends only on the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    when,
)

# If a mean is more than this many standard deviations from zero, covariances keep fewer than 12 accurate digits.
_RECENTERING_THRESHOLD = 1e4


@dataclass(frozen=True)
class Scaler:
    """A standard scaler based on each column's mean and population standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    def scaled(self, name: str) -> Column:
        """Return the column standardised to zero mean and unit variance, or 0 if it was constant."""
        stddev = self.deviations[name]
        return (col(name) - self.means[name]) / stddev if stddev else lit(0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.means})


@dataclass(frozen=True)
class Moments:
    """A dataset's row count, column means and centred cross-products (`scatter`). Use `+` to merge two instances."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(self.scatter.diagonal().clip(0) / max(self.n, 1))

    def scaler(self) -> Scaler:
        return Scaler(
            dict(zip(self.columns, self.mean.tolist())),
            dict(zip(self.columns, self.deviations.tolist())),
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN where either column is constant."""
        norms = np.sqrt(self.scatter.diagonal().clip(0))
        norms[norms == 0] = np.nan
        return (self.scatter / np.outer(norms, norms)).clip(-1, 1)

    def explained_variance(self) -> np.ndarray:
        """Return the PCA explained variance ratios of the standardised columns, in descending order."""
        variances = np.linalg.eigvalsh(np.nan_to_num(self.correlation()))[::-1].clip(0)
        return variances / (variances.sum() or 1.0)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null numeric columns over all rows."""
    empty_moments = Moments(
        tuple(columns),
        0,
        np.zeros(len(columns)),
        np.zeros((len(columns), len(columns))),
    )
    return compute_moments_by_group(df, columns, lit(0)).get(0, empty_moments)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, Moments]:
    """Compute moments for each of a small number of groups, such as cross-validation folds.

    If a column's mean is large enough for its variance to lose precision, a second pass runs on centred values.
    """
    moments_by_group = _compute_shifted_moments(
        np.zeros(len(columns)), df, columns, group
    )
    for moments in moments_by_group.values():
        if (
            (moments.deviations > 0)
            & (abs(moments.mean) > _RECENTERING_THRESHOLD * moments.deviations)
        ).any():
            return _compute_shifted_moments(moments.mean, df, columns, group)
    return moments_by_group


def _compute_shifted_moments(
    shifts: np.ndarray, df: DataFrame, columns: Sequence[str], group: Column
) -> dict[object, Moments]:
    shifted_columns = (
        (col(name).cast("double") - shift).alias(name)
        for name, shift in zip(columns, shifts.tolist())
    )
    shifted_df = df.select(group.alias("_group"), *shifted_columns)
    # Grouping by matrix row keeps the aggregate narrow enough for whole-stage code generation.
    matrix_rows = (
        shifted_df.select("*", posexplode(array(*columns)).alias("_index", "_own"))
        .groupBy("_group", "_index")
        .agg(
            count("*").alias("n"),
            avg("_own").alias("mean"),
            when(F.min("_own") == F.max("_own"), F.min("_own")).alias("constant"),
            array(*(covar_pop("_own", name) for name in columns)).alias("covariances"),
        )
    )
    result = {}
    for group_key, group_rows in groupby(
        sorted(matrix_rows.collect()), key=itemgetter("_group")
    ):
        rows = list(group_rows)
        # Force constant columns to zero variance, since scaling would amplify any rounding error.
        non_constant = np.array([row.constant is None for row in rows])
        means = shifts + np.array(
            [row.mean if row.constant is None else row.constant for row in rows]
        )
        covariances = np.array([row.covariances for row in rows]) * np.outer(
            non_constant, non_constant
        )
        result[group_key] = Moments(
            tuple(columns),
            rows[0].n,
            means,
            rows[0].n * (covariances + covariances.T) / 2,
        )
    return result
