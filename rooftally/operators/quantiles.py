"""Exact and approximate quantiles, medians and outlier bounds for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    when,
)

from rooftally.operators.ordering import with_running_total

IN_MEMORY_ROWS_SETTING = "spark.rooftally.inMemoryRows"
_DEFAULT_IN_MEMORY_ROWS = 250_000
# The sketch's rank error is at most n_rows / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
IQR_MULTIPLIER = 1.5


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_rows` and linearly interpolated quantiles per group, as an array under each column's name.

    Spark's `percentile` buffers a group's distinct values in one task, so it is used only when the row count
    is small. Larger inputs are aggregated to value counts and ranked in blocks. Nulls are ignored.
    `frame` is read twice; materialize it if it is expensive to compute.
    """
    max_in_memory_rows = int(
        frame.sparkSession.conf.get(
            IN_MEMORY_ROWS_SETTING, str(_DEFAULT_IN_MEMORY_ROWS)
        )
    )
    if frame.count() <= max_in_memory_rows:
        quantiles = (
            percentile(name, list(probabilities)).alias(name) for name in columns
        )
        return frame.groupBy(*by).agg(count("*").alias("n_rows"), *quantiles)

    values = posexplode(array(*(col(name).cast("double") for name in columns))).alias(
        "_column", "_value"
    )
    value_counts = (
        frame.select(*by, values)
        .groupBy(*by, "_column", "_value")
        .agg(count("*").alias("_rows"))
    )
    weight = when(col("_value").isNotNull(), col("_rows")).otherwise(0)
    ranked_df = with_running_total(
        value_counts, ["_value"], weight, by=[*by, "_column"]
    )
    n_rows = coalesce(F.sum(when(col("_column") == 0, col("_rows"))), lit(0))
    quantiles = (
        _quantiles(index, probabilities).alias(name)
        for index, name in enumerate(columns)
    )
    return ranked_df.groupBy(*by).agg(n_rows.alias("n_rows"), *quantiles)


def sketched_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass using mergeable sketches, with at most 0.01% rank error."""
    quantiles = (
        percentile_approx(name, list(probabilities), SKETCH_ACCURACY).alias(name)
        for name in columns
    )
    return frame.groupBy(*by).agg(count("*").alias("n_rows"), *quantiles)


def compute_medians(
    frame: DataFrame, by: Sequence[str], aliases: Mapping[str, str], exact: bool = True
) -> DataFrame:
    """Compute `n_rows` and column medians per group. `aliases` maps each input column to its output name."""
    quantiles_df = (exact_quantiles if exact else sketched_quantiles)(
        frame, list(aliases), [0.5], by
    )
    return quantiles_df.select(
        *by, "n_rows", *(col(column)[0].alias(name) for column, name in aliases.items())
    )


def compute_outlier_bounds(
    frame: DataFrame, column: str, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute `n_rows`, quartiles (`q1`, `q3`) and Tukey's fences (`lower_bound`, `upper_bound`) per group."""
    quantiles_df = (exact_quantiles if exact else sketched_quantiles)(
        frame, [column], [0.25, 0.75], by
    )
    q1, q3 = col(column)[0], col(column)[1]
    margin = IQR_MULTIPLIER * (q3 - q1)
    bounds = {
        "q1": q1,
        "q3": q3,
        "lower_bound": q1 - margin,
        "upper_bound": q3 + margin,
    }
    return quantiles_df.withColumns(bounds).select(*by, "n_rows", *bounds)


def _quantiles(column_index: int, probabilities: Sequence[float]) -> Column:
    """Aggregate ranked value counts into an array of quantiles, or null if the column has no non-null values."""
    has_values = bool_or((col("_column") == column_index) & (col("total") > 0))
    return when(
        has_values,
        array(
            *(
                _interpolate_quantile(column_index, probability)
                for probability in probabilities
            )
        ),
    )


def _interpolate_quantile(column_index: int, probability: float) -> Column:
    """Interpolate between adjacent ranks, resolving each to the largest value that starts at or before that rank."""
    matches_column = col("_column") == column_index
    position = (col("total") - 1) * probability
    low, high = (
        F.max(when(matches_column & (col("before") <= rank), col("_value")))
        for rank in (floor(position), ceil(position))
    )
    fraction = F.max(when(matches_column, position - floor(position)))
    return when(low == high, low).otherwise((1 - fraction) * low + fraction * high)
