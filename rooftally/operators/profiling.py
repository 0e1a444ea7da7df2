"""Data profiling: fill rates, histograms and content fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    sha2,
    try_divide,
    when,
)

from rooftally.operators.joins import lookup_join, materialize_with_size

# Each seed adds 64 bits to the row hash.
_FINGERPRINT_SEEDS = (1, 2, 3)


def compute_fill_rates(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_missing`, `n_filled` and `filled_pct` per group and `field` in a single pass."""
    count_exprs = ", ".join(f"'{name}', count(`{name}`)" for name in fields)
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), expr(f"map({count_exprs})").alias("counts"))
        .select(*by, "n_rows", explode("counts").alias("field", "n_filled"))
        .select(
            *by,
            "field",
            "n_rows",
            (col("n_rows") - col("n_filled")).alias("n_missing"),
            "n_filled",
            percentage(col("n_filled"), col("n_rows")).alias("filled_pct"),
        )
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return try_divide(100.0 * numerator, denominator)


def compute_histogram(
    df: DataFrame, column: str, by: str, bins: int, padding: float
) -> DataFrame:
    """Compute an equal-width histogram over each group's value range, including empty bins.

    Returns `bin`, `bin_low`, `bin_high` and `n_rows`. A value on an inner edge belongs to the upper bin. A
    zero-width range is first widened by `padding` on both sides.
    """
    value_counts = df.groupBy(by, column).agg(count("*").alias("n_rows"))
    margin = when(F.min(column) == F.max(column), padding).otherwise(0.0)
    ranges = materialize_with_size(
        df.groupBy(by).agg(
            (F.min(column) - margin).alias("lo"), (F.max(column) + margin).alias("hi")
        )
    )
    low = col("lo")
    span = col("hi") - col("lo")
    bin_index = col("bin")
    assigned_bin = least(floor(bins * (col(column) - low) / span), lit(bins - 1)).cast(
        "int"
    )
    binned_df = lookup_join(value_counts, ranges, [by]).select(
        by, "lo", "hi", assigned_bin.alias("bin"), "n_rows"
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1))).alias("bin")
    return (
        binned_df.unionByName(
            ranges.frame.select(by, "lo", "hi", all_bins, lit(0).alias("n_rows"))
        )
        .groupBy(by, "bin", "lo", "hi")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            by,
            "bin",
            (low + span * bin_index / bins).alias("bin_low"),
            (low + span * (bin_index + 1) / bins).alias("bin_high"),
            "n_rows",
        )
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 digest of `columns`. It is order-sensitive and distinguishes nulls from empty strings."""
    cast_exprs = ", ".join(f"string(`{name}`)" for name in columns)
    return expr(f"sha2(to_json(array({cast_exprs})), 256)")


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and a content `fingerprint` that is independent of row order and partitioning.

    Row hashes are summed as exact decimals. Unlike XOR, a sum does not let duplicate rows cancel out.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(
        f"isnull(`{name}`), `{name}`" for name in sorted(df.columns)
    )
    hash_sums = (
        expr(f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(38, 0)))")
        for seed in _FINGERPRINT_SEEDS
    )
    combined_hash = sha2(concat_ws(":", count("*"), *hash_sums), 256)
    return df.agg(count("*").alias("n_rows"), combined_hash.alias("fingerprint"))
