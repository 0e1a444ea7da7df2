"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`. Null keys are treated as equal.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    if not order_by:
        raise ValueError(
            "Rows have no order of their own; name the columns that say which one is first."
        )
    value_columns = [name for name in df.columns if name not in keys]
    if value_columns == [order_by[0]]:
        # A plain min can use hash aggregation, whereas a row struct requires sort aggregation.
        return (
            df.groupBy(*keys)
            .agg(F.min(order_by[0]).alias(order_by[0]))
            .select(*df.columns)
        )
    row_struct = expr(f"struct({', '.join(f'`{name}`' for name in value_columns)})")
    first_row = min_by(row_struct, struct(*order_by)).alias("_first")
    select_exprs = (
        f"`{name}`" if name in keys else f"_first.`{name}`" for name in df.columns
    )
    return df.groupBy(*keys).agg(first_row).selectExpr(*select_exprs)
