"""Running totals and row numbers over groups of any size.

A plain window would sort each group in a single task. Instead, rows are range-partitioned into blocks of similar
size, each block is processed independently, and only the block totals are accumulated across blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rooftally.operators.joins import materialize_with_size
from rooftally.runtime import materialize, create_small_df

SortOrder = Sequence[str | Column]


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the sum of integer weights over the group's preceding rows, and `total`, the group's sum."""
    weighted_df = df.withColumn("_weight", weight.cast("bigint"))
    blocks = _materialize_partitions(weighted_df.repartitionByRange(*by, *order_by), by)
    totals = blocks.groupBy("_block").agg(
        F.sum("_weight").alias("_weight"), lit(0).alias("_origin")
    )
    # Repartition by id to keep each block in its own task; hash partitioning would put several in one.
    partitioned_df = blocks.withColumn("_no", col("_block._no")).repartitionById(
        max(blocks.rdd.getNumPartitions(), 1), "_no"
    )
    local_sums = partitioned_df.withColumn(
        "_within",
        _preceding_weight_sum(Window.partitionBy("_no", *by).orderBy(*order_by)),
    )
    prefix_sum = col("_offset") + col("_within")
    return local_sums.join(_compute_partition_offsets(totals, by), "_block").select(
        *df.columns, prefix_sum.alias("before"), "total"
    )


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: SortOrder,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number each group's rows consecutively from `start` in one shuffle. `order_by` must be unique within a group."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    blocks = _materialize_partitions(
        sorted_df.withColumn("_serial", monotonically_increasing_id()), by
    )
    totals = blocks.groupBy("_block").agg(
        count("*").alias("_weight"), F.min("_serial").alias("_origin")
    )
    row_number = col("_offset") + col("_serial") + start
    return blocks.join(_compute_partition_offsets(totals, by), "_block").select(
        *df.columns, row_number.alias(name)
    )


def _materialize_partitions(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `_block` and materialise the result, since it is read twice and range boundaries are non-deterministic."""
    return materialize(
        partitioned_df.withColumn(
            "_block", struct(spark_partition_id().alias("_no"), *by)
        )
    )


def _compute_partition_offsets(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each block's group `total` and the `_offset` that converts its local counts to group-wide counts.

    `totals` holds each block's `_weight` and the `_origin` at which its local count starts. A group has at
    most one block per partition.
    """
    if by:
        window = Window.partitionBy(*(col("_block")[name] for name in by))
        offset = _preceding_weight_sum(window.orderBy("_block._no")) - col("_origin")
        offsets = totals.select(
            "_block",
            offset.alias("_offset"),
            F.sum("_weight").over(window).alias("total"),
        )
        return materialize_with_size(offsets).for_join
    blocks = sorted(totals.select("_block._no", "_weight", "_origin").collect())
    *prefix_sums, total = accumulate((weight for _, weight, _ in blocks), initial=0)
    rows = [
        ({"_no": block_id}, prefix - origin, total)
        for (block_id, _, origin), prefix in zip(blocks, prefix_sums)
    ]
    return create_small_df(
        totals.sparkSession,
        rows,
        "_block struct<_no: int>, _offset bigint, total bigint",
    )


def _preceding_weight_sum(window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("_weight").over(cumulative_window) - col("_weight")
