"""Helpers for applying Python functions to a task's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rooftally.runtime import arrow_schema

Row = dict[str, Any]

_OUTPUT_BATCH_ROWS = 10_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise `func` as an Arrow UDF. Numeric arrays are passed in, and may be returned, as NumPy arrays."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*map(_iter_values, columns), strict=True)],
            arrow_type,
        )

    return arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[list[Row]]], Iterable[Row]],
    schema: str,
) -> DataFrame:
    """Group rows by `key` and call `func` on an iterator of each partition's groups. The caller must bound group size.

    Unlike `applyInArrow`, this avoids one Arrow batch per group, which matters when most groups have only a few rows.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(batch.schema.names, values, strict=True))
            for batch in batches
            for values in zip(*map(_iter_values, batch.columns), strict=True)
        )
        groups = (list(group) for _, group in groupby(rows, itemgetter(key)))
        for results in batched(func(groups), _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(results), output_schema)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless it is already configured.

    Even idle workers retain several times the memory of their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def _iter_values(column: pa.Array) -> Iterator[Any]:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return (
            scalar.values.to_numpy(zero_copy_only=False) if scalar.is_valid else None
            for scalar in column
        )
    return (scalar.as_py() for scalar in column)
