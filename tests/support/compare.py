"""Helpers for reading tables without Spark and comparing query results."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rooftally.schema import TABLE_SCHEMAS


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that `df` has exactly the expected rows, in any order. Columns omitted from an expected row must be null."""
    columns = df.columns
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.get(name) for name in columns) for row in records), key=_sort_key
        )
        for records in (rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(name, a, b)
        }
        assert not differences, f"in row {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(column: str, a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # Ties may round up or down, so the two rounded columns may differ by one in the last decimal place.
        tolerance = {"price_per_m2": 1.01e-4, "price_per_m2_clean": 1.01e-2}.get(
            column, 1e-9
        )
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
