"""Check every query that has a SQL equivalent against DuckDB's result."""

import importlib
import inspect

import pytest

from tests.support.compare import assert_rows_equal, run_sql


def _collect_sql_cases():
    for topic in ("cleaning", "crawl", "features", "market", "streams"):
        queries = importlib.import_module(f"rooftally.queries.{topic}")
        statements = vars(importlib.import_module(f"rooftally.queries.{topic}_sql"))
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if name.upper() in statements and not name.startswith("_"):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_collect_sql_cases()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = run_sql(tables, sql)
    result_df = query(spark, tables)
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)
