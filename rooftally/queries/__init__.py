"""Named queries. Each takes a SparkSession and the folder of input tables and returns a DataFrame.

Queries that run a full job write to a scratch folder that exists for the lifetime of the application. To keep
the output, call the job in `rooftally.jobs` or `rooftally.streaming` with your own output path.

The `*_sql` modules contain DuckDB SQL reference implementations that the tests compare the queries against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftally.queries import (
    cleaning,
    crawl,
    extraction,
    features,
    market,
    segments,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (crawl, extraction, cleaning, market, features, segments, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
