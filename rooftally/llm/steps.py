"""Checkpointing of intermediate results, so they survive executor loss and their shuffle files can be deleted."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame

from rooftally.runtime import materialize, materialize_with_metrics

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to shared storage, so an operator needs shuffle disk space for only one step at a time."""
    with _with_shuffle_cleanup(frame) as step_df:
        return materialize(step_df)


def store_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` like `store`, and compute the aggregate `metrics` in the same pass."""
    with _with_shuffle_cleanup(frame) as step_df:
        return materialize_with_metrics(step_df, **metrics)


@contextmanager
def _with_shuffle_cleanup(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield `frame` as a new query whose shuffle files Spark deletes as soon as it completes."""
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield frame.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
