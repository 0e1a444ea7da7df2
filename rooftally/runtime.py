"""Runtime utilities for multi-pass jobs: shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftally.sources.folders import Folder

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. `spark.checkpoint.dir` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temporary_folder(
                spark, f"file:{tempfile.gettempdir()}", "rooftally"
            )
        )
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return _create_temporary_folder(spark, get_shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it is computed only once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and evaluate the aggregate `metrics` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan for expensive per-row work, shuffling only if it has fewer partitions than cores."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as metrics. Uses Arrow to avoid Python workers."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    folder = Folder(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary()
    return folder.path
