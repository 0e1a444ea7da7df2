"""File sources for watched folders, and helpers for running streaming queries over them."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from rooftally.schema import TABLE_SCHEMAS

Sink = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changelog to the checkpoint location instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, without overriding user settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Arrivals:
    """A streaming file source. Queries trigger every `interval` (e.g. `1 minute`) if set, or stop once caught up."""

    folder: str
    files_per_batch: int = 10_000
    interval: str | None = None

    @classmethod
    def in_batches(cls, folder: str, n_files: int, n_batches: int) -> "Arrivals":
        """Create a source that reads a folder's existing files in roughly `n_batches` micro-batches."""
        return cls(
            folder, min(max(math.ceil(n_files / n_batches), 1), cls.files_per_batch)
        )

    @classmethod
    def replay(cls, df: DataFrame, key: str, folder: str, n_batches: int) -> "Arrivals":
        """Write `df` to `folder` and return a source that replays its rows in micro-batches, out of `key` order."""
        batched_df = df.withColumn("batch", pmod(xxhash64(key), n_batches))
        batched_df.write.partitionBy("batch").parquet(folder)
        n_files = df.sparkSession.read.format("binaryFile").load(folder).count()
        return cls.in_batches(folder, n_files, n_batches)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that processes each file once, regardless of its age on arrival."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def rows(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream Parquet files from the folder recursively, using the declared schema of `table_name`."""
        return (
            self.reader(spark)
            .schema(TABLE_SCHEMAS[table_name])
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def run(
        self, stream_df: DataFrame, location: str, sink: Sink, mode: str = "append"
    ) -> None:
        """Pass each micro-batch to `sink`, resuming from the checkpoint stored with the output in `location`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{location}/progress"
        )
        query = writer.trigger(**trigger).foreachBatch(sink).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
