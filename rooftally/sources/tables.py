"""Read Parquet input tables with their declared schemas and commit output tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftally.runtime import create_scratch_folder, ensure_min_partitions
from rooftally.schema import TABLE_SCHEMAS
from rooftally.sources.folders import CommitLog


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_with_min_partitions(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Read a table with at least one partition per core, for expensive per-row work such as parsing pages."""
    return ensure_min_partitions(read_table(spark, folder, table_name))


def publish_table(df: DataFrame, location: str) -> DataFrame:
    """Commit `df` as the next version of `location` and return a DataFrame backed by the written files."""
    with CommitLog(df.sparkSession, location).commit() as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_table(df: DataFrame, prefix: str) -> DataFrame:
    """Stage a wide intermediate DataFrame as Parquet until the application exits.

    Parquet uses far less disk space than a checkpoint and allows column pruning in later passes.
    """
    return publish_table(df, create_scratch_folder(df.sparkSession, prefix))


@dataclass(frozen=True)
class CrawlLogs:
    """A crawl's configuration tables (targets and portals) and fetch logs (search and detail pages)."""

    targets: DataFrame
    portals: DataFrame
    search_pages: DataFrame
    detail_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "CrawlLogs":
        return cls(
            targets=read_table(spark, folder, "crawl_targets"),
            portals=read_table(spark, folder, "portals"),
            search_pages=read_with_min_partitions(spark, folder, "search_pages"),
            detail_pages=read_with_min_partitions(spark, folder, "detail_pages"),
        )
