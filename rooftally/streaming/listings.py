"""Streaming jobs for exports and listings. Results are independent of batch boundaries and restarts."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.plans.cleaning import first_posts, with_price_per_m2
from rooftally.plans.features import KEY
from rooftally.plans.market import CORE_FIELDS, count_core_fields, missing_percentage
from rooftally.plans.pricing import PriceModel
from rooftally.schema import LISTING_SCHEMA
from rooftally.sources.exports import (
    EXPORT_PATTERN,
    RECORD_SCHEMA,
    parse_exports,
    read_exports,
)
from rooftally.sources.folders import escape_glob
from rooftally.streaming.arrivals import Arrivals
from rooftally.streaming.sinks import BatchTable

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def export_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of all ingested CSV export records, with cells stored as strings."""
    return BatchTable(spark, location, RECORD_SCHEMA)


def post_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of snapshot rows deduplicated by post. A lower target or position replaces the stored row."""
    return BatchTable(
        spark,
        location,
        f"row_id bigint, target_id bigint, {LISTING_SCHEMA}",
        first_posts,
        "post_id",
    )


def quality_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of row counts and missing-value percentages per export, overwritten after every batch."""
    missing_pct_schema = ", ".join(
        f"missing_{field}_pct double" for field in CORE_FIELDS
    )
    return BatchTable(
        spark, location, f"source_file string, total_posts bigint, {missing_pct_schema}"
    )


def prediction_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of price tiers and predicted prices for all scored listings."""
    return BatchTable(
        spark, location, f"{KEY} bigint, price_tier string, predicted_vnd double"
    )


def ingest_exports(spark: SparkSession, source: Arrivals, location: str) -> DataFrame:
    """Append each new CSV export to `export_table` exactly once and return the table.

    The stream only discovers new files. They are loaded by the batch reader, which can split oversized files.
    """
    table = export_table(spark, location)

    def append_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in files_df.collect()]
        table.write(read_exports(spark, paths), batch_id)

    reader = (
        source.reader(spark)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", EXPORT_PATTERN)
    )
    source.run(reader.load(source.folder).select("path"), location, append_batch)
    return table.read()


def ingest_archived_exports(
    spark: SparkSession, source: Arrivals, location: str
) -> DataFrame:
    """Like `ingest_exports`, but for exports stored as rows in Parquet archives."""
    table = export_table(spark, location)
    source.run(
        parse_exports(source.rows(spark, "listing_files")), location, table.write
    )
    return table.read()


def merge_posts(spark: SparkSession, source: Arrivals, location: str) -> DataFrame:
    """Upsert incoming snapshot rows into `post_table` and return the table."""
    table = post_table(spark, location)
    source.run(
        with_price_per_m2(source.rows(spark, "saved_listings")), location, table.write
    )
    return table.read()


def monitor_quality(spark: SparkSession, source: Arrivals, location: str) -> DataFrame:
    """Update `quality_table` from incoming raw listings and return it. The state store holds one row per export."""
    missing_pct_cols = (
        missing_percentage(field).alias(f"missing_{field}_pct") for field in CORE_FIELDS
    )
    report_df = count_core_fields(source.rows(spark, "raw_listings")).select(
        "source_file", "total_posts", *missing_pct_cols
    )
    table = quality_table(spark, location)
    source.run(report_df, location, table.replace, mode="complete")
    return table.read()


def score_listings(
    spark: SparkSession, source: Arrivals, model: PriceModel, location: str
) -> DataFrame:
    """Append predictions for incoming listings to `prediction_table` and return it. The model is not refitted."""
    table = prediction_table(spark, location)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            model.score(batch_df).select(KEY, "price_tier", "predicted_vnd"), batch_id
        )

    source.run(source.rows(spark, "model_listings"), location, append_batch)
    return table.read()
