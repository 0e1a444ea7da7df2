"""Queries that replay a stored table through a streaming job in micro-batches and return the final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally.functions.text import format_time
from rooftally.jobs.training import load_price_model, publish_price_model
from rooftally.plans.pricing import ridge_on_all
from rooftally.runtime import create_scratch_folder
from rooftally.sources.tables import read_with_min_partitions, read_table
from rooftally.streaming import listings, pages
from rooftally.streaming.arrivals import Arrivals

REPLAY_BATCH_COUNT = 3


def stream_ingest_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the new listings added by streaming extraction, deduplicated by URL."""
    source = _replay(
        read_with_min_partitions(spark, tables, "detail_pages"), "fetch_id"
    )
    added_df = pages.ingest_listings(
        source,
        read_table(spark, tables, "raw_listings"),
        create_scratch_folder(spark, "store"),
    )
    return added_df.select(
        "url",
        "portal",
        "fetch_id",
        "property_type",
        "price",
        "area",
        "bedrooms",
        "district",
    )


def stream_ingest_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each portal's running totals of fetches, rejected fetches and distinct listings."""
    source = _replay(read_table(spark, tables, "detail_pages"), "fetch_id")
    return pages.track_ingestion_totals(
        spark, source, create_scratch_folder(spark, "totals")
    )


def stream_link_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Return the queue of listing URLs not yet stored, with the times they were first and last seen on search pages."""
    source = _replay(read_table(spark, tables, "search_pages"), "fetch_id")
    portals_df = read_table(spark, tables, "portals")
    existing_df = read_table(spark, tables, "raw_listings")
    queue_df = pages.discover_links(
        source, portals_df, existing_df, create_scratch_folder(spark, "queue")
    )
    time_cols = (
        format_time(col(name)).alias(name) for name in ("first_seen", "last_seen")
    )
    return queue_df.select(col("url").alias("listing_url"), *time_cols)


def stream_listing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records of the archived CSV exports, appended as the files arrive."""
    source = _replay(read_table(spark, tables, "listing_files"), "file_name")
    records_df = listings.ingest_archived_exports(
        spark, source, create_scratch_folder(spark, "records")
    )
    return records_df.select(
        "file_name", "url", "property_type", "district", "price", "area"
    )


def stream_merge_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert incoming listings and return the resulting table, with one row per post."""
    source = _replay(read_table(spark, tables, "saved_listings"), "row_id")
    posts_df = listings.merge_posts(
        spark, source, create_scratch_folder(spark, "posts")
    )
    return posts_df.select(
        "row_id", "target_id", "post_id", "url", "price", "area", "price_per_m2"
    )


def stream_source_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each export's running missing rates for price, area, bedrooms and bathrooms."""
    source = _replay(read_table(spark, tables, "raw_listings"), "row_id")
    return listings.monitor_quality(
        spark, source, create_scratch_folder(spark, "quality")
    )


def stream_score_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload a ridge model, then use it to predict prices for incoming listings."""
    listings_df = read_table(spark, tables, "model_listings")
    model_path = create_scratch_folder(spark, "model")
    publish_price_model(spark, ridge_on_all(listings_df), model_path)
    model = load_price_model(spark, model_path)
    return listings.score_listings(
        spark,
        _replay(listings_df, "listing_id"),
        model,
        create_scratch_folder(spark, "predictions"),
    )


def _replay(table: DataFrame, key: str) -> Arrivals:
    return Arrivals.replay(
        table,
        key,
        f"{create_scratch_folder(table.sparkSession, 'replay')}/files",
        REPLAY_BATCH_COUNT,
    )
