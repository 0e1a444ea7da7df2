"""Ingestion jobs for all portals: the crawl frontier, the listing store, and its JSON export."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rooftally.functions import cells
from rooftally.jobs.reporting import publish_report
from rooftally.operators.ordering import with_row_number
from rooftally.plans.crawl import find_pending_pages, get_target_links
from rooftally.plans.extraction import join_listings, with_source
from rooftally.runtime import materialize_with_metrics, create_small_df
from rooftally.schema import LISTING_FIELDS, LISTING_SCHEMA, LISTING_TEXT_SCHEMA
from rooftally.sources.folders import CommitLog, Folder
from rooftally.sources.formats import read_csv, read_json, write_csv, write_json
from rooftally.sources.tables import CrawlLogs, publish_table


def publish_frontier(
    targets: DataFrame, search_pages: DataFrame, location: str
) -> DataFrame:
    """Commit the search result pages still to be fetched as Parquet, and return the committed table."""
    return publish_table(find_pending_pages(targets, search_pages), location)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the CSV listing store as strings, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, store_path).exists():
        return create_small_df(spark, [], LISTING_TEXT_SCHEMA)
    return read_csv(spark, store_path, LISTING_TEXT_SCHEMA)


def read_all_listings(initial: DataFrame, store_path: str) -> DataFrame:
    """Union `initial` with the ingested listings, which get subsequent row ids and `store_path` as `source_file`."""
    first_id = (initial.agg(F.max("row_id")).first()[0] or 0) + 1
    ingested = with_row_number(
        read_store(initial.sparkSession, store_path), "row_id", ["url"], start=first_id
    )
    return initial.unionByName(
        ingested.withColumn("source_file", lit(store_path)), allowMissingColumns=True
    )


def ingest_portals(
    logs: CrawlLogs, store_path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Append and return the listings on the targets' search result pages that are fetched but not yet stored.

    `initial` holds the store's seed listings, if they are kept in a separate table.
    The store is the job's only state: each file is added atomically, and a restart skips
    exactly the URLs that were already written.
    """
    spark = logs.targets.sparkSession

    def read_stored_urls() -> DataFrame:
        urls = read_store(spark, store_path).select("url")
        urls = urls if initial is None else urls.union(initial.select("url"))
        return urls.where(cells.text("url").isNotNull()).distinct()

    # Every stored URL passes through the full outer join, so the report can count them without rescanning the store.
    links = get_target_links(logs).select("url").distinct()
    observation = Observation()
    all_urls = links.join(
        read_stored_urls().withColumn("stored", lit(True)), "url", "full"
    )
    new_urls = (
        all_urls.observe(observation, count("stored").alias("urls"))
        .where("stored IS NULL")
        .select("url")
    )
    listings = with_source(join_listings(new_urls, logs.detail_pages))
    new_listings, metrics = materialize_with_metrics(
        listings, urls=count(cells.text("url"))
    )
    write_csv(new_listings.select(*LISTING_FIELDS), store_path, append=True)
    n_urls = observation.get["urls"] + metrics["urls"]
    publish_report(
        store_path,
        "stored_urls",
        create_small_df(spark, [(n_urls,)], "stored_urls bigint"),
    )
    return new_listings


def export_json(listings: DataFrame, location: str) -> DataFrame:
    """Commit `row_id` and the listing fields as JSON Lines, replacing the current export, and return the new export."""
    with CommitLog(listings.sparkSession, location).commit() as commit_dir:
        write_json(listings.select("row_id", *LISTING_FIELDS), commit_dir)
    return read_json_export(listings.sparkSession, location)


def read_json_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest JSON export with the listing schema."""
    return read_json(
        spark, CommitLog(spark, location).latest(), f"row_id bigint, {LISTING_SCHEMA}"
    )
