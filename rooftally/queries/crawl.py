"""Queries for crawl planning, progress tracking and ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from rooftally.jobs import handover, ingestion, resume, snapshots
from rooftally.plans import crawl
from rooftally.runtime import create_scratch_folder
from rooftally.sources.progress import is_pending, get_latest_states, explode_url_states
from rooftally.sources.tables import CrawlLogs, read_with_min_partitions, read_table


def search_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the search page URLs for each crawl target using its portal's pagination scheme."""
    return crawl.generate_planned_pages(read_table(spark, tables, "crawl_targets"))


def pending_search_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the crawl frontier: planned pages without a usable fetch, with their attempt counts."""
    targets_df = read_table(spark, tables, "crawl_targets")
    fetch_log_df = read_table(spark, tables, "search_pages")
    return ingestion.publish_frontier(
        targets_df, fetch_log_df, create_scratch_folder(spark, "frontier")
    )


def fetch_outcome_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed, blocked and usable fetches per portal, to show where requests are being rejected."""
    return crawl.summarize_fetch_outcomes(
        read_table(spark, tables, "search_pages"),
        read_table(spark, tables, "detail_pages"),
    )


def listing_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the listing URLs from each usable search page."""
    return crawl.extract_listing_links(
        read_with_min_partitions(spark, tables, "search_pages"),
        read_table(spark, tables, "portals"),
    )


def unseen_listing_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listing URLs found on search pages that are not in the listing store."""
    return crawl.find_unseen_links(
        listing_links(spark, tables), read_table(spark, tables, "raw_listings")
    )


def sample_crawl_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 100 unseen listings for the next crawl batch, shuffled so that no portal or search dominates it."""
    return crawl.sample_queue(unseen_listing_urls(spark, tables))


def latest_crawl_state(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each interrupted crawl from its latest valid progress file, and count its invalid files."""
    count_conditions = {
        "n_seen": col("seen"),
        "n_queued": col("queued"),
        "n_pending": is_pending(),
    }
    return (
        explode_url_states(_read_latest_states(spark, tables))
        .groupBy("target_id", "save_id", "saved_at", "invalid_saves")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select("target_id", "save_id", "saved_at", *count_conditions, "invalid_saves")
    )


def visited_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Build the skip list of URLs in the listing store, in a snapshot or seen by an interrupted crawl."""
    store_df = read_table(spark, tables, "raw_listings")
    snapshots_df = read_table(spark, tables, "saved_listings")
    return crawl.build_skip_list(
        store_df, snapshots_df, _read_latest_states(spark, tables)
    )


def discover_crawl_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Find new listing URLs for each main-portal target, stopping at the first page that fails or has no new URLs."""
    logs = CrawlLogs.read(spark, tables)
    targets_df = crawl.filter_main_portal_targets(logs.targets)
    queue_df = crawl.discover_queue(
        targets_df, logs.search_pages, logs.portals, _read_latest_states(spark, tables)
    )
    return queue_df.withColumnRenamed("url", "listing_url")


def target_crawl_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report each target's crawl progress, from pages planned to listings stored."""
    return crawl.compute_coverage(
        CrawlLogs.read(spark, tables), read_table(spark, tables, "raw_listings")
    )


def ingest_all_portals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the ingestion job on a store seeded from `raw_listings` and return the appended listings."""
    initial_df = read_table(spark, tables, "raw_listings")
    appended_df = ingestion.ingest_portals(
        CrawlLogs.read(spark, tables), create_scratch_folder(spark, "store"), initial_df
    )
    return appended_df.select(
        "url",
        "portal",
        "fetch_id",
        "property_type",
        "price",
        "area",
        "price_per_m2",
        "bedrooms",
        "district",
    )


def crawl_to_model_input(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest into a store seeded from `raw_listings`, clean and export it, and return the model input with lineage."""
    output_dir = create_scratch_folder(spark, "handover")
    initial_df = read_table(spark, tables, "raw_listings")
    return handover.prepare_model_input(
        CrawlLogs.read(spark, tables), initial_df, f"{output_dir}/store", output_dir
    )


def refresh_target_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh snapshots seeded from `saved_listings` and return both existing and new rows."""
    logs = CrawlLogs.read(spark, tables)
    initial_df = read_table(spark, tables, "saved_listings")
    refreshed_df = snapshots.refresh_snapshots(
        logs, create_scratch_folder(spark, "snapshots"), initial=initial_df
    )
    return refreshed_df.select(
        "target_id",
        "url",
        "is_new",
        "post_id",
        "price",
        "area",
        "price_per_m2",
        "district",
        "source",
    )


def resume_saved_crawls(spark: SparkSession, tables: str) -> DataFrame:
    """Resume interrupted crawls and report whether each queued listing was saved or failed."""
    logs = CrawlLogs.read(spark, tables)
    progress_df = read_table(spark, tables, "crawl_progress")
    results_df = resume.resume_crawls(
        logs, progress_df, create_scratch_folder(spark, "crawls")
    )
    return results_df.select(
        "target_id",
        "url",
        "status",
        "fetch_id",
        "post_id",
        "price",
        "area",
        "bedrooms",
        "district",
    )


def merge_target_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all snapshots into a single export, deduplicated by `post_id`."""
    return snapshots.merge_snapshots(
        read_table(spark, tables, "saved_listings"),
        create_scratch_folder(spark, "merged"),
    )


def export_listings_json(spark: SparkSession, tables: str) -> DataFrame:
    """Export the saved listings to JSON and read them back."""
    return ingestion.export_json(
        read_table(spark, tables, "saved_listings"),
        create_scratch_folder(spark, "export"),
    )


def _read_latest_states(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_states(read_table(spark, tables, "crawl_progress"))
