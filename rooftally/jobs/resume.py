"""Resumable, queue-driven crawl of the main portal.

Each commit holds the records extracted in one batch, as `json` and `csv`, and a full `progress` checkpoint.
Progress has one JSON line per target and URL, so a target's queue never has to fit in a single value. A URL's
status is `seen` (by a previous crawl), `queued`, `saved` (in a commit), or `failed` (no usable fetch).
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from rooftally.jobs.reporting import publish_report
from rooftally.operators.profiling import compute_fill_rates
from rooftally.plans.crawl import (
    TARGET_URL_KEY,
    filter_main_portal_targets,
    resume_queue,
)
from rooftally.plans.extraction import join_listings
from rooftally.portals import lotus
from rooftally.runtime import run_concurrently, materialize, create_small_df
from rooftally.schema import LISTING_FIELDS, LISTING_SCHEMA
from rooftally.sources.folders import CommitLog
from rooftally.sources.formats import read_json, write_csv, write_json
from rooftally.sources.progress import get_latest_states, seen_urls
from rooftally.sources.tables import CrawlLogs

_PROGRESS_SCHEMA = "target_id bigint, url string, status string"
_RECORD_SCHEMA = f"target_id bigint, fetch_id bigint, {LISTING_SCHEMA}"


def read_progress(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed `status` of each `target_id` and `url`."""
    commits = CommitLog(spark, location)
    if not commits.paths():
        return create_small_df(spark, [], _PROGRESS_SCHEMA)
    return read_json(spark, f"{commits.latest()}/progress", _PROGRESS_SCHEMA)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the records from all commits, with `target_id`, `fetch_id` and the listing fields."""
    return read_json(
        spark,
        [f"{path}/json" for path in CommitLog(spark, location).paths().values()],
        _RECORD_SCHEMA,
    )


def resume_crawls(
    logs: CrawlLogs, checkpoints: DataFrame, location: str, legs: int = 1
) -> DataFrame:
    """Process all target queues in `legs` batches, one commit each, and return the `saved` records and `failed` URLs.

    If `location` has queued URLs, the run resumes from them. Otherwise it builds the queues from the
    progress files in `checkpoints` or from the search result pages, which retries failed URLs.
    """
    if legs < 1:
        raise ValueError("A crawl needs at least one leg.")
    spark = checkpoints.sparkSession
    progress = read_progress(spark, location)
    if progress.where("status = 'queued'").isEmpty():
        progress = _plan_crawl(
            replace(logs, targets=filter_main_portal_targets(logs.targets)),
            checkpoints,
            progress,
        )
    for batch_index in range(legs):
        _run_crawl_batch(
            progress,
            logs.detail_pages,
            location,
            pmod(xxhash64("url"), legs) == batch_index,
        )
        progress = read_progress(spark, location)

    records = read_records(spark, location)
    publish_report(
        location,
        "filled_fields",
        compute_fill_rates(records, LISTING_FIELDS).where("n_filled > 0"),
    )
    failed = progress.where("status = 'failed'")
    return records.withColumn("status", lit("saved")).unionByName(
        failed, allowMissingColumns=True
    )


def _plan_crawl(
    logs: CrawlLogs, checkpoints: DataFrame, previous_progress: DataFrame
) -> DataFrame:
    states = materialize(get_latest_states(checkpoints))
    seen = seen_urls(states).distinct().withColumn("status", lit("seen"))
    queued = resume_queue(logs, states).withColumn("status", lit("queued"))
    saved = previous_progress.where("status = 'saved'")
    return materialize(
        seen.union(queued)
        .join(saved, list(TARGET_URL_KEY), "left_anti")
        .unionByName(saved)
    )


def _run_crawl_batch(
    progress: DataFrame, detail_pages: DataFrame, location: str, in_batch: Column
) -> None:
    should_process = (col("status") == "queued") & in_batch
    listings = join_listings(
        progress.where(should_process).select(*TARGET_URL_KEY),
        detail_pages,
        [lotus.PORTAL],
    )
    records = listings.select("target_id", "fetch_id", *LISTING_FIELDS)
    status = (
        when(col("fetch_id").isNotNull(), "saved")
        .when(should_process, "failed")
        .otherwise(col("status"))
    )
    updated_progress = progress.join(
        records.select(*TARGET_URL_KEY, "fetch_id"), list(TARGET_URL_KEY), "left"
    ).select(
        *TARGET_URL_KEY,
        status.alias("status"),
        lit(datetime.now(UTC).isoformat()).alias("saved_at"),
    )
    with CommitLog(progress.sparkSession, location).commit() as commit_dir:
        run_concurrently(
            progress.sparkSession,
            [
                lambda: write_json(records, f"{commit_dir}/json"),
                lambda: write_csv(records, f"{commit_dir}/csv"),
                lambda: write_json(updated_progress, f"{commit_dir}/progress"),
            ],
        )
