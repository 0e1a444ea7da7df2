"""Jobs that refresh the main portal's per-target snapshots from the crawl logs and merge them."""

import logging
import posixpath
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from rooftally.functions.text import case_when
from rooftally.jobs.reporting import Audit, publish_report
from rooftally.operators.joins import lookup_join
from rooftally.operators.ordering import with_row_number
from rooftally.plans.cleaning import first_posts, with_price_per_m2
from rooftally.plans.crawl import (
    TARGET_URL_KEY,
    filter_main_portal_targets,
    get_target_links,
)
from rooftally.plans.extraction import join_listings
from rooftally.portals import lotus
from rooftally.runtime import materialize, create_small_df
from rooftally.schema import LISTING_FIELDS, LISTING_SCHEMA
from rooftally.sources.folders import CommitLog
from rooftally.sources.formats import read_csv, write_csv, write_csv_per_key
from rooftally.sources.tables import CrawlLogs

log = logging.getLogger(__name__)

_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = "target_id bigint, version string, listings bigint"
_WRITE_ORDER = ("target_id", "is_new", "row_id")


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read the current snapshots with `row_id`, `target_id` and the listing fields. Missing snapshots yield no rows.

    `row_id` follows write order and breaks ties between a target's duplicate posts.
    """
    return _assign_row_ids(_scan(location, _read_manifest(spark, location)))


def refresh_snapshots(
    logs: CrawlLogs,
    location: str,
    *,
    initial: DataFrame | None = None,
    target_names: Collection[str] | None = None,
    start_pages: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add new listings to each target's snapshot, and return all snapshots with an `is_new` flag.

    `initial` seeds the snapshots if `location` has none yet. `target_names` limits the refresh to the given
    targets and carries over the rest, and `start_pages` overrides start pages by target name.
    Only targets that gain rows are written, as `target_id=<id>` CSV partitions. They are committed with a manifest
    mapping each target to its version, so an interrupted run leaves the previous snapshots intact.
    Also publishes the `targets` report.
    """
    spark = logs.targets.sparkSession
    commits = CommitLog(spark, location)
    manifest = _read_manifest(spark, location)
    targets = filter_main_portal_targets(logs.targets)
    selected = _select_targets(targets, target_names, start_pages)
    use_stored = initial is None or bool(commits.paths())

    def read_stored(target_filter: DataFrame, how: str = "left_semi") -> DataFrame:
        return _scan(
            location,
            manifest.join(
                target_filter.select("target_id").distinct(), "target_id", how
            ),
        )

    existing = (
        read_stored(selected)
        if use_stored
        else lookup_join(
            initial, targets.select("target_id"), ["target_id"], "left_semi"
        )
    )
    new_listings = _find_new_listings(replace(logs, targets=selected), existing)
    carried_over = (
        _assign_row_ids(read_stored(new_listings)) if use_stored else existing
    )
    old_df, new_df = (
        df.select(
            "target_id",
            lit(is_new).alias("is_new"),
            col(order_col).alias("row_id"),
            *LISTING_FIELDS,
        )
        for df, is_new, order_col in (
            (carried_over, False, "row_id"),
            (new_listings, True, "fetch_id"),
        )
    )
    # Range partitioning spreads a large target over as many tasks as needed and keeps its files in row order.
    # Fix the partition count, because coalescing by size would leave one task writing thousands of files.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    changed = materialize(
        old_df.union(new_df).repartitionByRange(n_partitions, *_WRITE_ORDER)
    )
    counts = materialize(
        changed.groupBy("target_id").agg(
            expr("count(*) listings"), expr("count_if(is_new) new")
        )
    )
    unchanged_entries = manifest.join(counts, "target_id", "left_anti").withColumn(
        "new", lit(0)
    )
    with commits.commit() as commit_dir:
        sorted_df = changed.sortWithinPartitions(*_WRITE_ORDER)
        write_csv_per_key(
            sorted_df.select("target_id", *LISTING_FIELDS), commit_dir, "target_id"
        )
        new_manifest = counts.withColumn(
            "version", lit(posixpath.basename(commit_dir))
        ).unionByName(unchanged_entries)
        new_manifest.drop("new").write.parquet(f"{commit_dir}/{_MANIFEST_DIR}")
    publish_report(location, "targets", new_manifest.drop("version"))
    unchanged = (
        read_stored(counts, "left_anti").drop("place").withColumn("is_new", lit(False))
    )
    return changed.drop("row_id").unionByName(unchanged)


def merge_snapshots(
    snapshots: DataFrame,
    output_dir: str,
    run_time: datetime | None = None,
    keep_unidentified: bool = False,
) -> DataFrame:
    """Write one row per post as CSV to `<output_dir>/merged_<run time>`, and return the written table."""
    path = f"{output_dir}/merged_{run_time or datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    audit = Audit(with_price_per_m2(first_posts(snapshots, keep_unidentified)))
    write_csv(audit.frame, path)
    log.info(
        "Merged %d snapshot rows into %d posts in %s",
        snapshots.count(),
        audit.n_rows,
        path,
    )
    return read_csv(snapshots.sparkSession, path, audit.frame.schema)


def _read_manifest(spark: SparkSession, location: str) -> DataFrame:
    commits = CommitLog(spark, location)
    if not commits.paths():
        return create_small_df(spark, [], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{commits.latest()}/{_MANIFEST_DIR}"
    )


def _scan(location: str, manifest: DataFrame) -> DataFrame:
    """Read the snapshots in the manifest, with `place` as a write-order sort key. Only the manifest is collected."""
    paths = [
        f"{location}/{row.version}/target_id={row.target_id}"
        for row in manifest.collect()
    ]
    if not paths:
        return create_small_df(
            manifest.sparkSession,
            [],
            f"target_id bigint, place bigint, {LISTING_SCHEMA}",
        )
    # Sort by length first: file names start with the task number, which overflows its padding in very large writes.
    file_name = col("_metadata.file_name")
    sort_key = struct(length(file_name), file_name, monotonically_increasing_id())
    target_id = regexp_extract(
        "_metadata.file_path", "target_id=(-?[0-9]+)/[^/]+$", 1
    ).cast("bigint")
    listings = read_csv(manifest.sparkSession, paths, LISTING_SCHEMA)
    return listings.select(
        target_id.alias("target_id"), sort_key.alias("place"), *LISTING_FIELDS
    )


def _assign_row_ids(snapshots: DataFrame) -> DataFrame:
    return with_row_number(snapshots, "row_id", ["target_id", "place"]).select(
        "row_id", "target_id", *LISTING_FIELDS
    )


def _find_new_listings(logs: CrawlLogs, existing: DataFrame) -> DataFrame:
    """Return the fetched listings on each target's search result pages that are not in its `existing` snapshot."""
    new_links = get_target_links(logs).join(
        existing.select(*TARGET_URL_KEY).distinct(), list(TARGET_URL_KEY), "left_anti"
    )
    named_links = lookup_join(
        new_links, logs.targets.select("target_id", "target_name"), ["target_id"]
    )
    return join_listings(named_links, logs.detail_pages, [lotus.PORTAL]).withColumn(
        "source", col("target_name")
    )


def _select_targets(
    targets: DataFrame,
    names: Collection[str] | None,
    start_pages: Mapping[str, int] | None,
) -> DataFrame:
    name_col = col("target_name")
    if names is not None:
        targets = targets.where(name_col.isin(list(names)))
    if start_pages:
        override = case_when(
            (name_col == name, page) for name, page in start_pages.items()
        )
        targets = targets.withColumn(
            "start_page", override.otherwise(col("start_page"))
        )
    return targets
