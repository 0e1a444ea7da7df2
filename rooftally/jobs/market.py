"""Jobs that publish the market and source reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rooftally.plans import market
from rooftally.runtime import materialize
from rooftally.sources.exports import read_named_exports
from rooftally.sources.folders import CommitLog
from rooftally.sources.formats import write_csv

log = logging.getLogger(__name__)


def read_registered_exports(portals: DataFrame, export_dir: str) -> DataFrame:
    """Read each portal's `export_file` from `export_dir` and add `source_file`. Missing files are skipped."""
    file_names = [name for (name,) in portals.select("export_file").collect()]
    return read_named_exports(
        portals.sparkSession, export_dir, file_names
    ).withColumnRenamed("file_name", "source_file")


def publish_overview(raw_df: DataFrame, portals: DataFrame, location: str) -> DataFrame:
    """Commit the district overview as CSV, ranked `by_listings` and `by_median`, and return `by_listings`."""
    overview = materialize(market.summarize_districts(raw_df, portals))
    # There is at most one row per known district, so each ranking fits in a single file.
    rankings = {
        name: overview.coalesce(1).sortWithinPartitions(desc(metric), "district")
        for name, metric in (
            ("by_listings", "listings"),
            ("by_median", "median_price_per_m2"),
        )
    }
    with CommitLog(raw_df.sparkSession, location).commit() as commit_dir:
        for name, ranking in rankings.items():
            write_csv(ranking, f"{commit_dir}/{name}")
    return rankings["by_listings"]


def score_source_quality(raw_df: DataFrame, portals: DataFrame) -> DataFrame:
    """Return quality metrics for each portal with rows, and log a warning for each portal without."""
    quality = materialize(market.compute_source_quality(raw_df, portals))
    for (portal,) in quality.where("total_posts = 0").select("portal").collect():
        log.warning("The export of portal %s has no rows", portal)
    return quality.where("total_posts > 0")


def publish_source_reports(
    raw_df: DataFrame, portals: DataFrame, location: str
) -> DataFrame:
    """Commit the per-portal `quality`, `missing_rates` and `prices` reports as CSV, and return `quality`."""
    reports = {
        "quality": score_source_quality(raw_df, portals),
        "missing_rates": market.missing_rates(raw_df, portals),
        "prices": market.summarize_portal_prices(raw_df, portals),
    }
    with CommitLog(raw_df.sparkSession, location).commit() as commit_dir:
        for name, report in reports.items():
            write_csv(report, f"{commit_dir}/{name}")
    return reports["quality"]
