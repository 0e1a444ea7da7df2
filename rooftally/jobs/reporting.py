"""Job run reports. Each is committed in full alongside the job's output and previewed in the `rooftally` logger."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from rooftally.sources.folders import CommitLog
from rooftally.sources.tables import publish_table

log = logging.getLogger(__name__)

# The leading underscore makes readers of the output skip this directory.
_REPORTS_DIR = "_reports"


class Audit:
    """Collects the row count and per-column null counts of `frame` while it is being written."""

    def __init__(self, df: DataFrame):
        self._observation = Observation()
        count_exprs = ", ".join(f"count(`{name}`)" for name in df.columns)
        self.frame = df.observe(
            self._observation, expr(f"array(count(*), {count_exprs})").alias("counts")
        )

    @property
    def n_rows(self) -> int:
        return self._observation.get["counts"][0]

    @property
    def nulls(self) -> dict[str, int]:
        n_rows, *non_null_counts = self._observation.get["counts"]
        return {
            name: n_rows - count
            for name, count in zip(self.frame.columns, non_null_counts, strict=True)
        }


def publish_report(location: str, name: str, report: DataFrame) -> None:
    """Commit a full report for the output in `location` and log its first rows."""
    log_rows(name, publish_table(report, f"{location}/{_REPORTS_DIR}/{name}"))


def read_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the latest version of the named report for the output in `location`."""
    return spark.read.parquet(
        CommitLog(spark, f"{location}/{_REPORTS_DIR}/{name}").latest()
    )


def log_rows(title: str, df: DataFrame, limit: int = 50) -> None:
    """Log the first `limit` rows of `df`."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s", title, "\n".join(f"  {row.asDict()}" for row in df.take(limit))
        )
