"""Run a job from the command line: `python -m rooftally JOB --input FOLDER --output FOLDER`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs import (
    cleaning,
    explanation,
    handover,
    ingestion,
    market,
    resume,
    segments,
    snapshots,
    training,
)
from rooftally.jobs.reporting import log_rows
from rooftally.plans.pricing import PriceModel
from rooftally.queries import named_queries
from rooftally.session import build_session
from rooftally.sources.exports import audit_exports
from rooftally.sources.folders import CommitLog
from rooftally.sources.tables import CrawlLogs, publish_table
from rooftally.streaming import listings, pages
from rooftally.streaming.arrivals import Arrivals


@dataclass(frozen=True)
class JobContext:
    """The Spark session and parsed arguments, with accessors for common job inputs."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        """Read a table with its stored schema, so jobs can skip optional columns and fail on missing required ones."""
        return self.spark.read.parquet(f"{self.args.input}/{name}.parquet")

    @property
    def logs(self) -> CrawlLogs:
        return CrawlLogs.read(self.spark, self.args.input)

    @property
    def store(self) -> DataFrame:
        """The listing store, including the `ingest` output in `--ingested` if given."""
        initial_df = self.table("raw_listings")
        return (
            ingestion.read_all_listings(initial_df, self.args.ingested)
            if self.args.ingested
            else initial_df
        )

    @property
    def portal_rows(self) -> tuple[DataFrame, DataFrame]:
        """The listings and portals. Listings come from the registered files in `--exports` if given, else the store."""
        portals_df = self.table("portals")
        exports_path = self.args.exports
        return (
            market.read_registered_exports(portals_df, exports_path)
            if exports_path
            else self.table("raw_listings")
        ), portals_df

    @property
    def model_input(self) -> DataFrame:
        """The model input at `--input`: a CSV file, the output of `model-input` or the `model_listings` table."""
        commit_log = CommitLog(self.spark, self.args.input)
        if self.args.input.endswith(".csv"):
            return cleaning.read_model_input(self.spark, self.args.input)
        if commit_log.paths():
            return cleaning.read_model_input(self.spark, commit_log.latest())
        return self.table("model_listings")

    @property
    def model(self) -> PriceModel:
        return training.load_price_model(self.spark, self.args.model)

    @property
    def arrivals(self) -> Arrivals:
        return Arrivals(self.args.watch, self.args.files_per_batch, self.args.interval)

    @property
    def output(self) -> str:
        return self.args.output


@dataclass(frozen=True)
class Job:
    summary: str
    options: Sequence[str]
    run: Callable[[JobContext], DataFrame]


def _parse_start_page(text: str) -> tuple[str, int]:
    name, _, page = text.rpartition("=")
    return name, int(page)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _publish_query(run: JobContext) -> DataFrame:
    return publish_table(
        named_queries()[run.args.name](run.spark, run.args.input), run.output
    )


_OPTIONS = {
    "name": {
        "choices": list(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--output": {"required": True, "help": "where the job commits its results"},
    "--conf": {
        "action": "append",
        "type": _parse_setting,
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    },
    "--input": {
        "required": True,
        "help": "the input folder; unless said otherwise, it holds <table>.parquet",
    },
    "--target": {
        "action": "append",
        "help": "refresh only the target of this name; may be repeated",
    },
    "--start-page": {
        "action": "append",
        "type": _parse_start_page,
        "default": [],
        "metavar": "TARGET=PAGE",
    },
    "--keep-unidentified": {
        "action": "store_true",
        "help": "keep every row without a post id, not just the first",
    },
    "--exports": {
        "help": "read each portal's CSV export from this folder, in place of the listing store"
    },
    "--ingested": {
        "help": "the output of `ingest`, whose ads then count as part of the listing store"
    },
    "--store": {
        "required": True,
        "help": "the CSV store to which new ads are appended",
    },
    "--market": {
        "required": True,
        "help": "the output location of `segments` or `train`",
    },
    "--legs": {
        "type": int,
        "default": 1,
        "help": "how many times to commit along the way",
    },
    "--model": {"required": True, "help": "the output location of a training job"},
    "--watch": {"required": True, "help": "the folder in which files arrive"},
    "--interval": {
        "help": "keep watching at this interval, such as '1 minute'; by default, stop once caught up"
    },
    "--files-per-batch": {"type": int, "default": Arrivals.files_per_batch},
}
_BATCH_OPTIONS = ("--input",)
_STREAM_OPTIONS = ("--watch", "--interval", "--files-per-batch")

JOBS = {
    "frontier": Job(
        "list the result pages that still need fetching",
        _BATCH_OPTIONS,
        lambda run: ingestion.publish_frontier(
            run.table("crawl_targets"), run.table("search_pages"), run.output
        ),
    ),
    "ingest": Job(
        "append the new ads of all portals to the CSV store",
        _BATCH_OPTIONS,
        lambda run: ingestion.ingest_portals(
            run.logs, run.output, run.table("raw_listings")
        ),
    ),
    "refresh": Job(
        "add new ads to each main-portal target's snapshot",
        (*_BATCH_OPTIONS, "--target", "--start-page"),
        lambda run: snapshots.refresh_snapshots(
            run.logs,
            run.output,
            initial=run.table("saved_listings"),
            target_names=run.args.target,
            start_pages=dict(run.args.start_page),
        ),
    ),
    "resume": Job(
        "finish the stopped queue-driven crawls",
        (*_BATCH_OPTIONS, "--legs"),
        lambda run: resume.resume_crawls(
            run.logs, run.table("crawl_progress"), run.output, run.args.legs
        ),
    ),
    "merge": Job(
        "merge the snapshots in the output of `refresh` into one row per post",
        (*_BATCH_OPTIONS, "--keep-unidentified"),
        lambda run: snapshots.merge_snapshots(
            snapshots.read_snapshots(run.spark, run.args.input),
            run.output,
            keep_unidentified=run.args.keep_unidentified,
        ),
    ),
    "export": Job(
        "export the saved listings as JSON",
        _BATCH_OPTIONS,
        lambda run: ingestion.export_json(run.table("saved_listings"), run.output),
    ),
    "clean": Job(
        "clean the listing store",
        (*_BATCH_OPTIONS, "--ingested"),
        lambda run: cleaning.clean_store(run.store, run.output),
    ),
    "audit-files": Job(
        "check the headers and record lengths of a folder of data-*.csv exports",
        _BATCH_OPTIONS,
        lambda run: publish_table(audit_exports(run.spark, run.args.input), run.output),
    ),
    "clean-files": Job(
        "clean a folder of data-*.csv exports",
        _BATCH_OPTIONS,
        lambda run: cleaning.clean_export_folder(run.spark, run.args.input, run.output),
    ),
    "model-input": Job(
        "keep the modelling columns of the output of `clean` or `clean-files`",
        _BATCH_OPTIONS,
        lambda run: cleaning.write_model_input(run.spark, run.args.input, run.output),
    ),
    "prepare": Job(
        "ingest new ads, clean the grown store and write the model input",
        (*_BATCH_OPTIONS, "--store"),
        lambda run: handover.prepare_model_input(
            run.logs, run.table("raw_listings"), run.args.store, run.output
        ),
    ),
    "overview": Job(
        "rank the districts by ads and by median price per m²",
        (*_BATCH_OPTIONS, "--exports"),
        lambda run: market.publish_overview(*run.portal_rows, run.output),
    ),
    "sources": Job(
        "compare the portals by size, missing values and typical prices",
        (*_BATCH_OPTIONS, "--exports"),
        lambda run: market.publish_source_reports(*run.portal_rows, run.output),
    ),
    "segments": Job(
        "label the model input with segments, tiers and anomalies",
        _BATCH_OPTIONS,
        lambda run: segments.label_segments(run.model_input, run.output),
    ),
    "screen": Job(
        "give the output of `clean` or `clean-files` the tiers and anomaly flags of a saved market",
        (*_BATCH_OPTIONS, "--market"),
        lambda run: segments.screen_listings(
            cleaning.read_clean_table(run.spark, run.args.input),
            run.args.market,
            run.output,
        ),
    ),
    "compare": Job(
        "compare the three price models and save the best",
        _BATCH_OPTIONS,
        lambda run: training.compare_models(run.model_input, run.output),
    ),
    "train": Job(
        "run the whole modelling job and record its lineage",
        _BATCH_OPTIONS,
        lambda run: training.train_and_register(
            run.model_input, run.output, input_name=run.args.input
        ),
    ),
    "train-from-store": Job(
        "clean the listing store and train a price model on it",
        (*_BATCH_OPTIONS, "--ingested"),
        lambda run: training.train_from_store(run.store, run.output),
    ),
    "score": Job(
        "price the listings of a model input with a saved model",
        (*_BATCH_OPTIONS, "--model"),
        lambda run: training.publish_predictions(
            run.model, run.model_input, run.output
        ),
    ),
    "explain": Job(
        "split a saved model's predictions for a model input into the contributions of its features",
        (*_BATCH_OPTIONS, "--model"),
        lambda run: explanation.explain_predictions(
            run.model, run.model_input, run.output
        ),
    ),
    "query": Job(
        "run a named query and save its result as Parquet",
        ("name", *_BATCH_OPTIONS),
        _publish_query,
    ),
    "stream-listings": Job(
        "extract arriving ad pages that the store lacks",
        (*_BATCH_OPTIONS, *_STREAM_OPTIONS),
        lambda run: pages.ingest_listings(
            run.arrivals, run.table("raw_listings"), run.output
        ),
    ),
    "stream-links": Job(
        "queue the unstored ads on arriving result pages",
        (*_BATCH_OPTIONS, *_STREAM_OPTIONS),
        lambda run: pages.discover_links(
            run.arrivals, run.table("portals"), run.table("raw_listings"), run.output
        ),
    ),
    "stream-totals": Job(
        "count arriving ad pages per portal",
        _STREAM_OPTIONS,
        lambda run: pages.track_ingestion_totals(run.spark, run.arrivals, run.output),
    ),
    "stream-files": Job(
        "append arriving CSV exports to one table",
        _STREAM_OPTIONS,
        lambda run: listings.ingest_exports(run.spark, run.arrivals, run.output),
    ),
    "stream-posts": Job(
        "upsert arriving snapshot rows by post",
        _STREAM_OPTIONS,
        lambda run: listings.merge_posts(run.spark, run.arrivals, run.output),
    ),
    "stream-quality": Job(
        "monitor the missing values of arriving store rows",
        _STREAM_OPTIONS,
        lambda run: listings.monitor_quality(run.spark, run.arrivals, run.output),
    ),
    "stream-scores": Job(
        "price arriving listings with a saved model",
        ("--model", *_STREAM_OPTIONS),
        lambda run: listings.score_listings(
            run.spark, run.arrivals, run.model, run.output
        ),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="rooftally", description="Property-listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.summary, description=job.summary
        )
        for option in (*job.options, "--output", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"rooftally {args.job}", dict(args.conf)
    )
    log_rows("Result", JOBS[args.job].run(JobContext(spark, args)), limit=5)
