"""End-to-end pipeline from crawl logs to model input, with intermediate results stored as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rooftally.jobs.cleaning import clean_store_to_csv, write_model_input
from rooftally.jobs.ingestion import ingest_portals, read_all_listings
from rooftally.operators.joins import lookup_join
from rooftally.schema import MODEL_INPUT_TYPES
from rooftally.sources.tables import CrawlLogs


def prepare_model_input(
    logs: CrawlLogs, initial: DataFrame, store_path: str, location: str
) -> DataFrame:
    """Ingest new listings into `store_path`, clean them with all existing rows, and commit `clean` and `model_input`.

    Returns the model input rows with `url`, `source` and `is_new`, which flags listings appended by this run.
    Deduplication prefers `initial` rows over ingested ones. Idempotent: a rerun appends nothing and writes the same rows.
    """
    new_urls = ingest_portals(logs, store_path, initial).select(
        "url", lit(True).alias("is_new")
    )
    columns = ("row_id", "url", "source", *MODEL_INPUT_TYPES)
    cleaned = clean_store_to_csv(
        read_all_listings(initial, store_path), f"{location}/clean", columns
    )
    write_model_input(
        initial.sparkSession,
        f"{location}/clean",
        f"{location}/model_input",
        parsed=cleaned,
    )
    flagged = lookup_join(cleaned, new_urls, ["url"], "left")
    return flagged.select(
        "url", "source", col("is_new").isNotNull().alias("is_new"), *MODEL_INPUT_TYPES
    )
