"""Jobs that clean listings and export the result as model input."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from rooftally.functions import cells
from rooftally.jobs.reporting import Audit, log_rows, publish_report
from rooftally.operators.ordering import with_row_number
from rooftally.plans.cleaning import Fences, clean
from rooftally.runtime import materialize, create_scratch_folder, create_small_df
from rooftally.schema import MODEL_INPUT_TYPES
from rooftally.sources.exports import read_exports
from rooftally.sources.folders import CommitLog, Folder
from rooftally.sources.formats import read_csv, read_csv_cells, write_csv
from rooftally.sources.tables import publish_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_CSV_SCHEMA_FILE = "schema.json"


def clean_store(
    raw_df: DataFrame, location: str, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Clean the raw listings, commit them as Parquet to `location` and return the stored table."""
    cleaned_df, fences = clean(raw_df, order_by)
    audit = Audit(cleaned_df)
    stored_df = publish_table(audit.frame, location)
    _publish_cleaning_reports(location, audit, fences, stored_df.orderBy(*order_by))
    return stored_df


def clean_store_to_csv(
    raw_df: DataFrame, location: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Clean the raw listings like `clean_store`, but commit `listings` as CSV.

    Every CSV scan parses all columns, so the requested `columns` are read back once and returned materialised.
    """
    cleaned_df, fences = clean(raw_df)
    audit = Audit(cleaned_df)
    with CommitLog(raw_df.sparkSession, location).commit() as folder:
        _write_listings(audit.frame, folder)
    stored_df = read_clean_table(raw_df.sparkSession, location)
    file_name = stored_df.metadataColumn("_metadata")["file_name"]
    parsed_df = materialize(
        stored_df.select(
            *columns, col("row_id").alias("_row"), file_name.alias("_file")
        )
    )
    # The preview needs all columns, so scan only the files that contain its rows.
    preview_files = [
        name
        for _, name in parsed_df.select("_row", "_file")
        .orderBy("_row")
        .take(PREVIEW_ROWS)
    ]
    _publish_cleaning_reports(
        location,
        audit,
        fences,
        stored_df.where(file_name.isin(preview_files)).orderBy("row_id"),
    )
    return parsed_df.drop("_row", "_file")


def clean_export_folder(spark: SparkSession, exports: str, location: str) -> DataFrame:
    """Read a folder of CSV exports and clean them with `clean_exports`."""
    return clean_exports(read_exports(spark, exports), location)


def clean_exports(records: DataFrame, location: str) -> DataFrame:
    """Clean the records of CSV exports, commit `listings` and `records_per_file` as CSV and return the listings."""
    spark = records.sparkSession
    order_by = ("file_name", "record_no")
    # Stage as Parquet so the records are parsed once and later scans benefit from column pruning.
    staged_df = publish_table(records, create_scratch_folder(spark, "records"))
    record_counts_df = staged_df.groupBy("file_name").agg(count("*").alias("records"))
    cleaned_df, fences = clean(staged_df, order_by)
    audit = Audit(cleaned_df)
    with CommitLog(spark, location).commit() as folder:
        _write_listings(audit.frame, folder)
        write_csv(record_counts_df, f"{folder}/records_per_file")
    stored_df = read_clean_table(spark, location)
    log_rows(
        "Records read from the largest files",
        record_counts_df.orderBy(desc("records"), "file_name"),
    )
    _publish_cleaning_reports(location, audit, fences, stored_df.orderBy(*order_by))
    return stored_df


def read_clean_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest table committed to `location` by a cleaning job, using its saved schema."""
    folder = CommitLog(spark, location).latest()
    if not Folder(spark, f"{folder}/{_CSV_SCHEMA_FILE}").exists():
        return spark.read.parquet(folder)
    return read_csv(
        spark,
        f"{folder}/listings",
        StructType.fromJson(Folder(spark, folder).read_json(_CSV_SCHEMA_FILE)),
    )


def write_model_input(
    spark: SparkSession,
    clean_location: str,
    location: str,
    keys: Sequence[str] = (),
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Commit the clean table's `keys` and available modelling columns as CSV, and return the stored result.

    If these columns have already been read from `clean_location`, pass them as `parsed` to avoid rereading them.
    """
    cleaned_df = read_clean_table(spark, clean_location) if parsed is None else parsed
    audit = Audit(
        cleaned_df.select(
            *keys, *(name for name in MODEL_INPUT_TYPES if name in cleaned_df.columns)
        )
    )
    with CommitLog(spark, location).commit() as folder:
        write_csv(audit.frame, folder)
    stored_df = read_csv(spark, folder, audit.frame.schema)
    log.info(
        "Model input: %d rows; columns kept and their nulls: %s",
        audit.n_rows,
        audit.nulls,
    )
    _publish_table_reports(location, audit, stored_df)
    return stored_df


def read_model_input(spark: SparkSession, path: str) -> DataFrame:
    """Read model input from CSV, parse its numeric columns and add the `listing_id` that modelling jobs require.

    Rows are numbered in order of their values, so the ids, and therefore the train/test split, are deterministic
    regardless of how the rows are distributed across files.
    """
    raw_df = read_csv_cells(spark, path)
    columns = [name for name in MODEL_INPUT_TYPES if name in raw_df.columns]
    typed_df = cells.parse_numeric_columns(
        raw_df.select(*columns),
        [name for name in columns if MODEL_INPUT_TYPES[name] == "double"],
    )
    # Salt the sort key to spread duplicate rows across tasks. They are interchangeable, so any salt value works.
    salted_df = typed_df.withColumn("_copy", monotonically_increasing_id())
    return with_row_number(
        salted_df, "listing_id", [*columns, "_copy"], start=1
    ).select("listing_id", *columns)


def _write_listings(table: DataFrame, folder: str) -> None:
    write_csv(table, f"{folder}/listings")
    Folder(table.sparkSession, folder).write_json(
        _CSV_SCHEMA_FILE, table.schema.jsonValue()
    )


def _publish_cleaning_reports(
    location: str, audit: Audit, fences: Fences, sorted_df: DataFrame
) -> None:
    log.info("Clean table: %d rows; nulls per column: %s", audit.n_rows, audit.nulls)
    log.info(
        "Price per m² kept from %s to %s VND; %d outliers removed",
        fences.lower_bound,
        fences.upper_bound,
        fences.n_valid - audit.n_rows,
    )
    bounds = {"lower_bound": fences.lower_bound, "upper_bound": fences.upper_bound}
    metrics = {name: lit(bound).cast("double") for name, bound in bounds.items()}
    _publish_table_reports(
        location,
        audit,
        sorted_df,
        **metrics,
        outliers_removed=lit(fences.n_valid - audit.n_rows),
    )


def _publish_table_reports(
    location: str, audit: Audit, rows: DataFrame, **figures: Column
) -> None:
    """Commit a `first_rows` preview and a `summary` of the row count, null counts and extra metrics in `figures`."""
    spark = rows.sparkSession
    summary_df = create_small_df(
        spark, [(audit.n_rows, audit.nulls)], "n_rows bigint, nulls map<string, bigint>"
    )
    reports = {
        "summary": summary_df.withColumns(figures),
        "first_rows": rows.limit(PREVIEW_ROWS),
    }
    for name, report_df in reports.items():
        publish_report(location, name, report_df)
