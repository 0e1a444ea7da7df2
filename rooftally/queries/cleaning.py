"""Queries that read CSV exports, and clean and audit the listing store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rooftally.jobs.cleaning import clean_exports, clean_store, write_model_input
from rooftally.plans import cleaning
from rooftally.runtime import create_scratch_folder
from rooftally.sources import exports
from rooftally.sources.tables import read_with_min_partitions, read_table

_CLEAN_PRICE_COLUMNS = (
    "property_type",
    "district",
    "price_vnd",
    "area_clean",
    "price_per_m2_clean",
)


def read_listing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Parse all CSV exports into one DataFrame of string values, using each file's own header."""
    return exports.parse_exports(
        read_with_min_partitions(spark, tables, "listing_files")
    )


def listing_file_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit each CSV export for columns that differ from the listing schema and records with the wrong field count."""
    return exports.audit_headers(
        read_with_min_partitions(spark, tables, "listing_files")
    )


def listing_file_checksums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size and MD5 checksum of each input file for lineage tracking."""
    return exports.compute_checksums(read_table(spark, tables, "listing_files"))


def clean_listing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cleaning job on the archived CSV exports and return the main columns of the cleaned table."""
    clean_df = clean_exports(
        read_listing_files(spark, tables), create_scratch_folder(spark, "clean")
    )
    numeric_columns = ("bedrooms", "bathrooms", "floors", "frontage", "acces_road")
    categorical_columns = ("ward", "city", "legal_status", "is_urgent", "has_gym")
    return clean_df.select(
        "file_name",
        "record_no",
        *_CLEAN_PRICE_COLUMNS,
        *numeric_columns,
        *categorical_columns,
    )


def conform_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Cast the raw listings to the listing schema and count the failed casts in each row."""
    return cleaning.cast_to_listing_schema(
        _read_raw_listings(spark, tables).drop("source_file")
    )


def drop_repeated_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate identical rows within each export, returning the first row and size of each group."""
    return cleaning.find_duplicate_groups(_read_raw_listings(spark, tables), ["url"])


def dedupe_across_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per property key, with its occurrence count and the number of exports that contain it."""
    return cleaning.group_by_property_key(_read_raw_listings(spark, tables))


def source_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the properties shared by each pair of exports, to show how much coverage each portal adds."""
    return cleaning.compute_file_overlap(_read_raw_listings(spark, tables))


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows removed by each cleaning stage, per export."""
    return cleaning.count_rows_by_stage(_read_raw_listings(spark, tables))


def price_outlier_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles and IQR bounds for the price per m², and count the outliers on each side."""
    valid_df = cleaning.deduplicate_valid_properties(
        cleaning.with_property_key(_read_raw_listings(spark, tables))
    )
    return cleaning.count_outliers(valid_df, cleaning.Fences.of(valid_df))


def approx_outlier_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the unit price IQR bounds with a quantile sketch to avoid a sort, and count the outliers."""
    valid_df = cleaning.deduplicate_valid_properties(
        cleaning.with_property_key(_read_raw_listings(spark, tables))
    )
    counts_df = cleaning.count_outliers(
        valid_df, cleaning.Fences.of(valid_df, exact=False)
    )
    return counts_df.withColumn("n_outside", col("n_below") + col("n_above")).drop(
        "n_below", "n_above"
    )


def district_price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listings whose price per m² is an outlier within their district."""
    return cleaning.find_district_outliers(_read_raw_listings(spark, tables))


def clean_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cleaning job on the listing store and return the identifier, price and default-filled columns."""
    clean_df = clean_store(
        _read_raw_listings(spark, tables), create_scratch_folder(spark, "clean")
    )
    defaulted_columns = (
        *cleaning.DEFAULTED_NUMERIC_COLUMNS,
        *cleaning.DEFAULTED_STRING_COLUMNS,
        *cleaning.DEFAULTED_BOOLEAN_COLUMNS,
    )
    return clean_df.select(
        "row_id",
        "source_file",
        "post_id",
        "url",
        *_CLEAN_PRICE_COLUMNS,
        *defaulted_columns,
    )


def select_model_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the listing store, export the thirteen model input columns to CSV and read them back."""
    output_dir = create_scratch_folder(spark, "handover")
    clean_store(_read_raw_listings(spark, tables), f"{output_dir}/clean")
    return write_model_input(spark, f"{output_dir}/clean", f"{output_dir}/model_input")


def _read_raw_listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_listings")
