"""Queries for district price statistics and data quality by source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rooftally.functions import cells
from rooftally.functions.places import canonical_district
from rooftally.jobs.market import publish_overview, score_source_quality
from rooftally.operators.ordering import with_row_number
from rooftally.operators.profiling import compute_fill_rates
from rooftally.operators.quantiles import compute_medians
from rooftally.plans import market
from rooftally.plans.cleaning import with_property_key
from rooftally.runtime import create_scratch_folder
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.tables import read_table


def district_market_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listing count and median price per square metre (million VND) by district parsed from the address."""
    return publish_overview(
        *_read_listings_and_portals(spark, tables),
        create_scratch_folder(spark, "overview")
    )


def source_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each portal's listing count and its fill rates for area and bedrooms."""
    return score_source_quality(*_read_listings_and_portals(spark, tables))


def missing_rate_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the missing rates of price, area, bedrooms and bathrooms for each registered portal."""
    return market.missing_rates(*_read_listings_and_portals(spark, tables))


def source_price_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return each portal's median price and area over listings that pass the range checks."""
    return market.summarize_portal_prices(*_read_listings_and_portals(spark, tables))


def column_fill_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the missing and populated values of each field in each export."""
    listings_df = read_table(spark, tables, "raw_listings").withColumns(
        cells.texts(LISTING_FIELDS)
    )
    return compute_fill_rates(listings_df, LISTING_FIELDS, ["source_file"])


def approx_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct URL, title and label counts per export, to size deduplication and encoding."""
    return market.estimate_label_cardinalities(
        read_table(spark, tables, "raw_listings")
    )


def canonical_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's canonical district by loose (substring) and strict (whole district number) matching."""
    address = col("address_full")
    return read_table(spark, tables, "raw_listings").select(
        "row_id",
        canonical_district(address).alias("district_loose"),
        canonical_district(address, whole_numbers=True).alias("district_strict"),
    )


def clean_district_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw listings and rank districts by median price per square metre."""
    medians_df = market.compute_district_medians(
        with_property_key(read_table(spark, tables, "raw_listings"))
    )
    ranked_df = with_row_number(
        medians_df, "price_rank", [desc("median_price_per_m2"), "district"], start=1
    )
    return ranked_df.withColumn("price_rank", col("price_rank").cast("int"))


def approx_district_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each district's median unit price, area and price in the model input, using single-pass sketches."""
    medians_df = compute_medians(
        read_table(spark, tables, "model_listings"),
        ["district"],
        market.MEDIANS,
        exact=False,
    )
    return medians_df.withColumnRenamed("n_rows", "listings")


def district_price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 40-bin price histogram for each district in the model input."""
    return market.compute_price_histogram(
        read_table(spark, tables, "model_listings"), "district"
    )


def _read_listings_and_portals(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "raw_listings"), read_table(
        spark, tables, "portals"
    )
