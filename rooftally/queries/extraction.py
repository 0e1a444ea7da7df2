"""Queries that parse detail pages: full listing extraction, individual rule sets and audits of raw text values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_replace

from rooftally.functions import cells
from rooftally.functions.text import classify_by_keywords
from rooftally.functions.values import (
    parse_flag,
    parse_integer,
    parse_number,
    parse_price,
)
from rooftally.operators.profiling import compute_fill_rates
from rooftally.plans.cleaning import PROPERTY_KEY
from rooftally.plans.extraction import (
    count_element_texts,
    extract_earliest_listings,
    deduplicate_fetches,
    extract_fields,
    extract_listings,
)
from rooftally.plans.market import compute_district_medians
from rooftally.portals import bamboo, lotus, mango, palm, reed
from rooftally.portals.rules import PageRules, Portal
from rooftally.schema import LISTING_FIELDS
from rooftally.sources.tables import read_with_min_partitions

_BASIC_FIELDS = ("url", "property_type", "price", "area", "price_per_m2", "bedrooms")
_BUILDING_FIELDS = ("floors", "house_direction", "legal_status")
_ADDRESS_FIELDS = ("address_full", "ward", "district", "city")


def parse_price_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct price string on the detail pages with its count and parsed value in million VND."""
    text_counts_df = count_element_texts(_read_detail_pages(spark, tables), ".price")
    return text_counts_df.select(
        col("text").alias("price_text"),
        "occurrences",
        parse_price(col("text")).alias("price"),
    )


def parse_spec_values(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct specification value on the detail pages as a number, an integer and a boolean."""
    text = col("text")
    return count_element_texts(
        _read_detail_pages(spark, tables), lotus.SPEC_VALUE
    ).select(
        text.alias("value_text"),
        "occurrences",
        parse_number(text).alias("as_number"),
        parse_integer(text).alias("as_integer"),
        parse_flag(text).alias("as_flag"),
    )


def route_spec_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Map each specification label to the field it populates, or to null if no rule matches."""
    label = regexp_replace(lower("text"), r":+\z", "").alias("label")
    return (
        count_element_texts(_read_detail_pages(spark, tables), lotus.SPEC_LABEL)
        .groupBy(label)
        .agg(F.sum("occurrences").alias("occurrences"))
        .select(
            "label",
            classify_by_keywords(col("label"), lotus.SPEC_KEYWORDS).alias("field"),
            "occurrences",
        )
    )


def lotus_spec_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the specification table fields of each lotus listing."""
    return _extract_lotus_fields(spark, tables, lotus.SPEC_RULES, *lotus.SPEC_KEYWORDS)


def lotus_headline_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the title, seller type, and headline price and area of each lotus listing."""
    return _extract_lotus_fields(
        spark,
        tables,
        lotus.HEADLINE_RULES,
        "property_type",
        "seller_type",
        "price",
        "area",
    )


def lotus_post_details(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the post ID, post date, post type and urgency flag of each lotus listing."""
    details_df = _extract_lotus_fields(
        spark,
        tables,
        lotus.POST_DETAIL_RULES,
        "post_id",
        "post_date",
        "post_type",
        "is_urgent",
    )
    posted_on = cells.date("post_date").alias("posted_on")
    return details_df.select(
        "fetch_id", "post_id", "post_date", posted_on, "post_type", "is_urgent"
    )


def lotus_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the location and project name of each lotus listing from its breadcrumbs and title."""
    return _extract_lotus_fields(
        spark,
        tables,
        lotus.LOCATION_RULES,
        "ward",
        "district",
        "city",
        "address_full",
        "project_name",
    )


def lotus_amenity_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Flag which of the eight amenities each lotus listing mentions."""
    return _extract_lotus_fields(
        spark,
        tables,
        lotus.AMENITY_RULES,
        *lotus.DESCRIPTION_AMENITIES,
        *lotus.PAGE_AMENITIES
    )


def lotus_text_fallbacks(spark: SparkSession, tables: str) -> DataFrame:
    """Extract numeric values from each lotus listing's free text, used as fallbacks for missing fields."""
    fields = ("price", "area", "bedrooms", "management_fee", "building_density")
    return _extract_lotus_fields(spark, tables, lotus.FREE_TEXT_RULES, *fields)


def extract_lotus_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the full listing record from each usable lotus fetch."""
    return _listings(spark, tables, lotus.PORTAL, *LISTING_FIELDS)


def extract_bamboo_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the available listing fields from each usable bamboo fetch."""
    return _listings(
        spark,
        tables,
        bamboo.PORTAL,
        *_BASIC_FIELDS,
        "bathrooms",
        "legal_status",
        *_ADDRESS_FIELDS
    )


def extract_mango_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the available listing fields from each usable mango fetch."""
    return _listings(spark, tables, mango.PORTAL, *_BASIC_FIELDS, *_ADDRESS_FIELDS)


def extract_palm_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the available listing fields from each usable palm fetch."""
    return _listings(
        spark, tables, palm.PORTAL, *_BASIC_FIELDS, *_BUILDING_FIELDS, *_ADDRESS_FIELDS
    )


def extract_reed_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the available listing fields from each usable reed fetch."""
    return _listings(
        spark,
        tables,
        reed.PORTAL,
        *_BASIC_FIELDS,
        *_BUILDING_FIELDS,
        "address_full",
        "district",
        "city"
    )


def extraction_fill_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the fill rate of each field per portal. A sudden drop means the portal changed its markup."""
    fill_rates_df = compute_fill_rates(
        extract_earliest_listings(_read_detail_pages(spark, tables)),
        LISTING_FIELDS,
        ["portal"],
    )
    return fill_rates_df.where("n_filled > 0").selectExpr(
        "portal", "field", "n_filled filled", "n_rows records", "filled_pct"
    )


def pages_to_district_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the median unit price and area per district directly from the detail pages of all portals."""
    listings_df = extract_earliest_listings(
        _read_detail_pages(spark, tables), fields=("url", *PROPERTY_KEY)
    )
    return compute_district_medians(
        listings_df.where("property_type != '' AND district != ''")
    ).drop("median_price_vnd")


def _read_detail_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_with_min_partitions(spark, tables, "detail_pages")


def _extract_lotus_fields(
    spark: SparkSession, tables: str, rules: PageRules, *fields: str
) -> DataFrame:
    extracted_df = extract_fields(
        _read_detail_pages(spark, tables), {lotus.PORTAL.name: rules}, fields
    )
    return deduplicate_fetches(extracted_df.select("fetch_id", *fields))


def _listings(
    spark: SparkSession, tables: str, portal: Portal, *fields: str
) -> DataFrame:
    return deduplicate_fetches(
        extract_listings(_read_detail_pages(spark, tables), [portal], fields).drop(
            "portal"
        )
    )
