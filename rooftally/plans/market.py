"""Market summaries and per-source data quality reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from rooftally.functions import cells
from rooftally.functions.places import canonical_district
from rooftally.operators.profiling import compute_histogram, percentage
from rooftally.operators.quantiles import compute_medians
from rooftally.plans.cleaning import Fences, deduplicate_valid_properties
from rooftally.runtime import materialize
from rooftally.schema import BILLION

# Fields that every listing should have, mapped to their display names.
CORE_FIELDS = {
    "price": "Giá bán",
    "area": "Diện tích",
    "bedrooms": "Phòng ngủ",
    "bathrooms": "Phòng tắm",
}
LABEL_FIELDS = (
    "url",
    "property_type",
    "district",
    "legal_status",
    "furniture_state",
    "seller_type",
)

# Bounds for typical homes: prices in million VND and areas in m². Only the lower area bound is inclusive.
PLAUSIBLE_PRICE = (500, 30_000)
PLAUSIBLE_AREA = (20, 300)

MEDIANS = {
    "price_per_m2_clean": "median_price_per_m2",
    "area_clean": "median_area",
    "price_vnd": "median_price_vnd",
}
HISTOGRAM_BINS = 40
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def with_portal(raw: DataFrame, portals: DataFrame) -> DataFrame:
    """Add `portal` based on each row's source file, dropping rows from unregistered files."""
    return raw.join(_get_portal_export_files(portals), "source_file")


def summarize_districts(raw: DataFrame, portals: DataFrame) -> DataFrame:
    """Compute the count and median price per m² of plausible listings by the district parsed from the address."""
    listings = _filter_plausible_listings(with_portal(raw, portals)).where(
        col("area") >= PLAUSIBLE_AREA[0]
    )
    district = canonical_district(col("address_full")).alias("district")
    unit_prices = materialize(
        listings.select(district, (col("price") / col("area")).alias("unit_price"))
    )
    medians = compute_medians(
        unit_prices.dropna(subset="district"),
        ["district"],
        {"unit_price": "median_price_per_m2"},
    )
    return medians.withColumnRenamed("n_rows", "listings")


def summarize_portal_prices(raw: DataFrame, portals: DataFrame) -> DataFrame:
    """Compute the count, median price and median area of plausible listings per portal."""
    listings = materialize(
        _filter_plausible_listings(with_portal(raw, portals)).select(
            "portal", "price", "area"
        )
    )
    medians = compute_medians(
        listings, ["portal"], {"price": "median_price", "area": "median_area"}
    )
    return medians.withColumnRenamed("n_rows", "listings")


def count_core_fields(raw: DataFrame) -> DataFrame:
    """Count rows (`total_posts`) and populated values of each core field per file. Supports streaming DataFrames."""
    populated_counts = (count(cells.text(name)).alias(name) for name in CORE_FIELDS)
    return raw.groupBy("source_file").agg(
        count("*").alias("total_posts"), *populated_counts
    )


def missing_percentage(field: str) -> Column:
    """Compute the percentage of rows missing `field` from the output of `count_core_fields`."""
    return percentage(col("total_posts") - col(field), col("total_posts"))


def compute_source_quality(raw: DataFrame, portals: DataFrame) -> DataFrame:
    """Return `total_posts` and area and bedroom fill rates per portal. Rates are null for a portal with no posts."""
    total = col("total_posts")
    return _count_core_fields_by_portal(raw, portals).select(
        "portal",
        total,
        percentage(col("area"), total).alias("has_area_pct"),
        percentage(col("bedrooms"), total).alias("has_bedroom_pct"),
    )


def missing_rates(raw: DataFrame, portals: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values per portal and core field, or 0 for a portal with no rows."""
    rates = (
        struct(
            lit(field).alias("field"),
            lit(label).alias("field_label"),
            (col("total_posts") - col(field)).alias("missing_rows"),
            coalesce(missing_percentage(field), lit(0.0)).alias("missing_pct"),
        )
        for field, label in CORE_FIELDS.items()
    )
    return _count_core_fields_by_portal(raw, portals).select(
        "portal", inline(array(*rates))
    )


def estimate_label_cardinalities(raw: DataFrame) -> DataFrame:
    """Compute the exact `n_filled` and a HyperLogLog `approx_distinct` per file and label field in a single pass."""
    counts = (
        struct(
            lit(field).alias("field"),
            count(field).alias("n_filled"),
            hll_sketch_estimate(hll_sketch_agg(field, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for field in LABEL_FIELDS
    )
    by_file = raw.withColumns(cells.texts(LABEL_FIELDS)).groupBy("source_file")
    return by_file.agg(array(*counts).alias("counts")).select(
        "source_file", inline("counts")
    )


def compute_district_medians(keyed_listings: DataFrame) -> DataFrame:
    """Compute the count and median unit price, area and price of cleaned properties per unnormalized district name."""
    valid_listings = deduplicate_valid_properties(keyed_listings)
    inliers = valid_listings.where(Fences.of(valid_listings).admit()).withColumnRenamed(
        "unit_price", "price_per_m2_clean"
    )
    return compute_medians(inliers, ["district"], MEDIANS).withColumnRenamed(
        "n_rows", "listings"
    )


def compute_price_histogram(listings: DataFrame, group_column: str) -> DataFrame:
    """Compute an equal-width histogram of `price_vnd` per group, with bin edges in billion VND."""
    bins = compute_histogram(
        listings, "price_vnd", group_column, HISTOGRAM_BINS, padding=BILLION / 2
    )
    edges = {edge: col(edge) / BILLION for edge in ("bin_low", "bin_high")}
    return bins.withColumns(edges).withColumnRenamed("n_rows", "listings")


def _get_portal_export_files(portals: DataFrame) -> DataFrame:
    return portals.select("portal", col("export_file").alias("source_file"))


def _count_core_fields_by_portal(raw: DataFrame, portals: DataFrame) -> DataFrame:
    return (
        _get_portal_export_files(portals)
        .join(count_core_fields(raw), "source_file", "left")
        .fillna(0)
    )


def _filter_plausible_listings(raw: DataFrame) -> DataFrame:
    price, area = col("price"), col("area")
    parsed = cells.parse_numeric_columns(raw, ["price", "area"])
    return parsed.where(
        (price > PLAUSIBLE_PRICE[0])
        & (price < PLAUSIBLE_PRICE[1])
        & (area < PLAUSIBLE_AREA[1])
    )
