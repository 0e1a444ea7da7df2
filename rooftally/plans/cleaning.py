"""Parse, validate and deduplicate raw listings into one row per property, with outliers removed.

Whether a row is a duplicate, invalid or an outlier depends only on its four key columns. These checks
therefore run on a narrow projection, and the full-width rows are filtered before being semi-joined on their IDs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    try_divide,
    unhex,
    when,
)

from rooftally.functions import cells
from rooftally.functions.values import price_per_m2
from rooftally.operators.dedupe import deduplicate_by_key
from rooftally.operators.joins import lookup_join, materialize_with_size
from rooftally.operators.profiling import percentage, row_digest
from rooftally.operators.quantiles import compute_outlier_bounds
from rooftally.runtime import materialize
from rooftally.schema import LISTING_FIELDS, LISTING_TYPES, MILLION

# Deduplication key: listings that match on these columns refer to the same property.
PROPERTY_KEY = ("property_type", "district", "price", "area")

AREA_RANGE = (5, 1000)
PRICE_RANGE_VND = (1e8, 5e11)

# Defaults for optional columns: 0 for numbers, "unknown" for strings and false for booleans.
UNKNOWN = "Không rõ"
DEFAULTED_NUMERIC_COLUMNS = (
    *("bedrooms", "bathrooms", "floors", "frontage", "acces_road"),
    *(
        "area_used",
        "floors_apartment",
        "year_built",
        "management_fee",
        "building_density",
    ),
)
DEFAULTED_STRING_COLUMNS = (
    *("project_name", "house_direction", "balcony_direction", "street", "ward", "city"),
    *("legal_status", "furniture_state", "seller_type", "post_type"),
)
DEFAULTED_BOOLEAN_COLUMNS = tuple(
    name for name, dtype in LISTING_TYPES.items() if dtype == "boolean"
)


@dataclass(frozen=True)
class Fences:
    """Unit price quartiles and outlier bounds (Tukey's fences), which are None if there are no valid rows."""

    n_valid: int
    q1: float | None
    q3: float | None
    lower_bound: float | None
    upper_bound: float | None

    @classmethod
    def of(cls, valid_df: DataFrame, exact: bool = True) -> "Fences":
        return cls(*compute_outlier_bounds(valid_df, "unit_price", exact=exact).first())

    def admit(self) -> Column:
        """Return a predicate that is true when `unit_price` is within the bounds."""
        return col("unit_price").between(lit(self.lower_bound), lit(self.upper_bound))


def cast_to_listing_schema(raw_df: DataFrame) -> DataFrame:
    """Cast the listing columns and add `posted_on`, `crawled_ts` and `bad_cells`, the count of parse failures."""
    raw_df = raw_df.withColumns(
        {
            name: lit(None).cast("string")
            for name in LISTING_FIELDS
            if name not in raw_df.columns
        }
    )
    typed_columns = {
        name: cells.PARSERS_BY_TYPE[dtype](name)
        for name, dtype in LISTING_TYPES.items()
    }
    non_string_fields = (
        name for name, dtype in LISTING_TYPES.items() if dtype != "string"
    )
    parse_failures = array(
        *(
            isnull(typed_columns[name]) & isnotnull(cells.text(name))
            for name in non_string_fields
        )
    )
    # The lambda excludes this projection from whole-stage codegen, which would generate a method too large to compile.
    bad_cells = size(F.filter(parse_failures, lambda failed: failed))
    return raw_df.select(
        *(name for name in raw_df.columns if name not in LISTING_TYPES),
        *(column.alias(name) for name, column in typed_columns.items()),
        cells.date("post_date").alias("posted_on"),
        cells.timestamp("crawled_at").alias("crawled_ts"),
        bad_cells.alias("bad_cells"),
    )


def find_duplicate_groups(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the first `row_id`, `source_file`, `fields` and `copies` for each group of identical rows in a file.

    The 40 listing columns are compared by digest, so only the requested fields are shuffled.
    """
    return (
        raw_df.withColumns(cells.texts(LISTING_FIELDS))
        .groupBy(
            "source_file", *fields, unhex(row_digest(LISTING_FIELDS)).alias("digest")
        )
        .agg(F.min("row_id").alias("row_id"), count("*").alias("copies"))
        .select("row_id", "source_file", *fields, "copies")
    )


def with_property_key(raw_df: DataFrame) -> DataFrame:
    """Parse the four key columns so that `3500` equals `3500.0`. Raise ValueError if any of them is missing."""
    missing_columns = [name for name in PROPERTY_KEY if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"Listings cannot be cleaned without the columns: {', '.join(missing_columns)}"
        )
    return cells.parse_numeric_columns(raw_df, ["price", "area"]).withColumns(
        cells.texts(["property_type", "district"])
    )


def group_by_property_key(raw_df: DataFrame) -> DataFrame:
    """Return each property's first occurrence with its row count (`copies`) and file count (`n_files`)."""
    return (
        with_property_key(raw_df)
        .groupBy(*PROPERTY_KEY, "source_file")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("copies"))
        .groupBy(*PROPERTY_KEY)
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("source_file", "row_id").alias("source_file"),
            F.sum("copies").alias("copies"),
            count("*").alias("n_files"),
        )
        .select("row_id", "source_file", *PROPERTY_KEY, "copies", "n_files")
    )


def compute_file_overlap(raw_df: DataFrame) -> DataFrame:
    """Compute the property overlap of each ordered file pair, as a count and as a percentage of `file_a`.

    Properties are first counted by the set of files that contain them. Pairs are generated once per file set,
    never per property or listing, and each pair is one output row.
    """
    by_property = (
        with_property_key(raw_df).dropna(subset=PROPERTY_KEY).groupBy(*PROPERTY_KEY)
    )
    file_sets = (
        by_property.agg(sort_array(collect_set("source_file")).alias("files"))
        .groupBy("files")
        .count()
    )
    pair_counts = materialize(
        file_sets.withColumn("file_a", explode("files"))
        .repartition("file_a", "files")
        .withColumn("file_b", explode("files"))
        .groupBy("file_a", "file_b")
        .agg(F.sum("count").alias("shared_properties"))
    )
    file_totals = pair_counts.where("file_a = file_b").select(
        "file_a", col("shared_properties").alias("held")
    )
    overlap_pct = percentage(col("shared_properties"), col("held")).alias(
        "share_of_a_pct"
    )
    return (
        pair_counts.where("file_a != file_b")
        .join(file_totals, "file_a")
        .select("file_a", "file_b", "shared_properties", overlap_pct)
    )


def filter_valid_rows(keyed_df: DataFrame) -> DataFrame:
    """Keep rows with a complete, in-range typed key and add `price_vnd`, `area_clean` and unrounded `unit_price`."""
    return _with_price_columns(keyed_df.where(_has_complete_key() & _is_in_range()))


def deduplicate_valid_properties(
    keyed_df: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid key, with its price columns and the `order_by` columns of its first listing.

    The deduplicated rows are materialized for reuse across multiple passes.
    """
    valid_df = filter_valid_rows(keyed_df).select(*PROPERTY_KEY, *order_by)
    return _with_price_columns(
        materialize(
            deduplicate_by_key(valid_df, PROPERTY_KEY, order_by)
            if order_by
            else valid_df.distinct()
        )
    )


def count_outliers(valid_df: DataFrame, fences: Fences) -> DataFrame:
    """Return one row with the outlier bounds and the counts of rows strictly below and above them."""
    bounds = {
        name: lit(getattr(fences, name)).cast("double")
        for name in ("q1", "q3", "lower_bound", "upper_bound")
    }
    return valid_df.agg(
        count("*").alias("n_valid"),
        *(value.alias(name) for name, value in bounds.items()),
        count_if(col("unit_price") < bounds["lower_bound"]).alias("n_below"),
        count_if(col("unit_price") > bounds["upper_bound"]).alias("n_above"),
    )


def find_district_outliers(raw_df: DataFrame) -> DataFrame:
    """Return the first listing of each property whose unit price is outside its district's outlier bounds."""
    valid_df = deduplicate_valid_properties(
        with_property_key(raw_df), ["row_id"]
    ).select("row_id", "district", "unit_price")
    return (
        lookup_join(
            valid_df,
            compute_outlier_bounds(valid_df, "unit_price", ["district"]),
            ["district"],
        )
        .where("unit_price NOT BETWEEN lower_bound AND upper_bound")
        .select(
            "row_id",
            "district",
            col("unit_price").alias("price_per_m2_vnd"),
            "lower_bound",
            "upper_bound",
        )
    )


def clean(
    raw_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> tuple[DataFrame, Fences]:
    """Return the cleaned listings and the outlier bounds applied.

    Keeps each property's first listing according to `order_by`, which must uniquely identify a row.
    Missing optional columns are skipped, and columns outside the listing schema pass through.
    """
    keyed_df = with_property_key(raw_df)
    properties_df = deduplicate_valid_properties(keyed_df, order_by)
    fences = Fences.of(properties_df)
    retained_ids = materialize_with_size(
        properties_df.where(fences.admit()).select(*order_by)
    )
    inliers_df = (
        filter_valid_rows(keyed_df).where(fences.admit()).select(*raw_df.columns)
    )
    deduplicated_df = inliers_df.join(
        retained_ids.for_join, list(order_by), "left_semi"
    ).select(*raw_df.columns)
    typed_columns = {
        name: _cast_column(name)
        for name in raw_df.columns
        if name in LISTING_TYPES and name not in PROPERTY_KEY
    }
    typed_columns["price_per_m2_clean"] = bround("unit_price", 2)
    return (
        _with_price_columns(deduplicated_df)
        .withColumns(typed_columns)
        .drop("unit_price"),
        fences,
    )


def count_rows_by_stage(raw_df: DataFrame) -> DataFrame:
    """Count each file's rows by their outcome in `clean`, from `repeated` to `kept`."""
    groups_df = materialize(
        with_property_key(find_duplicate_groups(raw_df, PROPERTY_KEY))
    )
    deduplicated_df = _with_price_columns(
        materialize(
            deduplicate_by_key(groups_df.drop("copies"), PROPERTY_KEY, ["row_id"])
        )
    )
    outcome = (
        when(~_has_complete_key(), "incomplete")
        .when(~_is_in_range(), "out_of_range")
        .when(~Fences.of(filter_valid_rows(deduplicated_df)).admit(), "outlier")
        .otherwise("kept")
    )
    # Count every distinct row as a duplicate, then reassign each property's first listing to its actual outcome.
    initial_counts = create_map(
        lit("repeated"), col("copies") - 1, lit("duplicate"), lit(1)
    )
    adjustments = create_map(lit("duplicate"), lit(-1), outcome, lit(1))
    return (
        groups_df.select(
            "source_file", explode(initial_counts).alias("outcome", "n_rows")
        )
        .union(deduplicated_df.select("source_file", explode(adjustments)))
        .groupBy("source_file", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where("n_rows > 0")
    )


def first_posts(snapshots: DataFrame, keep_unidentified: bool = False) -> DataFrame:
    """Deduplicate by `post_id`, keeping the first full row ordered by `target_id` and `row_id`.

    Rows with a null `post_id` are treated as one post, unless `keep_unidentified` is set to keep them all.
    """
    if keep_unidentified:
        return first_posts(snapshots.where("post_id IS NOT NULL")).union(
            snapshots.where("post_id IS NULL")
        )
    return deduplicate_by_key(snapshots, ["post_id"], ["target_id", "row_id"])


def with_price_per_m2(listings_df: DataFrame) -> DataFrame:
    """Fill null `price_per_m2` values in typed listings. Existing values are never recomputed."""
    return listings_df.withColumn(
        "price_per_m2",
        coalesce("price_per_m2", price_per_m2(col("price"), col("area"))),
    )


def _has_complete_key() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PROPERTY_KEY))


def _is_in_range() -> Column:
    return col("area").between(*AREA_RANGE) & (col("price") * MILLION).between(
        *PRICE_RANGE_VND
    )


def _with_price_columns(keyed_df: DataFrame) -> DataFrame:
    price = col("price") * MILLION
    area = col("area")
    return keyed_df.withColumns(
        {"price_vnd": price, "area_clean": area, "unit_price": try_divide(price, area)}
    )


def _cast_column(name: str) -> Column:
    if name in DEFAULTED_NUMERIC_COLUMNS:
        return coalesce(cells.number(name), lit(0.0))
    if name in DEFAULTED_STRING_COLUMNS:
        return coalesce(cells.text(name), lit(UNKNOWN))
    if name in DEFAULTED_BOOLEAN_COLUMNS:
        return cells.is_true(name)
    return cells.PARSERS_BY_TYPE[LISTING_TYPES[name]](name)
