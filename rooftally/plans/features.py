"""Feature engineering, encoding, dataset splitting and feature selection."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log1p, try_divide

from rooftally.functions.text import case_when
from rooftally.operators.encoding import LabelDictionary, code_column
from rooftally.operators.information import binned_information, neighbour_information
from rooftally.operators.moments import Moments, compute_moments
from rooftally.operators.quantiles import exact_quantiles
from rooftally.operators.splits import equal_folds, three_way_split
from rooftally.sources.folders import Folder

log = logging.getLogger(__name__)

KEY = "listing_id"
TARGET = "log_price"
SEED = 42
VAL_SHARE = TEST_SHARE = Fraction(15, 100)
FOLDS = 5
MAX_CORRELATION = 0.85
TOP_FEATURES = 10

# Market tiers, ordered from the lowest price quartile to the highest.
TIERS = ("binh_dan", "trung_cap", "cao_cap", "luxury")
CATEGORIES = (
    "property_type",
    "district",
    "legal_status",
    "furniture_state",
    "seller_type",
    "price_tier",
)
# All candidate features. Order matters: when two are highly correlated, the later one is dropped.
FEATURES = (
    *("log_area", "price_per_m2_safe", "price_per_m2_clean"),
    *map(code_column, CATEGORIES),
    *(
        "bedrooms",
        "bathrooms",
        "floors",
        "frontage",
        "acces_road",
        "bedroom_per_area",
        "total_rooms",
    ),
)
# Default features for runs that skip feature selection.
STANDARD_FEATURES = (
    *(
        "price_per_m2_safe",
        "price_tier_enc",
        "district_enc",
        "log_area",
        "property_type_enc",
    ),
    *(
        "legal_status_enc",
        "seller_type_enc",
        "bedroom_per_area",
        "bedrooms",
        "frontage",
    ),
)
# Target leakage: these derive from the price, so a model that uses them cannot value a home whose price is unknown.
PRICE_DERIVED = ("price_per_m2_safe", "price_per_m2_clean", "price_tier_enc")


def build_derived_columns(available_columns: Sequence[str]) -> dict[str, Column]:
    """Build the log target and derived features, including room features whose inputs are in `available_columns`."""
    price = col("price_vnd")
    area_plus_one = col("area_clean") + 1
    derived = {
        TARGET: log1p(price),
        "log_area": log1p("area_clean"),
        "price_per_m2_safe": try_divide(price, area_plus_one),
    }
    if "bedrooms" in available_columns:
        derived["bedroom_per_area"] = try_divide("bedrooms", area_plus_one)
        if "bathrooms" in available_columns:
            derived["total_rooms"] = col("bedrooms") + col("bathrooms")
    return derived


def tier_edges(listings: DataFrame) -> list[float | None]:
    """Compute the exact quartiles of the price per m²."""
    _, edges = exact_quantiles(
        listings, ["price_per_m2_clean"], [0.25, 0.5, 0.75]
    ).first()
    if edges and len(set(edges)) < len(edges):
        log.warning("Tier edges coincide, so a price tier stays empty: %s", edges)
    return edges or [None] * (len(TIERS) - 1)


def with_tier(listings: DataFrame, edges: Sequence[float | None]) -> DataFrame:
    """Add `price_tier`. A value equal to an edge falls in the lower tier."""
    tier = case_when(
        (col("price_per_m2_clean") <= lit(edge), name)
        for edge, name in zip(edges, TIERS)
    )
    return listings.withColumn("price_tier", tier.otherwise(TIERS[-1]))


def with_split(tiered_listings: DataFrame) -> DataFrame:
    """Add `split`: exactly 70% `train`, 15% `val` and 15% `test`, stratified by price tier."""
    return tiered_listings.withColumn(
        "split",
        three_way_split(
            tiered_listings, KEY, "price_tier", VAL_SHARE, TEST_SHARE, SEED
        ),
    )


def with_folds(df: DataFrame) -> DataFrame:
    """Add `fold`, randomly assigning each row to one of five equal-sized folds."""
    return df.withColumn("fold", equal_folds(df, KEY, FOLDS, SEED))


@dataclass(frozen=True)
class FeatureEncoder:
    """Tier edges and label encodings fitted on one table, used to transform any listing into the same `features`."""

    features: tuple[str, ...]
    edges: Sequence[float | None]
    labels: LabelDictionary

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        requested_features: Sequence[str] = FEATURES,
        min_label_rows: int = 1,
    ) -> "FeatureEncoder":
        """Fit tier edges and label encodings. Requested features whose optional input is missing are skipped."""
        edges = tier_edges(listings)
        tiered_listings = with_tier(listings, edges)
        categorical_columns = [
            name
            for name in CATEGORIES
            if name in tiered_listings.columns
            and code_column(name) in requested_features
        ]
        available_columns = {
            *listings.columns,
            *build_derived_columns(listings.columns),
            *map(code_column, categorical_columns),
        }
        features = tuple(
            name for name in requested_features if name in available_columns
        )
        return cls(
            features,
            edges,
            LabelDictionary.fit(tiered_listings, categorical_columns, min_label_rows),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        settings = Folder(spark, path).read_json("encoder.json")
        labels = LabelDictionary.load(
            spark, f"{path}/labels", settings["encoded_columns"]
        )
        return cls(tuple(settings["features"]), settings["tier_edges"], labels)

    def save(self, spark: SparkSession, path: str) -> None:
        self.labels.save(f"{path}/labels")
        settings = {
            "features": self.features,
            "tier_edges": self.edges,
            "encoded_columns": self.labels.columns,
        }
        Folder(spark, path).write_json("encoder.json", settings)

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add `price_tier`, the target and the features. Null features are filled with 0 after all are derived."""
        derived = with_tier(listings, self.edges).withColumns(
            build_derived_columns(listings.columns)
        )
        return self.labels.encode(derived).fillna(0, list(self.features))


def max_prior_correlations(moments: Moments) -> dict[str, float | None]:
    """Return each column's maximum absolute correlation with any preceding column, or None if there is none."""
    abs_correlations = np.abs(moments.correlation())
    return {
        name: max(
            (
                value
                for value in abs_correlations[index, :index].tolist()
                if not np.isnan(value)
            ),
            default=None,
        )
        for index, name in enumerate(moments.columns)
    }


def find_collinear_columns(correlations: Mapping[str, float | None]) -> list[str]:
    """Return the columns whose `max_prior_correlations` value exceeds `MAX_CORRELATION`."""
    return [
        name
        for name, correlation in correlations.items()
        if (correlation or 0) > MAX_CORRELATION
    ]


def sort_by_score(scores: Mapping[str, float]) -> dict[str, float]:
    """Sort the scores in descending order, breaking ties by name."""
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


def rank_features(
    matrix: DataFrame, features: Sequence[str], binned: bool = False
) -> dict[str, float]:
    """Drop collinear features and rank the rest by mutual information with the target.

    The `binned` estimator shuffles only counts, whereas the nearest-neighbour estimator shuffles every value.
    """
    collinear_features = find_collinear_columns(
        max_prior_correlations(compute_moments(matrix, features))
    )
    log.info("Features pruned as collinear: %s", collinear_features)
    remaining_features = [name for name in features if name not in collinear_features]
    if binned:
        return sort_by_score(binned_information(matrix, remaining_features, TARGET))
    return sort_by_score(neighbour_information(matrix, KEY, remaining_features, TARGET))
