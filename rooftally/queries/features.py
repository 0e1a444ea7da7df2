"""Queries that derive, split, scale and rank the model features."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs.features import build_encoder, prune, split_listings, standardize
from rooftally.operators.information import binned_information
from rooftally.operators.moments import compute_moments
from rooftally.operators.profiling import fingerprint
from rooftally.plans import features
from rooftally.plans.features import (
    FEATURES,
    KEY,
    STANDARD_FEATURES,
    TARGET,
    FeatureEncoder,
)
from rooftally.plans.market import compute_price_histogram
from rooftally.runtime import materialize, create_scratch_folder, create_small_df
from rooftally.sources.tables import read_table

EXPLAINED_VARIANCE_THRESHOLD = 0.95


def engineer_features(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the log-transformed target and the ratio and room features for each listing."""
    listings_df = _listings(spark, tables)
    derived_columns = features.build_derived_columns(listings_df.columns)
    return listings_df.withColumns(derived_columns).select(KEY, *derived_columns)


def price_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each listing to a price tier based on the quartiles of the price per m²."""
    listings_df = _listings(spark, tables)
    return features.with_tier(listings_df, features.tier_edges(listings_df)).select(
        KEY, "price_tier"
    )


def label_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the encoded value and listing count for each label in the six categorical columns."""
    label_encoder = build_encoder(
        _listings(spark, tables), create_scratch_folder(spark, "encoder")
    )
    return label_encoder.table.withColumnRenamed("n_rows", "listings")


def feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the target and all sixteen features for each listing."""
    return _build_feature_matrix(spark, tables, FEATURES)


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign listings to a reproducible 70/15/15 split, stratified by price tier."""
    split_df = split_listings(
        _listings(spark, tables), create_scratch_folder(spark, "split")
    )
    return split_df.select(KEY, "price_tier", "split")


def split_price_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 40-bin price histogram for each split, to check that their distributions are similar."""
    return compute_price_histogram(
        split_listings(_listings(spark, tables), create_scratch_folder(spark, "split")),
        "split",
    )


def cv_fold_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each listing to one of five shuffled, equal-sized cross-validation folds."""
    return features.with_folds(_listings(spark, tables)).select(KEY, "fold")


def dataset_fingerprint(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size and an order-independent content hash of the model input for lineage tracking."""
    return fingerprint(_listings(spark, tables))


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Scale the standard features to zero mean and unit variance."""
    features_df = materialize(
        _build_feature_matrix(spark, tables, STANDARD_FEATURES).drop(TARGET)
    )
    return standardize(
        features_df, STANDARD_FEATURES, create_scratch_folder(spark, "scaler")
    )


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the absolute correlation of each feature pair, or null if either feature is constant."""
    abs_corr = np.abs(
        compute_moments(feature_matrix(spark, tables), FEATURES).correlation()
    )
    rows = [
        (feature_a, feature_b, None if np.isnan(abs_corr[i, j]) else abs_corr[i, j])
        for (i, feature_a), (j, feature_b) in combinations(enumerate(FEATURES), 2)
    ]
    return create_small_df(
        spark, rows, "feature_a string, feature_b string, abs_r double"
    )


def prune_collinear_features(spark: SparkSession, tables: str) -> DataFrame:
    """Report each feature's maximum absolute correlation with earlier ones and whether it is dropped as collinear."""
    max_correlations = prune(
        materialize(feature_matrix(spark, tables)),
        FEATURES,
        create_scratch_folder(spark, "pruned"),
    )
    collinear_columns = features.find_collinear_columns(max_correlations)
    rows = [
        (name, i, max_correlations[name], name in collinear_columns)
        for i, name in enumerate(FEATURES, 1)
    ]
    return create_small_df(
        spark, rows, "feature string, feature_no int, max_abs_r double, dropped boolean"
    )


def mutual_information_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the features left after pruning by nearest-neighbour mutual information with the log price."""
    return _build_ranking_df(
        spark,
        features.rank_features(materialize(feature_matrix(spark, tables)), FEATURES),
    )


def binned_mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all features by mutual information over 32 equal-frequency bins, a cheaper estimate that adds no noise."""
    return _build_ranking_df(
        spark,
        binned_information(
            materialize(feature_matrix(spark, tables)), FEATURES, TARGET
        ),
    )


def pca_explained_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute PCA explained variance ratios for the standard features and flag the components needed to reach 95%."""
    variance_ratios = compute_moments(
        _build_feature_matrix(spark, tables, STANDARD_FEATURES), STANDARD_FEATURES
    ).explained_variance()
    cumulative_ratios = variance_ratios.cumsum()
    n_components = int(np.argmax(cumulative_ratios >= EXPLAINED_VARIANCE_THRESHOLD)) + 1
    rows = [
        (i, *ratios, i <= n_components)
        for i, ratios in enumerate(zip(variance_ratios, cumulative_ratios), 1)
    ]
    schema = "component int, variance_ratio double, cumulative_ratio double, needed_for_95 boolean"
    return create_small_df(spark, rows, schema)


def _listings(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_listings")


def _build_feature_matrix(
    spark: SparkSession, tables: str, wanted: Sequence[str]
) -> DataFrame:
    listings_df = _listings(spark, tables)
    encoder = FeatureEncoder.fit(listings_df, wanted)
    return encoder.transform(listings_df).select(KEY, TARGET, *encoder.features)


def _build_ranking_df(spark: SparkSession, scores: Mapping[str, float]) -> DataFrame:
    ranked_scores = enumerate(features.sort_by_score(scores).items(), 1)
    rows = [
        (name, score, rank, rank <= features.TOP_FEATURES)
        for rank, (name, score) in ranked_scores
    ]
    return create_small_df(
        spark, rows, "feature string, mi_score double, mi_rank int, selected boolean"
    )
