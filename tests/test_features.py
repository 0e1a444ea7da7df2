"""Tests for splits, folds, approximate aggregates and feature rankings that have no SQL reference query."""

import math

import numpy as np
import pandas as pd
import pytest

from rooftally.functions.cells import NULL_TOKENS
from rooftally.plans.features import (
    FEATURES,
    STANDARD_FEATURES,
    FeatureEncoder,
    tier_edges,
)
from rooftally.plans.market import LABEL_FIELDS, MEDIANS
from rooftally.queries import cleaning, features, market
from rooftally.queries.features_sql import (
    FEATURE_MATRIX,
    PRICE_TIERS,
    PRUNE_COLLINEAR_FEATURES,
)
from rooftally.queries.shared_sql import CLEANING_CTES
from rooftally.sources.tables import read_table
from tests.support import slow_stats
from tests.support.compare import assert_rows_equal, load, rows, run_sql


def _assert_approx_quantile(estimate, values, probability):
    sorted_values = sorted(values)
    ranks = (
        math.floor((probability - 0.001) * len(values)),
        math.ceil((probability + 0.001) * len(values)) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), len(values)) - 1] for rank in ranks)
    assert low <= estimate <= high


def test_split_has_exact_sizes_and_balanced_tiers(spark, tables):
    split_df = features.stratified_split(spark, tables)
    assert_rows_equal(split_df.drop("split"), run_sql(tables, PRICE_TIERS))
    pdf = split_df.toPandas()
    n_holdout = math.ceil(0.3 * len(pdf))
    assert pdf.split.value_counts().to_dict() == {
        "train": len(pdf) - n_holdout,
        "test": -(-n_holdout // 2),
        "val": n_holdout // 2,
    }
    counts = pd.crosstab(pdf.price_tier, pdf.split).to_numpy()
    assert (
        abs(counts - np.outer(counts.sum(axis=1), counts.sum(axis=0)) / len(pdf)).max()
        < 2
    )
    assert abs(np.corrcoef(pdf.listing_id, pdf.split == "train")[0, 1]) < 4 / math.sqrt(
        len(pdf)
    )


def test_folds_have_exact_sizes(spark, tables):
    folds = features.cv_fold_assignment(spark, tables).toPandas()
    assert sorted(folds.listing_id) == list(slow_stats.model_frame(tables).index)
    assert list(np.bincount(folds.fold)) == [
        len(fold) for fold in np.array_split(folds.index, 5)
    ]
    assert abs(np.corrcoef(folds.listing_id, folds.fold)[0, 1]) < 4 / math.sqrt(
        len(folds)
    )


def test_split_histograms_match_numpy(spark, tables):
    split = (
        features.stratified_split(spark, tables)
        .toPandas()
        .set_index("listing_id")
        .split
    )
    expected = []
    for name, prices in slow_stats.model_frame(tables).price_vnd.groupby(split):
        counts, edges = np.histogram(prices, 40)
        bins = enumerate(zip(counts.tolist(), edges / 1e9, edges[1:] / 1e9))
        expected += [
            {"split": name, "bin": i, "listings": n, "bin_low": lo, "bin_high": hi}
            for i, (n, lo, hi) in bins
        ]
    assert_rows_equal(features.split_price_histogram(spark, tables), expected)


def test_mutual_information_ranking_matches_knn_reference(spark, tables):
    pdf = slow_stats.model_frame(tables)
    ranking = features.mutual_information_ranking(spark, tables).collect()
    retained_features = {
        row["feature"]
        for row in run_sql(tables, PRUNE_COLLINEAR_FEATURES)
        if not row["dropped"]
    }
    assert {row.feature for row in ranking} == retained_features
    for rank, row in enumerate(
        sorted(ranking, key=lambda row: (-row.mi_score, row.feature)), 1
    ):
        expected = slow_stats.knn_mutual_information(pdf[row.feature], pdf.log_price)
        assert row.mi_score == pytest.approx(
            expected, abs=0.02 + 2 / math.sqrt(len(pdf))
        ), row.feature
        assert (row.mi_rank, row.selected) == (rank, rank <= 10)


def test_pca_explained_variance_matches_svd(spark, tables):
    scaled = slow_stats.standardize(
        slow_stats.model_frame(tables)[list(STANDARD_FEATURES)]
    )
    variances = np.linalg.svd(scaled, compute_uv=False) ** 2
    ratios = (variances / variances.sum()).tolist()
    expected = [
        {
            "component": index + 1,
            "variance_ratio": ratio,
            "cumulative_ratio": sum(ratios[: index + 1]),
            "needed_for_95": sum(ratios[:index]) < 0.95,
        }
        for index, ratio in enumerate(ratios)
    ]
    assert_rows_equal(features.pca_explained_variance(spark, tables), expected)


def test_fingerprint_returns_row_count_and_hex_digest(spark, tables):
    n_rows, fingerprint = features.dataset_fingerprint(spark, tables).first()
    assert n_rows == len(load(tables, "model_listings"))
    assert bytes.fromhex(fingerprint).hex() == fingerprint and len(fingerprint) >= 32


def test_approx_outlier_bounds(spark, tables):
    prices = np.array(
        [
            row["unit_price"]
            for row in run_sql(tables, f"WITH {CLEANING_CTES} FROM valid")
        ]
    )
    actual = cleaning.approx_outlier_bounds(spark, tables).first()
    _assert_approx_quantile(actual.q1, prices, 0.25)
    _assert_approx_quantile(actual.q3, prices, 0.75)
    low = actual.q1 - 1.5 * (actual.q3 - actual.q1)
    high = actual.q3 + 1.5 * (actual.q3 - actual.q1)
    assert actual == (
        len(prices),
        actual.q1,
        actual.q3,
        low,
        high,
        ((prices < low) | (prices > high)).sum(),
    )


def test_approx_district_medians(spark, tables):
    districts = slow_stats.model_frame(tables).groupby("district")
    actual = market.approx_district_medians(spark, tables).collect()
    assert {row.district: row.listings for row in actual} == districts.size().to_dict()
    for row in actual:
        for column, name in MEDIANS.items():
            _assert_approx_quantile(
                row[name], districts.get_group(row.district)[column], 0.5
            )


def test_approx_category_counts(spark, tables):
    raw_rows = load(tables, "raw_listings")
    actual = market.approx_category_counts(spark, tables).collect()
    assert len(actual) == len({row["source_file"] for row in raw_rows}) * len(
        LABEL_FIELDS
    )
    for file, field, n_non_null, n_distinct in actual:
        values = [
            row[field]
            for row in raw_rows
            if row["source_file"] == file and (row[field] or "") not in NULL_TOKENS
        ]
        assert n_non_null == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_encoder_skips_features_with_missing_input_columns(spark, built):
    listings_df = read_table(spark, built, "model_listings").drop(
        "bathrooms", "seller_type", "floors"
    )
    encoder = FeatureEncoder.fit(listings_df)
    assert set(FEATURES) - set(encoder.features) == {
        "bathrooms",
        "total_rooms",
        "seller_type_enc",
        "floors",
    }
    assert (
        encoder.transform(listings_df).select(*encoder.features).dropna().count()
        == listings_df.count()
    )
