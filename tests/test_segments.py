"""Validate clustering, silhouette scores and anomaly detection against reference implementations."""

import numpy as np
import pytest
from rooftally.plans.market import MEDIANS
from rooftally.queries import segments
from rooftally.sources.tables import read_table
from tests.support import slow_stats
from tests.support.compare import assert_rows_equal, rows
from tests.support.slow_stats import (
    best_kmeans_inertia,
    load_market_points,
    model_frame,
    assign_clusters,
)


def _dbscan_noise_mask(tables_dir):
    return np.array(
        [
            role == "noise"
            for role, _ in slow_stats.dbscan(load_market_points(tables_dir))
        ]
    )


def test_kmeans_elbow_inertia_is_close_to_reference(spark, tables):
    points = load_market_points(tables)
    sweep = sorted(segments.kmeans_elbow(spark, tables).collect())
    assert [(row.k, len(row.centres)) for row in sweep] == [
        (k, k) for k in range(2, 11)
    ]
    assert (np.diff([row.inertia for row in sweep]) <= 0).all()
    for k, inertia, centroids in sweep:
        assert inertia == pytest.approx(assign_clusters(points, centroids)[1], rel=1e-9)
        assert inertia <= 1.10 * best_kmeans_inertia(points, k)


def test_silhouette_scores_match_reference(spark, tables):
    points = load_market_points(tables)
    actual = sorted(segments.segment_silhouette(spark, tables).collect())
    labels, _ = assign_clusters(
        points, [(row.centre_area, row.centre_price) for row in actual]
    )
    scores = slow_stats.silhouette_scores(points, labels)
    assert [row.cluster_kmeans for row in actual] == [0, 1, 2, 3]
    for row in actual:
        cluster_scores = scores[labels == row.cluster_kmeans]
        assert row.listings == len(cluster_scores)
        assert (row.mean_silhouette, row.overall_silhouette) == pytest.approx(
            (cluster_scores.mean(), scores.mean()), abs=0.01
        )


def test_density_clusters_match_reference_dbscan(spark, tables):
    labelled = zip(
        model_frame(tables).index, slow_stats.dbscan(load_market_points(tables))
    )
    expected = [
        {"listing_id": key, "point_role": role, "dbscan_label": label}
        for key, (role, label) in labelled
    ]
    assert_rows_equal(segments.density_clusters(spark, tables), expected)


def test_anomaly_rates_match_reference(spark, tables):
    districts = (
        model_frame(tables)
        .assign(noise=_dbscan_noise_mask(tables))
        .groupby("district", as_index=False)
        .noise
    )
    expected = districts.agg(
        listings="size",
        n_outliers="sum",
        outlier_rate_pct=lambda noise: 100 * noise.mean(),
    )
    assert_rows_equal(
        segments.anomaly_rate_by_district(spark, tables), expected.to_dict("records")
    )


def test_density_map_counts_every_labelled_listing(spark, tables):
    pdf = segments.label_market_segments(spark, tables).toPandas()
    pdf = pdf.assign(
        area_from=pdf.area_clean // 5 * 5,
        price_per_m2_from=pdf.price_per_m2_clean // 2e6 * 2e6,
    )
    bins = pdf.groupby(
        ["area_from", "price_per_m2_from", "cluster_tier"], as_index=False
    ).is_outlier
    expected = bins.agg(listings="size", n_outliers="sum").to_dict("records")
    assert_rows_equal(segments.segment_density_map(spark, tables), expected)
