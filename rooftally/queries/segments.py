"""Queries for market segmentation and anomaly detection."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rooftally.jobs.segments import label_segments, screen_listings
from rooftally.operators.kmeans import overall_silhouette, silhouettes
from rooftally.plans.cleaning import clean
from rooftally.plans.features import KEY
from rooftally.plans.segments import (
    AXES,
    MarketMap,
    density_map,
    outlier_measures,
    segment_listings,
)
from rooftally.runtime import materialize, create_scratch_folder, create_small_df
from rooftally.sources.tables import read_table

_CLUSTER_SCHEMA = "centre_area double, centre_price double, listings bigint"


def kmeans_elbow(spark: SparkSession, tables: str) -> DataFrame:
    """Return the k-means inertia and centroids for k = 2 to 10, for choosing k by the elbow method."""
    rows = [
        (k, best_fit.inertia, best_fit.centres)
        for k, best_fit in _build_market_map(spark, tables).elbow().items()
    ]
    return create_small_df(
        spark, rows, "k int, inertia double, centres array<array<double>>"
    )


def kmeans_segment_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sizes and medians of the four market segments, labelled by ascending price tier."""
    rows = map(astuple, _build_market_map(spark, tables).segment_model().segments)
    medians_ddl = (
        "median_price_per_m2 double, median_area double, median_price_vnd double"
    )
    return create_small_df(
        spark,
        rows,
        f"number int, cluster_tier string, {_CLUSTER_SCHEMA}, {medians_ddl}",
    ).drop("number")


def segment_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Euclidean silhouette score for each of the four segments and overall."""
    market_map = _build_market_map(spark, tables)
    clustering = market_map.clustering()
    scores = silhouettes(market_map.points, clustering)
    overall_score = overall_silhouette(scores.values())
    rows = [
        (cluster, *clustering.centres[cluster], *score, overall_score)
        for cluster, score in scores.items()
    ]
    schema = f"cluster_kmeans int, {_CLUSTER_SCHEMA}, mean_silhouette double, overall_silhouette double"
    return create_small_df(spark, rows, schema)


def density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return each listing's DBSCAN role and cluster label. Noise points are labelled -1."""
    market_map = _build_market_map(spark, tables)
    return (
        market_map.density().label(market_map.listings.select(KEY, *AXES)).drop(*AXES)
    )


def anomaly_rate_by_district(spark: SparkSession, tables: str) -> DataFrame:
    """Return outlier metrics by district, where outliers are the noise points of a market-wide DBSCAN."""
    market_map = _build_market_map(spark, tables)
    flagged_df = market_map.density().flag_noise(
        market_map.listings.select(KEY, "district", *AXES)
    )
    return flagged_df.groupBy("district").agg(
        count("*").alias("listings"), *outlier_measures(col("is_outlier"))
    )


def label_market_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Run the segmentation job and return every listing with its segment, tier and anomaly flag."""
    return label_segments(
        read_table(spark, tables, "model_listings"),
        create_scratch_folder(spark, "segments"),
    )


def screen_new_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw listings, then assign tiers and anomaly flags using a saved model fitted on the model input."""
    folder = create_scratch_folder(spark, "screening")
    label_segments(read_table(spark, tables, "model_listings"), f"{folder}/market")
    cleaned_df, _ = clean(read_table(spark, tables, "raw_listings"))
    batch_df = materialize(cleaned_df.select("row_id", *AXES.values()))
    return screen_listings(batch_df, f"{folder}/market", f"{folder}/screened").drop(
        "cluster_kmeans"
    )


def segment_density_map(spark: SparkSession, tables: str) -> DataFrame:
    """Count segment and anomaly listings on a grid of area and price per square metre, for plotting."""
    labelled_df, *_ = segment_listings(read_table(spark, tables, "model_listings"))
    return density_map(labelled_df)


def _build_market_map(spark: SparkSession, tables: str) -> MarketMap:
    return MarketMap(read_table(spark, tables, "model_listings"))
