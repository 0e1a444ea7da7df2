"""Explain price predictions by computing each feature's contribution to the predicted log price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from rooftally.jobs.reporting import publish_report
from rooftally.operators.shapley import with_contributions
from rooftally.plans.features import KEY, sort_by_score
from rooftally.plans.pricing import PriceModel
from rooftally.runtime import materialize, create_small_df, ensure_min_partitions
from rooftally.sources.tables import publish_table


def explain_predictions(
    price_model: PriceModel, listings_df: DataFrame, location: str
) -> DataFrame:
    """Commit one row per listing and feature with its Shapley `contribution`, and return the stored table.

    A listing's contributions and the `base_value` sum to its `predicted_log_price`. The `feature_ranking` report
    ranks the features by mean absolute contribution.
    """
    features_df = ensure_min_partitions(
        materialize(
            price_model.encoder.transform(listings_df).select(
                KEY, *price_model.features
            )
        )
    )
    contribution_structs = (
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("feature_value"),
            col("contributions")[index].alias("contribution"),
        )
        for index, name in enumerate(price_model.features)
    )
    contributions_df = with_contributions(
        price_model.model, price_model.model.predict(features_df)
    ).select(
        KEY,
        inline(array(*contribution_structs)),
        "base_value",
        col("prediction").alias("predicted_log_price"),
    )
    stored_df = publish_table(contributions_df, location)
    mean_abs_contributions = sort_by_score(
        dict(stored_df.groupBy("feature").agg(avg(F.abs("contribution"))).collect())
    )
    ranking = [
        (name, mean, rank)
        for rank, (name, mean) in enumerate(mean_abs_contributions.items(), 1)
    ]
    schema = "feature string, mean_abs_contribution double, contribution_rank int"
    publish_report(
        location,
        "feature_ranking",
        create_small_df(listings_df.sparkSession, ranking, schema),
    )
    return stored_df
