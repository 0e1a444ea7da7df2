"""Check tree ensembles against reference results and verify their Spark job counts."""

import gc
import uuid

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from rooftally.operators.regression import GradientBoosting, RandomForest
from rooftally.runtime import materialize
from rooftally.sources.folders import Folder

FEATURES = ("a", "b", "c")


def _make_training_data(spark, n_partitions, n_rows=900):
    columns = (
        f"double(pmod(hash(id, '{name}'), {size})) AS {name}"
        for name, size in zip(FEATURES, (7, 11, 40))
    )
    df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id", "int(id % 3) AS fold", *columns
    )
    return materialize(df.selectExpr("*", "a * b + c * (a - 3) + 5 * sin(id) AS y"))


def _run_and_count_jobs(spark, action):
    """Run `action` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _collect_predictions(predictions_df):
    return [
        row.prediction
        for row in sorted(predictions_df.select("id", "prediction").collect())
    ]


def _assemble_features(df):
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def _brute_force_tree_predictions(columns, targets, depth, min_leaf_rows):
    """Return the in-sample predictions of a regression tree fitted by exhaustive split search."""
    splits = (
        column <= threshold for column in columns for threshold in np.unique(column)
    )
    valid_splits = [
        split
        for split in splits
        if min_leaf_rows <= split.sum() <= len(split) - min_leaf_rows
    ]
    predictions = np.full(len(targets), targets.mean())
    if depth and valid_splits:
        best = min(
            valid_splits,
            key=lambda split: sum(
                targets[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (best, ~best):
            predictions[mask] = _brute_force_tree_predictions(
                columns[:, mask], targets[mask], depth - 1, min_leaf_rows
            )
    return predictions


def test_boosting_cv_folds_share_jobs_and_match_refit(spark):
    df, learner = _make_training_data(spark, 3), GradientBoosting(
        trees=6, max_depth=3, learning_rate=0.3, subsample=1.0
    )
    df = df.withColumn("c", df.c % 3)
    (_, scores), n_jobs = _run_and_count_jobs(
        spark, lambda: learner.validated_fit(df, FEATURES, "y", 3)
    )
    holdout = (
        learner.fit(df.where("fold != 1"), FEATURES, "y")
        .predict(df.where("fold = 1"))
        .toPandas()
    )
    assert scores[1] == pytest.approx(
        1 - ((holdout.y - holdout.prediction) ** 2).mean() / holdout.y.var(ddof=0)
    )
    assert n_jobs < 3 * 6 * 3


def test_random_forest_on_noise_avoids_jobs_for_small_nodes(spark):
    df = _make_training_data(spark, 3).selectExpr(*FEATURES, "sin(id) AS y")
    model, n_jobs = _run_and_count_jobs(
        spark, lambda: RandomForest(trees=8).fit(df, FEATURES, "y")
    )
    assert len(model.leaves()) > 8 * 20 and n_jobs < 10


def test_boosting_small_table_avoids_job_per_iteration(spark):
    df = _make_training_data(spark, 1)
    model, n_jobs = _run_and_count_jobs(
        spark, lambda: GradientBoosting().fit(df, FEATURES, "y")
    )
    assert len(model.parts[0].trees) == 300 and n_jobs < 10


def test_feature_importances_match_mllib_with_fewer_jobs(spark):
    df = _make_training_data(spark, 1)
    learner = GradientBoosting(trees=5, max_depth=3, subsample=1.0)
    importances, n_jobs = _run_and_count_jobs(
        spark, lambda: learner.fit(df, FEATURES, "y").importances()
    )
    mllib_model = GBTRegressor(
        labelCol="y", maxIter=5, maxDepth=3, stepSize=0.05, maxBins=256
    ).fit(_assemble_features(df))
    assert (
        list(importances.values())
        == pytest.approx(mllib_model.featureImportances.toArray())
        and n_jobs < 10
    )


@pytest.mark.parametrize("learner", [RandomForest, GradientBoosting])
def test_mllib_model_load_save_round_trip(spark, tmp_path, learner):
    df, (mllib_path, resaved_path) = _make_training_data(spark, 1), (
        str(tmp_path / name) for name in ("first", "second")
    )
    estimator = (
        RandomForestRegressor(numTrees=3, maxDepth=8)
        if learner is RandomForest
        else GBTRegressor(maxIter=3)
    )
    mllib_model = estimator.setLabelCol("y").fit(_assemble_features(df))
    mllib_model.save(f"{mllib_path}/part-0")
    Folder(spark, mllib_path).write_json(
        "model.json", {"features": FEATURES, "parts": 1}
    )
    learner.load(spark, mllib_path).save(spark, resaved_path)
    model = learner.load(spark, resaved_path)
    assert len(model.parts[0].trees) == 3
    assert _collect_predictions(model.predict(df)) == pytest.approx(
        _collect_predictions(mllib_model.transform(_assemble_features(df)))
    )
    assert list(model.importances().values()) == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
