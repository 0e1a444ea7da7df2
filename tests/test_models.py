"""Validate ridge regression against least squares, and tree models by their holdout accuracy.

The test ensembles use fewer trees but must meet the same accuracy thresholds as the full-size ensembles.
"""

import math
import os

import numpy as np
import pandas as pd
import pytest
from rooftally.operators.regression import GradientBoosting, RandomForest, Ridge
from rooftally.queries import features
from rooftally.queries.cleaning_sql import CLEAN_LISTINGS
from rooftally.sources.tables import read_table
from tests.support.compare import load, rows
from tests.support.slow_stats import model_frame, r_squared

FOREST = RandomForest(trees=10, parts=3)
BOOSTING = GradientBoosting(trees=12, learning_rate=0.3)
LEARNERS = (Ridge(), FOREST, BOOSTING)


def _log_price_r_squared(predictions: pd.DataFrame) -> float:
    assert (
        np.isfinite(predictions.predicted_vnd).all()
        and (predictions.predicted_vnd > 0).all()
    )
    return r_squared(
        np.log1p(predictions.price_vnd), np.log1p(predictions.predicted_vnd)
    )


def test_ensemble_default_hyperparameters():
    assert RandomForest() == RandomForest(
        trees=300, max_depth=12, leaf_rows=5, bins=256
    )
    assert GradientBoosting() == GradientBoosting(
        trees=300, max_depth=5, learning_rate=0.05, subsample=0.8, bins=256
    )
