"""Models must be accurate on held-out data and free of train/test leakage."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from newstone.models import articles, linear
from newstone.models.effects import (
    outlet_adjusted_tone,
    fit_ridge_effects,
    theme_tone_effects,
)
from newstone.models.forecast import company_tone_forecast
from newstone.models.mentions import mention_disambiguation_model
from newstone.models.outlets import domestic_outlet_model
from tests.support import rows


def auc(samples: list[tuple]) -> float:
    """Compute the ROC AUC of ``(label, score)`` samples, ignoring null labels."""
    pos, neg = (
        np.array([s for label, s in samples if label is cls]) for cls in (True, False)
    )
    return (np.sign(pos[:, np.newaxis] - neg).mean() + 1) / 2


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


def reference_ridge(samples: list[tuple], penalty: float) -> dict:
    """Compute closed-form ridge coefficients for ``(target, features)`` samples."""
    names = sorted({name for _, features in samples for name in features})
    design = np.array(
        [[name in features for name in names] for _, features in samples], float
    )
    targets = np.array([target for target, _ in samples])
    normal_matrix = design.T @ design + penalty * np.eye(len(names))
    return dict(zip(names, np.linalg.solve(normal_matrix, design.T @ targets)))


@pytest.mark.parametrize("max_dense", [100, 2], ids=["one vector", "joins"])
def test_ridge_strategies_match_closed_form_solution(spark, max_dense):
    samples = [(3.0, ["a", "b"])] * 4 + [
        (-2.0, ["b", "c", "ignored"]),
        (1.0, ["c"]),
        (5.0, []),
    ]
    samples_df = spark.createDataFrame(
        [(4, ["a", "b"]), (1, ["b", "c", "ignored"]), (1, ["c"]), (1, [])],
        "weight long, features array<string>",
    )
    features_df = spark.createDataFrame(
        [("a", 4, 12.0), ("b", 5, 10.0), ("c", 2, -1.0)],
        "feature string, n_rows long, target_sum double",
    )
    expected = reference_ridge(
        [(target, set(names) - {"ignored"}) for target, names in samples], 2
    )
    actual = dict(
        rows(
            fit_ridge_effects(samples_df, features_df, 2, max_dense=max_dense),
            "feature",
            "effect",
        )
    )
    assert actual == pytest.approx(expected, abs=0.001)


def test_classifier_trains_until_convergence(spark):
    tokens = [
        F.concat(F.lit(prefix), (F.col("id") % period).cast("string"))
        for prefix, period in [("", 7), ("b", 61), ("c", 97)]
    ]
    train_df = spark.range(400).select(
        F.array(*tokens).alias("tokens"), (F.hash("id") > 0).alias("target")
    )
    model = linear.train_classifier(
        train_df, linear.FitConfig(0.01, hash_buckets=512, tolerance=1e-6)
    )
    assert (
        model.stages[-1].numFeatures == 512
        and model.stages[-1].summary.totalIterations > 30
    )
