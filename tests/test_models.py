"""Tests for models and evaluation metrics, using synthetic data with a known signal."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators import metrics
from tallyhouse.operators.combine import create_literal_df
from tallyhouse.operators.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from tallyhouse.operators.linear_models import fit_linear, fit_logistic
from tests import brute_force
from tests.support import assert_same_rows, rows, settings

FEATURES = ["year", "size", "noise"]
SMALL_FOREST = ForestSettings(max_depth=5, trees=10)
CLASS_NAMES = {0: "no", 1: "yes"}


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    year = rng.integers(2022, 2025, 900)
    size = rng.uniform(0, 1e4, 900)
    noise = rng.random(900)
    return pd.DataFrame(
        {
            "year": year,
            "size": size,
            "noise": noise,
            "amount": 3 * (year - 2022) + size / 100 + rng.normal(size=900),
            "late": (size / 1e4 + rng.normal(0, 0.2, 900) > 0.7).astype(int),
            "weight": rng.uniform(0.5, 2, 900),
        }
    )


def test_least_squares_matches_numpy(spark, points):
    model = fit_linear(spark.createDataFrame(points), FEATURES, "amount")
    expected = brute_force.least_squares(points[FEATURES], points.amount)
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        expected, rel=1e-8
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    data = [(0.1, x, 2 * x, 5.0 + 3 * x) for x in range(9)]
    df = create_literal_df(
        spark, data, "fixed double, x int, twice int, y double"
    ).repartition(4)
    scored_rows = (
        fit_linear(df, ["fixed", "x", "twice"], "y").score(df, "predicted").collect()
    )
    assert [row.predicted for row in scored_rows] == pytest.approx(
        [row.y for row in scored_rows]
    )
    assert fit_linear(df.where("x = 2"), ["fixed", "x"], "y").intercept == 11


def test_logistic_regression_converges_to_regularised_optimum(spark, points):
    model = fit_logistic(spark.createDataFrame(points), FEATURES, "late", "weight")
    expected = brute_force.logistic_regression(
        points[FEATURES], points.late, points.weight
    )
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        expected, rel=1e-5
    )


def test_models_predict_null_without_usable_training_data(spark, points):
    df = spark.createDataFrame(points[:5])
    models = [
        fit_linear(df.limit(0), FEATURES, "amount"),
        fit_logistic(df.where("late = 0"), FEATURES, "late", "weight"),
        fit_forest_regressor(df.limit(0), FEATURES, "amount", SMALL_FOREST),
        fit_forest_classifier(df.limit(0), FEATURES, "late", "weight", SMALL_FOREST),
    ]
    for model in models:
        assert rows(model.score(df, "predicted").select("predicted")) == [(None,)] * 5


def test_forest_regressor_is_accurate_and_deterministic_on_holdout_data(spark, points):
    train_df = spark.createDataFrame(points[:700])
    test_df = spark.createDataFrame(points[700:])
    forest = fit_forest_regressor(train_df, FEATURES, "amount", SMALL_FOREST)
    scored_df = forest.score(test_df, "prediction")
    scores = scored_df.toPandas()
    assert brute_force.r_squared(scores.amount, scores.prediction) > 0.97
    assert [tree.depth for tree in forest.model.trees] == [5] * 10

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = train_df.orderBy("noise").repartition(7)
        refit_forest = fit_forest_regressor(
            repartitioned_df, FEATURES, "amount", SMALL_FOREST
        )
        assert rows(refit_forest.score(test_df, "prediction")) == rows(scored_df)


def test_forest_classifier_has_high_auc_on_holdout_data(spark, points):
    train_df = spark.createDataFrame(points[:700])
    test_df = spark.createDataFrame(points[700:])
    forest = fit_forest_classifier(train_df, FEATURES, "late", "weight", SMALL_FOREST)
    scores = forest.score(test_df, "probability").toPandas()
    assert len(scores) == 200 and scores.probability.between(0, 1).all()
    assert brute_force.roc_auc(scores.late, scores.probability) > 0.85


def test_forest_regressor_recovers_labels_from_heavily_duplicated_rows(spark):
    df = spark.range(30_000).selectExpr("id % 3 AS x", "pow(10, 1 + id % 3) AS y")
    forest = fit_forest_regressor(df, ["x"], "y", ForestSettings(max_depth=8))
    assert (forest.model.getNumTrees, forest.model.getSeed()) == (200, 42)
    predicted = [row[-1] for row in rows(forest.score(df.distinct(), "predicted"))]
    assert predicted == pytest.approx([10, 100, 1000], rel=0.01)


def test_downsampled_classifier_distinguishes_probabilities_below_half(spark):
    df = spark.range(40_000).selectExpr(
        "id % 2 AS x", "int(id % 10 < 3) AS y", "1.0 AS weight"
    )
    forest = fit_forest_classifier(
        df, ["x"], "y", "weight", SMALL_FOREST, max_rows=4_000
    )
    probabilities = [
        row[-1] for row in rows(forest.score(df.select("x").distinct(), "chance"))
    ]
    assert probabilities == pytest.approx([0.4, 0.2], abs=0.04)


def test_forest_fit_on_two_rows_predicts_within_label_range(spark):
    df = create_literal_df(spark, [(1, 100), (2, 110)], "x int, y int")
    forest = fit_forest_regressor(df, ["x"], "y", ForestSettings(max_depth=3, trees=40))
    assert all(
        100 <= row.predicted <= 110 for row in forest.score(df, "predicted").collect()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_forest_fit_on_single_class_always_predicts_that_class(spark, label):
    df = spark.range(30).withColumns({"label": lit(label), "weight": lit(1.0)})
    forest = fit_forest_classifier(df, ["id"], "label", "weight", SMALL_FOREST)
    assert_same_rows(
        forest.score(df, "chance").select("chance").collect(), [[label]] * 30
    )


def test_regression_metrics(spark):
    data = [("a", 10, 12), ("a", 20, 18), ("a", 30, 33), ("flat", 0, 0), ("flat", 0, 1)]
    df = create_literal_df(spark, data, "key string, actual int, predicted int")
    metrics_df = df.groupBy("key").agg(
        *metrics.regression_metrics("actual", "predicted")
    )
    expected = [
        ("a", 0.915, (17 / 3) ** 0.5, 40 / 3),
        ("flat", None, 0.5**0.5, 50.0 * 2**52),
    ]
    assert_same_rows(metrics_df.collect(), expected)


def make_confusion_counts(spark, pairs):
    df = create_literal_df(spark, pairs, "actual int, predicted int")
    return metrics.confusion_counts(df, "actual", "predicted")


def test_classification_metrics(spark):
    counts_df = make_confusion_counts(
        spark, [(1, 1), (1, 1), (1, 0), (0, 0), (0, 1), (0, 1), (0, 1)]
    )
    assert_same_rows(counts_df.collect(), [(7, 3, 2, 3, 1, 1, 3 / 7)])
    assert_same_rows(
        metrics.confusion_matrix(counts_df, CLASS_NAMES).collect(),
        [("no", "no", 1), ("no", "yes", 3), ("yes", "no", 1), ("yes", "yes", 2)],
    )
    assert_same_rows(
        metrics.classification_report(counts_df, CLASS_NAMES).collect(),
        [
            ("no", 1 / 2, 1 / 4, 1 / 3, 4),
            ("yes", 2 / 5, 2 / 3, 1 / 2, 3),
            ("macro avg", 9 / 20, 11 / 24, 5 / 12, 7),
            ("weighted avg", 16 / 35, 3 / 7, 17 / 42, 7),
        ],
    )


def test_classification_report_returns_zeros_for_absent_class(spark):
    report_df = metrics.classification_report(
        make_confusion_counts(spark, [(0, 0)]), CLASS_NAMES
    )
    assert ("yes", 0.0, 0.0, 0.0, 0) in rows(report_df)
