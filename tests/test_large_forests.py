"""Tests for random forests above the MLlib row limit, using synthetic data with a known signal."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import forests
from tallyhouse.operators.forests import (
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from tallyhouse.operators.histogram_trees import (
    fit_histogram_forest,
    compute_quantile_thresholds,
)
from tests.support import rows, list_scratch_tables, settings

LARGE_ROW_COUNT = 300_000


@pytest.fixture
def without_mllib(monkeypatch) -> None:
    """Fail on any MLlib forest fit, which would keep state for every row and tree."""

    def fail_on_fit(*args, **kwargs):
        raise AssertionError("MLlib was asked to fit a large table")

    monkeypatch.setattr(forests.RandomForestRegressor, "fit", fail_on_fit)


def test_large_classifier_learns_weighted_rates_and_drops_scratch_tables(
    spark, without_mllib
):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id % 2 AS x", "int(id % 10 < 3) AS y", "1.0 + y AS weight"
    )
    tables_before = list_scratch_tables(spark)
    forest = fit_forest_classifier(
        df, ["x"], "y", "weight", ForestSettings(max_depth=8)
    )
    assert list_scratch_tables(spark) == tables_before
    assert (len(forest.model.trees), forest.depth) == (200, 1)
    probabilities = [
        row[-1] for row in rows(forest.score(df.select("x").distinct(), "chance"))
    ]
    assert probabilities == pytest.approx([4 / 7, 1 / 3], abs=0.001)


@pytest.mark.parametrize("copies", [1, 4, 500])
def test_bootstrap_samples_duplicate_rows_independently(spark, copies):
    df = spark.range(2_000).selectExpr("0 AS x", f"id DIV {copies} AS y", "1 AS weight")
    means = [
        tree.mean[0]
        for tree in fit_histogram_forest(df, [np.array([])], 400, 3, 1, 42).trees
    ]
    labels = np.arange(2_000) // copies
    assert np.mean(means) == pytest.approx(labels.mean(), rel=0.005)
    assert np.std(means) == pytest.approx(labels.std() / 2_000**0.5, rel=0.12)


def test_quantile_thresholds_give_frequent_value_its_own_bin():
    assert list(compute_quantile_thresholds([3, 1, 1, 2], 3)) == [1.5, 2.5]
    assert list(compute_quantile_thresholds([7, 7], 3)) == []
    assert {49.5, 50.5} <= set(
        compute_quantile_thresholds([*range(100), *[50] * 100], 8)
    )


def test_large_regressor_recovers_group_means_regardless_of_partitioning(
    spark, without_mllib
):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id % 3 AS a",
        "id % 2 AS b",
        "1000 * a + 100 * b + pmod(hash(id), 21) - 10 AS y",
    )
    groups_df = df.select("a", "b").distinct()
    forest_settings = ForestSettings(max_depth=3, trees=20)
    scored_rows = rows(
        fit_forest_regressor(df, ["a", "b"], "y", forest_settings).score(
            groups_df, "level"
        )
    )
    assert [row[-1] for row in scored_rows] == pytest.approx(
        [0, 100, 1000, 1100, 2000, 2100], abs=0.2
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        refit_forest = fit_forest_regressor(
            df.repartition(5), ["a", "b"], "y", forest_settings
        )
        assert rows(refit_forest.score(groups_df, "level")) == scored_rows


def test_histogram_and_mllib_forests_agree_on_holdout_data(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = pd.DataFrame(rng.integers(0, 30, (6_000, 3)), columns=["a", "b", "c"])
    points["y"] = points.a * points.b + rng.normal(0, 30, 6_000)
    train_df = spark.createDataFrame(points[:5_000])
    test_df = spark.createDataFrame(points[5_000:])
    forest_settings = ForestSettings(max_depth=5)
    mllib_forest = fit_forest_regressor(train_df, ["a", "b", "c"], "y", forest_settings)
    monkeypatch.setattr(forests, "MLLIB_ROWS", 0)
    histogram_forest = fit_forest_regressor(
        train_df, ["a", "b", "c"], "y", forest_settings
    )
    scores = histogram_forest.score(
        mllib_forest.score(test_df, "small"), "large"
    ).toPandas()
    assert histogram_forest.depth == mllib_forest.depth == 5
    assert (scores.large - scores.small).abs().mean() < 0.01 * scores.y.std()
    assert (scores.large - scores.y).std() == pytest.approx(
        (scores.small - scores.y).std(), rel=0.02
    )


def test_large_classifier_grows_unbalanced_trees_to_max_depth(spark, without_mllib):
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id % 30 AS x", "int(id % 2) AS odd", "1.0 AS weight"
    )
    forest = fit_forest_classifier(
        df, ["x"], "odd", "weight", ForestSettings(12, trees=4)
    )
    assert [(tree.depth, len(tree.mean)) for tree in forest.model.trees] == [
        (12, 25)
    ] * 4
