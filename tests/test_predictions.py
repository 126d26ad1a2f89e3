"""Tests for prediction queries: accuracy on held-out rows and consistency across separate runs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyhouse.analytics import demand
from tallyhouse.plans import predictions
from tests.support import connect_duckdb, rows, run_reference_sql

MODEL_QUERIES = (
    "demand_linear_coefficients",
    "demand_model_comparison",
    "demand_temporal_holdout",
    "demand_backtest",
    "demand_actual_vs_predicted",
    "demand_forecast",
    "demand_outlook",
    "delay_stratified_split",
    "delay_logistic_scores",
    "supplier_delay_risk",
    "delay_model_evaluation",
    "delay_classification_report",
    "supplier_risk_summary",
    "open_order_delay_scores",
    "stockout_risk",
    "stockout_model_evaluation",
    "stockout_classification_report",
    "stockout_risk_summary",
)
EXPORTS = {
    "demand_forecast_eval": "demand_backtest",
    "demand_forecast_future": "demand_forecast",
    "supplier_delay": "supplier_delay_risk",
    "stockout_risk": "stockout_risk",
}


@pytest.fixture(scope="module")
def result(spark, training_dir):
    """Yield a lookup of results by query name. Queries run concurrently and fit their own models."""

    def run_query(name: str) -> pd.DataFrame:
        return getattr(predictions, name)(spark, training_dir).toPandas()

    with ThreadPoolExecutor(3) as pool:
        futures = {name: pool.submit(run_query, name) for name in MODEL_QUERIES}
        yield lambda name: futures[name].result()


def assert_risk_bands(probability: pd.Series, labels: pd.Series) -> None:
    assert (
        probability.between(0, 1).all() and (probability == probability.round(4)).all()
    )
    bands = pd.cut(
        probability, [0, 0.4, 0.7, 2], right=False, labels=["Low", "Medium", "High"]
    )
    assert (bands.astype(str) + " Risk" == labels).all()


def assert_band_counts(
    summary: pd.DataFrame, risk: pd.DataFrame, column_suffix: str
) -> None:
    counts = pd.crosstab(risk[summary.index.name], risk.risk_label)
    for band in ("High", "Medium", "Low"):
        expected = counts.reindex(
            index=summary.index, columns=[f"{band} Risk"], fill_value=0
        )
        assert list(summary[f"{band.lower()}_risk_{column_suffix}"]) == list(
            expected[f"{band} Risk"]
        )


def mean_recall(counts) -> float:
    sensitivity = counts.true_positives / (
        counts.true_positives + counts.false_negatives
    )
    return (
        sensitivity
        + counts.true_negatives / (counts.true_negatives + counts.false_positives)
    ) / 2


def test_forecast_correlates_with_rolling_demand(result, training_dir):
    forecast = result("demand_forecast")
    periods = run_reference_sql("future_periods", training_dir)
    joined = forecast.merge(
        periods, on=["product_key", "year", "month"], validate="one_to_one"
    )
    assert len(joined) == len(forecast) == len(periods)
    assert joined.forecast_demand.corr(joined.demand_roll3) > 0.9


def test_outlook_aggregates_backtest_and_forecast_by_month(result):
    outlook = result("demand_outlook")
    months = [(day.year, day.month) for day in outlook.month_start]
    backtest = result("demand_backtest").groupby(["year", "month"])
    forecast = result("demand_forecast").groupby(["year", "month"])
    for column, sums in {
        "actual_demand": backtest.historical_demand.sum(),
        "predicted_demand": backtest.predicted_demand.sum(),
        "forecast_demand": forecast.forecast_demand.sum(),
    }.items():
        assert outlook[column].set_axis(months).dropna().to_dict() == sums.to_dict()
    for column, sizes in {
        "backtest_rows": backtest.size(),
        "forecast_products": forecast.size(),
    }.items():
        assert list(outlook[column]) == [sizes.get(month, 0) for month in months]


def test_delay_reports_match_scored_orders(result):
    risk = result("supplier_delay_risk")
    confusion_matrix = pd.crosstab(risk.actual_status, risk.predicted_status)
    metrics = result("delay_model_evaluation").set_index("model")
    assert (
        metrics.true_positives["forest"] == confusion_matrix.loc["Delayed", "Delayed"]
    )
    assert (
        metrics.false_positives["forest"] == confusion_matrix.loc["On Time", "Delayed"]
    )
    assert (metrics.test_rows == len(risk)).all() and (
        mean_recall(metrics) > 0.62
    ).all()

    report = result("delay_classification_report").set_index("class_label")
    assert report.recall_score["weighted avg"] == pytest.approx(
        metrics.accuracy["forest"]
    )

    suppliers = result("supplier_risk_summary").set_index("supplier_key")
    means = risk.groupby("supplier_key").delay_probability.mean().to_dict()
    assert suppliers.avg_delay_probability.dropna().to_dict() == pytest.approx(means)
    assert (
        suppliers.filter(like="_risk_orders").sum(axis=1) == suppliers.scored_orders
    ).all()
    assert_band_counts(suppliers, risk, "orders")
    assert suppliers.order_count.sum() == len(result("delay_stratified_split"))


def test_stockout_scores_are_accurate_and_match_reports(result, training_dir):
    risk = result("stockout_risk")
    assert len(risk) == len(run_reference_sql("inventory_features", training_dir))
    assert ((risk.stockout_probability > 0.5) == risk.stockout_flag).mean() > 0.98
    assert_risk_bands(risk.stockout_probability, risk.risk_label)

    recall = mean_recall(result("stockout_model_evaluation").set_index("feature_set"))
    assert recall["all"] > 0.97 > recall["without_stock_ratio"] > 0.8
    report = result("stockout_classification_report").set_index("class_label")
    assert report.recall_score["macro avg"] == pytest.approx(recall["all"])

    warehouses = result("stockout_risk_summary").set_index("warehouse_key")
    means = risk.groupby("warehouse_key").stockout_probability.mean().to_dict()
    assert warehouses.avg_stockout_probability.to_dict() == pytest.approx(means)
    flags = risk.groupby("warehouse_key").stockout_flag
    assert warehouses.stock_rows.to_dict() == flags.size().to_dict()
    assert warehouses.stockout_rows.to_dict() == flags.sum().to_dict()
    assert_band_counts(warehouses, risk, "rows")
    warehouse_ids = (
        run_reference_sql("dim_warehouse", training_dir)
        .set_index("warehouse_key")
        .warehouse_id
    )
    assert (
        warehouses.warehouse_id.to_dict() == warehouse_ids[warehouses.index].to_dict()
    )


def read_parts(directory: Path) -> pd.DataFrame:
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in directory.glob("*.csv")
    ]
    return pd.concat(part for part in parts if len(part))


def test_edge_case_feeds_produce_complete_exports(spark, odd_dir):
    summary = predictions.prediction_exports_run(spark, odd_dir).toPandas()
    class_counts = (
        run_reference_sql("purchases", odd_dir)
        .dropna(subset="quantity")
        .delay_flag.value_counts()
    )
    assert dict(zip(summary.export_name, summary.row_count)) == {
        "demand_forecast_eval": (
            run_reference_sql("demand_ordered_split", odd_dir).split == "test"
        ).sum(),
        "demand_forecast_future": len(run_reference_sql("future_periods", odd_dir)),
        "supplier_delay": (class_counts / 5).round().sum(),
        "stockout_risk": len(run_reference_sql("inventory_features", odd_dir)),
    }
    assert summary.mean_prediction.notna().all()


def test_empty_feeds_produce_empty_exports(spark, empty_dir):
    summary = predictions.prediction_exports_run(spark, empty_dir)
    assert rows(summary.select("row_count", "mean_prediction")) == [(0, None)] * 4
