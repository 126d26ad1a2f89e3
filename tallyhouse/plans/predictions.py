"""Feature, prediction and evaluation queries for demand, late-delivery risk and stock-out risk."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import delay_risk, demand
from tallyhouse.analytics import stockout_risk as stockout
from tallyhouse.analytics.delay_risk import DelayModel
from tallyhouse.analytics.demand import Backtest
from tallyhouse.analytics.depth_selection import DEPTHS, select_depth
from tallyhouse.analytics.stockout_risk import StockoutModel
from tallyhouse.jobs import predictions
from tallyhouse.operators.combine import union_with_source
from tallyhouse.operators.splits import SINGLE_BUCKET, HashBuckets
from tallyhouse.session import SHARED_ROWS, run_concurrently_if_small, run_concurrently
from tallyhouse.sources.feeds import read_extract_lines, read_feeds
from tallyhouse.sources.scratch import materialize, new_scratch_path, temporary_tables
from tallyhouse.sources.tables import TableSet
from tallyhouse.star.facts import build_star
from tallyhouse.star.foreign import import_star
from tallyhouse.star.records import StagedRecords

_ORDER_DIMENSIONS = ("dim_product", "dim_supplier")
# The product and supplier lookups each shuffle all orders, at several times their size on disk.
_ORDER_BUCKETS = HashBuckets(4, by=("purchase_order_id", "quantity"))


def prediction_exports_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema and the four dashboard exports, and return an export summary."""
    target = target or new_scratch_path(spark, "predictions")
    star = TableSet(spark, f"{target}/model_inputs")
    build_star(
        read_feeds(spark, data_dir),
        predictions.PREDICTION_FACTS,
        into=star,
        in_steps=True,
    )
    star.publish()
    return predictions.run_predictions(star.tables, target).drop(
        "mean_actual", "correlation"
    )


def predictions_from_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the four dashboard exports from external database extracts and return a summary."""
    star = import_star(
        read_extract_lines(spark, data_dir), predictions.PREDICTION_FACTS
    )
    target = target or new_scratch_path(spark, "predictions")
    return predictions.run_predictions(star, target).drop("header")


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales period with its lagged demand and three-period trailing mean."""
    return demand.build_lag_features(StagedRecords.read(spark, data_dir).demand())


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's demand mean and standard deviation, as used by the stock-out model."""
    return demand.compute_demand_stats(demand_features(spark, data_dir))


def planner_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planner forecast accuracy per product, using the same metrics as the models."""
    return demand.compute_planner_accuracy(StagedRecords.read(spark, data_dir).demand())


def demand_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable demand rows in product and date order, holding out the last 20%."""
    return Backtest(_load_demand_history(spark, data_dir)).split


def future_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for each product's next three months."""
    return demand.future_periods(_load_demand_history(spark, data_dir))


def demand_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the linear demand model."""
    return Backtest(_load_demand_history(spark, data_dir)).linear.coefficient_table(
        spark
    )


def demand_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model and the random forest on held-out products."""
    return (
        Backtest(_load_demand_history(spark, data_dir))
        .comparison()
        .drop("first_test_date")
    )


def demand_temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model and the random forest on a holdout of the latest dates."""
    return Backtest(_load_demand_history(spark, data_dir), by_date=True).comparison()


def demand_backtest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export and return actual versus predicted demand for the held-out rows."""
    backtest = Backtest(_load_demand_history(spark, data_dir))
    return predictions.export_backtest(
        backtest, target or new_scratch_path(spark, "predictions")
    )


def demand_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest results with the range of actual demand, for a scatter plot."""
    return Backtest(_load_demand_history(spark, data_dir)).actual_vs_predicted()


def demand_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export and return each product's forecast for its next three months."""
    history = materialize(_load_demand_history(spark, data_dir))
    return predictions.export_forecast(
        history, target or new_scratch_path(spark, "predictions")
    )


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, backtested and forecast demand per month."""
    history = materialize(_load_demand_history(spark, data_dir))
    backtest_predictions, forecasts = run_concurrently(
        lambda: Backtest(history).predictions(), lambda: demand.forecast_demand(history)
    )
    return demand.build_demand_timeline(backtest_predictions, forecasts)


def delay_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 split of purchases, stratified by late or on time, with class weights."""
    return _build_delay_model(StagedRecords.read(spark, data_dir)).split


def delay_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression delay probability per product, supplier and quantity."""
    return delay_risk.logistic_scores(
        StagedRecords.read(spark, data_dir).purchases(_ORDER_DIMENSIONS)
    )


def delay_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set confusion matrix and accuracy of the logistic and forest delay models."""
    return _build_delay_model(StagedRecords.read(spark, data_dir)).evaluation()


def delay_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and average precision, recall and F1 for the delay random forest."""
    return _build_delay_model(StagedRecords.read(spark, data_dir)).class_scores()


def supplier_delay_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export and return the held-out orders with delay probability, risk band and supplier."""
    records = StagedRecords.read(spark, data_dir)
    model = _build_delay_model(records)
    suppliers = records.dimensions["dim_supplier"]
    target = target or new_scratch_path(spark, "predictions")
    return predictions.export_delay_risk(model, suppliers, target)


def supplier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's mean delay probability and order count per risk band."""
    records = StagedRecords.read(spark, data_dir)
    return _build_delay_model(records).supplier_summary(
        records.dimensions["dim_supplier"]
    )


def open_order_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the delay risk of open orders so that buyers can follow up on the riskiest."""
    records = StagedRecords.read(spark, data_dir)
    return _build_delay_model(records).open_order_risk(
        records.open_orders(_ORDER_DIMENSIONS)
    )


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete stock row with supplier, lead time, demand stats and stock cover."""
    return _build_inventory_features(StagedRecords.read(spark, data_dir))


def stockout_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export and return every complete stock row with its stock-out probability and risk band."""
    model = StockoutModel(inventory_features(spark, data_dir))
    return predictions.export_stockout_risk(
        model, target or new_scratch_path(spark, "predictions")
    )


def stockout_model_evaluation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Evaluate the stock-out model on held-out rows, with and without the label-leaking feature."""
    model = StockoutModel(inventory_features(spark, data_dir))
    target = target or new_scratch_path(spark, "predictions")
    return predictions.report_evaluation(model, target, predictions.STOCKOUT_EXPORT)


def stockout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and average precision, recall and F1 for the stock-out random forest."""
    return StockoutModel(inventory_features(spark, data_dir)).class_scores()


def stockout_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's mean stock-out probability and stock row count per risk band."""
    records = StagedRecords.read(spark, data_dir)
    risk_scores = StockoutModel(_build_inventory_features(records)).risk()
    return stockout.warehouse_summary(risk_scores, records.dimensions["dim_warehouse"])


def classifier_depth_selection(
    spark: SparkSession, data_dir: str, depths: Collection[int] = DEPTHS
) -> DataFrame:
    """Tune the max depth of both risk classifiers on validation rows, testing only the best."""
    records = StagedRecords.read(spark, data_dir)
    model_factories = {
        "delay": lambda: _build_delay_model(records),
        "stockout": lambda: StockoutModel(_build_inventory_features(records)),
    }

    def tune_depth(task: str) -> DataFrame:
        with temporary_tables(spark):
            return select_depth(model_factories[task](), depths)

    # Build the shared dimensions first so that they outlive either task's temporary tables.
    records.build(_ORDER_DIMENSIONS)
    feed_names = ("stg_purchase_orders", "stg_sales_forecast", "stg_inventory")
    row_count = sum(records.feeds[name].count() for name in feed_names)
    results = run_concurrently_if_small(
        row_count, *(partial(tune_depth, task) for task in model_factories)
    )
    return union_with_source(dict(zip(model_factories, results)), "task")


def _load_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    records = StagedRecords.read(spark, data_dir)
    lag_features, products = run_concurrently(
        lambda: demand.build_lag_features(records.demand()),
        lambda: records.dimensions["dim_product"],
    )
    return demand.select_training_history(lag_features.join(products, "sku"))


def _build_delay_model(records: StagedRecords) -> DelayModel:
    is_large = records.feeds["stg_purchase_orders"].count() > SHARED_ROWS
    return DelayModel(
        records.purchases(_ORDER_DIMENSIONS),
        slices=_ORDER_BUCKETS if is_large else SINGLE_BUCKET,
    )


def _build_inventory_features(records: StagedRecords) -> DataFrame:
    """Build the stock-out features, looking up the product key per product rather than per row."""
    lag_features, products, stock = run_concurrently(
        lambda: demand.build_lag_features(records.demand()),
        lambda: records.dimensions["dim_product"],
        lambda: records.stock(["dim_warehouse", "dim_supplier"]),
    )
    profile = stockout.product_profile(records.purchases(), lag_features, "sku").join(
        products, "sku"
    )
    return stockout.inventory_features(stock, profile, "sku")
