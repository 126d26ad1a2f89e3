"""Demand feature engineering, backtesting and monthly forecasting."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    quarter,
    sequence,
    year,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import round_half_even, whole_number_std
from tallyhouse.operators.combine import merge_columns
from tallyhouse.operators.forests import Forest, ForestSettings, fit_forest_regressor
from tallyhouse.operators.linear_models import LinearModel, fit_linear
from tallyhouse.operators.metrics import regression_metrics, with_actual_range
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.operators.series import (
    lag_feature,
    trailing_mean,
    with_lookback_features,
)
from tallyhouse.operators.splits import (
    get_test_rows,
    ordered_split,
    split_sizes,
    get_train_rows,
)
from tallyhouse.session import run_concurrently

FEATURES = ("month", "quarter", "year", "product_key", "demand_lag1", "demand_roll3")
LABEL = "historical_demand"
HORIZON_MONTHS = 3

# Use many bins: demand spans orders of magnitude, and trees cannot split values within a bin.
FOREST = ForestSettings(max_depth=8, max_bins=256)

_PERIOD_COLUMNS = ("date", "year", "quarter", "month")
_LAG_FEATURE_EXPRS = {
    "demand_lag1": lag_feature(LABEL),
    "demand_roll3": trailing_mean(LABEL, 3),
}


def build_lag_features(demand: DataFrame, product: str = "sku") -> DataFrame:
    """Return each period with its lag-1 demand and the mean of the previous three periods.

    Periods without three preceding non-null values are dropped. Gaps in a series are not filled.
    Rows with the same date are ordered by demand, then by their calendar columns. Null dates sort
    last.
    """
    date_key_cols = [name for name in demand.columns if name == "date_key"]
    series = demand.select(product, *_PERIOD_COLUMNS, LABEL, *date_key_cols)
    order_cols = ["date", LABEL, *date_key_cols, "year", "quarter", "month"]
    return (
        with_lookback_features(series, product, order_cols, _LAG_FEATURE_EXPRS)
        .filter(isnotnull("demand_roll3"))
        .select(product, "seq", *_PERIOD_COLUMNS, LABEL, *_LAG_FEATURE_EXPRS)
    )


def compute_demand_stats(lag_features: DataFrame, product: str = "sku") -> DataFrame:
    """Compute the mean and sample standard deviation of demand per product.

    Expects the output of :func:`build_lag_features`.
    """
    return lag_features.groupBy(product).agg(
        avg(LABEL).alias("avg_demand"), whole_number_std(col(LABEL)).alias("demand_std")
    )


def select_training_history(lag_features: DataFrame) -> DataFrame:
    """Select the model columns from :func:`build_lag_features` and drop rows with nulls.

    The input must identify products by ``product_key``.
    """
    return lag_features.select(
        "product_key", "seq", *_PERIOD_COLUMNS, *_LAG_FEATURE_EXPRS, LABEL
    ).dropna()


def future_periods(history: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Build feature rows for the months after each product's last usable period.

    Lag features are held at their last known values, so the forecast is not recursive.
    """
    forecast_date = add_months(month_start("date"), col("horizon"))
    return (
        latest_per_key(history, ["product_key"], ["seq"])
        .withColumn("horizon", explode(sequence(lit(1), lit(months))))
        .select(
            "product_key",
            "horizon",
            forecast_date.alias("date"),
            year(forecast_date).alias("year"),
            F.month(forecast_date).alias("month"),
            quarter(forecast_date).alias("quarter"),
            col(LABEL).alias("demand_lag1"),
            "demand_roll3",
        )
    )


class Backtest:
    """Backtest of the linear and random forest demand models on an 80/20 train/test split.

    By default the last products are held out, which measures generalization to unseen products.
    With ``by_date``, the latest dates are held out, which measures out-of-time accuracy.
    """

    def __init__(
        self,
        history: DataFrame,
        by_date: bool = False,
        forest_settings: ForestSettings = FOREST,
    ):
        order_cols = (
            ["date", "product_key", "seq"] if by_date else ["product_key", "seq"]
        )
        self.split = ordered_split(history, order_cols).drop("seq")
        self._settings = forest_settings

    @cached_property
    def linear(self) -> LinearModel:
        """The least-squares model fitted on the training set."""
        return fit_linear(get_train_rows(self.split), FEATURES, LABEL)

    @cached_property
    def forest(self) -> Forest:
        """The random forest fitted on the training set."""
        return fit_forest_regressor(
            get_train_rows(self.split), FEATURES, LABEL, self._settings
        )

    def comparison(self) -> DataFrame:
        """Return one row with the first test date, split sizes and each model's test metrics."""
        linear, forest = run_concurrently(lambda: self.linear, lambda: self.forest)
        test_df = get_test_rows(self.split)
        metrics = forest.score(linear.score(test_df, "linear"), "forest").agg(
            *regression_metrics(LABEL, "linear", "linear_"),
            *regression_metrics(LABEL, "forest", "forest_"),
        )
        test_start = test_df.agg(F.min("date").alias("first_test_date"))
        return merge_columns([test_start, split_sizes(self.split), metrics])

    def predictions(self) -> DataFrame:
        """Return the test rows with the random forest's predictions, rounded to whole units."""
        output_cols = ("product_key", "date", "year", "month", "quarter", LABEL)
        return _predict_units(
            self.forest, get_test_rows(self.split), output_cols, "predicted_demand"
        )

    def actual_vs_predicted(self) -> DataFrame:
        """Return :meth:`predictions` with the range of actual demand, for a scatter plot."""
        return with_actual_range(self.predictions(), LABEL)


def forecast_demand(
    history: DataFrame,
    months: int = HORIZON_MONTHS,
    forest_settings: ForestSettings = FOREST,
) -> DataFrame:
    """Fit a random forest on the full history and forecast each product's next months.

    ``history`` is scanned several times, so it should be materialized.
    """
    model = fit_forest_regressor(history, FEATURES, LABEL, forest_settings)
    output_cols = ("product_key", "date", "year", "month")
    return _predict_units(
        model, future_periods(history, months), output_cols, "forecast_demand"
    )


def build_demand_timeline(
    backtest_predictions: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Combine actual, backtested and forecast demand into one monthly timeline."""
    month = month_start("date").alias("month_start")
    monthly_backtest = backtest_predictions.groupBy(month).agg(
        count("*").alias("backtest_rows"),
        F.sum(LABEL).alias("actual_demand"),
        F.sum("predicted_demand").alias("predicted_demand"),
    )
    monthly_forecast = forecasts.groupBy(month).agg(
        count("*").alias("forecast_products"),
        F.sum("forecast_demand").alias("forecast_demand"),
    )
    timeline = merge_columns([monthly_backtest, monthly_forecast], by=["month_start"])
    return timeline.fillna(0, ["backtest_rows", "forecast_products"])


def compute_planner_accuracy(demand: DataFrame, product: str = "sku") -> DataFrame:
    """Evaluate the planners' forecasts per product, using the same metrics as the models."""
    return (
        demand.dropna(subset=[LABEL, "forecasted_demand"])
        .groupBy(product)
        .agg(
            count("*").alias("periods"),
            *regression_metrics(LABEL, "forecasted_demand"),
            count_if(col(LABEL) == 0).alias("zero_actuals"),
        )
    )


def _predict_units(
    model: Forest, df: DataFrame, output_cols: tuple[str, ...], prediction_col: str
) -> DataFrame:
    units = round_half_even(col(prediction_col)).cast("bigint").alias(prediction_col)
    return model.score(df if model.model else df.limit(0), prediction_col).select(
        *output_cols, units
    )
