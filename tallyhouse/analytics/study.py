"""Statistical analyses of supply chain performance.

Tests whether delivery delays are associated with downtime and whether lead times are associated
with stock-outs, and detects outliers in shipment cost and downtime. The hypothesis tests run at
product level with equal weights; products with no valid delivery dates are excluded.

The summary functions also accept ``shipments`` in the format of ``logistics.weighted_costs``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from tallyhouse.analytics.inventory import product_stockout_risk
from tallyhouse.functions.labels import DELAY_GROUP, STOCK_STATUS, decode_label, flag
from tallyhouse.functions.numbers import exact_decimal_mean
from tallyhouse.operators.combine import create_literal_df, union_all
from tallyhouse.operators.quantiles import Distribution, median
from tallyhouse.operators.significance import (
    mann_whitney_test,
    pearson_test,
    point_biserial_test,
)
from tallyhouse.sources.scratch import materialize

DEFAULT_GROUP_LABEL = "All"


def compute_delivery_means(purchases: DataFrame, product_col: str = "sku") -> DataFrame:
    """Compute ``avg_delay`` and ``avg_lead_time`` per product."""
    return purchases.groupBy(product_col).agg(
        avg("delay_days").alias("avg_delay"),
        avg("lead_time_days").alias("avg_lead_time"),
    )


def join_delay_and_downtime(
    delivery_means: DataFrame, runs: DataFrame, product_col: str = "sku"
) -> DataFrame:
    """Join ``avg_delay`` from :func:`compute_delivery_means` to ``avg_downtime`` per product.

    Only products with production runs are included.
    """
    avg_downtime = exact_decimal_mean(col("downtime_hours")).alias("avg_downtime")
    delays = delivery_means.select(product_col, "avg_delay").dropna()
    return delays.join(runs.groupBy(product_col).agg(avg_downtime), product_col)


def split_at_median_delay(products: DataFrame) -> tuple[DataFrame, float | None]:
    """Add ``delay_group`` to the output of :func:`join_delay_and_downtime`.

    Returns the labelled DataFrame and the median delay used as the threshold.
    """
    products = materialize(products)
    median_delay = median(products, "avg_delay")
    delay_group = decode_label(flag(col("avg_delay") > lit(median_delay)), DELAY_GROUP)
    return products.withColumn("delay_group", delay_group), median_delay


def join_lead_time_and_risk(
    delivery_means: DataFrame, stock: DataFrame, product_col: str = "sku"
) -> DataFrame:
    """Join ``avg_lead_time`` from :func:`compute_delivery_means` to stock-out risk per product.

    Only products with inventory records are included.
    """
    return (
        delivery_means.select(product_col, "avg_lead_time")
        .dropna()
        .join(product_stockout_risk(stock, product_col), product_col)
        .withColumn("risk_label", decode_label(col("stockout_risk"), STOCK_STATUS))
    )


def correlate_delay_and_downtime(products: DataFrame) -> DataFrame:
    """Run Pearson's test and fit a trend line on the output of :func:`join_delay_and_downtime`."""
    result = pearson_test(products, "avg_delay", "avg_downtime")
    return result.withColumnRenamed("pairs", "products")


def run_delay_downtime_rank_test(
    products: DataFrame, median_delay: float | None
) -> DataFrame:
    """Test whether the high-delay group from :func:`split_at_median_delay` has more downtime."""
    result = mann_whitney_test(
        products, "avg_downtime", col("delay_group") == DELAY_GROUP[1]
    )
    return result.select(lit(median_delay).cast("double").alias("median_delay"), "*")


def correlate_lead_time_and_risk(products: DataFrame) -> DataFrame:
    """Run the point-biserial test on the output of :func:`join_lead_time_and_risk`."""
    return point_biserial_test(
        products, "stockout_risk", "avg_lead_time"
    ).withColumnsRenamed(
        {"pairs": "products", "flagged": "at_risk", "unflagged": "safe"}
    )


def describe_products(
    delay_downtime: DataFrame, lead_time_risk: DataFrame
) -> DataFrame:
    """Return summary statistics for mean delay, mean downtime, and mean lead time by risk label."""
    return _build_distribution(
        _select_measure(delay_downtime, "avg_delay"),
        _select_measure(delay_downtime, "avg_downtime"),
        _select_measure(lead_time_risk, "avg_lead_time", col("risk_label")),
    ).describe()


def box_stats(
    delay_groups: DataFrame,
    lead_time_risk: DataFrame,
    shipments: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Compute box plot statistics.

    Covers downtime by delay group, lead time by risk label, and overall cost and downtime.
    """
    return _build_distribution(
        _select_measure(delay_groups, "avg_downtime", col("delay_group")),
        _select_measure(lead_time_risk, "avg_lead_time", col("risk_label")),
        _select_measure(shipments, "shipment_cost"),
        _select_measure(runs, "downtime_hours"),
    ).box_stats()


def outlier_summary(shipments: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute exact IQR fences and outlier percentages for shipment cost and downtime.

    Always returns two rows, one per measure.
    """
    return _summarize_outliers(shipments, runs).drop("value_count")


def approx_outlier_fences(
    shipments: DataFrame,
    runs: DataFrame,
    rank_error: float = 0.0009,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with an exact count of values outside them.

    Always returns two rows, one per measure.
    """
    shipments = shipments.withColumn(
        "shipment_cost", col("shipment_cost").cast("double")
    )
    runs = runs.withColumn("downtime_hours", col("downtime_hours").cast("double"))
    return _summarize_outliers(shipments, runs, rank_error, tolerance).drop(
        "total_rows", "outlier_pct"
    )


def _summarize_outliers(
    shipments: DataFrame, runs: DataFrame, rank_error: float = 0, tolerance: float = 0
) -> DataFrame:
    measures = {"shipment_cost": shipments, "downtime_hours": runs}
    measure_dfs = (_select_measure(df, name) for name, df in measures.items())
    outlier_stats = _build_distribution(
        *measure_dfs, rank_error=rank_error
    ).outlier_summary(tolerance)
    measure_names = create_literal_df(
        runs.sparkSession, [[name] for name in measures], "measure string"
    )
    summary = measure_names.join(outlier_stats.drop("group_label"), "measure", "left")
    return summary.fillna(0, ["value_count", "outliers", "total_rows"])


def _select_measure(
    df: DataFrame, measure_col: str, group_label: Column | None = None
) -> DataFrame:
    return df.select(
        lit(measure_col).alias("measure"),
        (lit(DEFAULT_GROUP_LABEL) if group_label is None else group_label).alias(
            "group_label"
        ),
        col(measure_col).alias("value"),
        "weight" if "weight" in df.columns else lit(1).alias("weight"),
    )


def _build_distribution(*measure_dfs: DataFrame, rank_error: float = 0) -> Distribution:
    """Union the measures into one distribution, which is cheaper than scanning each separately."""
    return Distribution(
        union_all(measure_dfs),
        "value",
        ["measure", "group_label"],
        "weight",
        rank_error,
    )
