"""Delivery performance metrics: overall, by month and by supplier.

The supplier reports aggregate before joining to ``dim_supplier``, so individual orders are never
shuffled for that join. Their ``join_key`` argument names the column shared with ``dim_supplier``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.quantiles import approx_quartiles


def summarize_deliveries(purchases: DataFrame) -> DataFrame:
    """Compute total and delayed order counts, mean lead time and mean signed delay."""
    return purchases.agg(
        count("*").alias("order_count"),
        count_if(col("delay_flag") == 1).alias("delayed_orders"),
        avg("lead_time_days").alias("avg_lead_time"),
        avg("delay_days").alias("avg_delay_days"),
    )


def compute_on_time_trend(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the on-time rate per order month and ``by`` group. Supports streaming input."""
    return purchases.groupBy(*by, month_start("order_date").alias("order_month")).agg(
        count("*").alias("order_count"),
        _count_on_time().alias("on_time_orders"),
        percent(_count_on_time(), count("*")).alias("on_time_pct"),
    )


def build_supplier_scorecard(
    deliveries: DataFrame, dim_supplier: DataFrame, join_key: str = "supplier_id"
) -> DataFrame:
    """Compute volume, on-time and lead time metrics for each supplier with deliveries."""
    metrics = deliveries.groupBy(join_key).agg(
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        percent(_count_on_time(), count("*")).alias("on_time_pct"),
        avg("delay_days").alias("avg_delay_days"),
        avg("lead_time_days").alias("avg_lead_time"),
        stddev_samp("lead_time_days").alias("lead_time_std"),
    )
    return _join_supplier_metrics(dim_supplier.drop("location"), metrics, join_key)


def approx_lead_time_quartiles(
    deliveries: DataFrame,
    dim_supplier: DataFrame,
    join_key: str = "supplier_id",
    rank_error: float = 0.01,
) -> DataFrame:
    """Compute the minimum, approximate quartiles and maximum of lead time per supplier."""
    metrics = deliveries.groupBy(join_key).agg(
        count("*").alias("order_count"),
        F.min("lead_time_days").alias("min_lead_time"),
        *approx_quartiles("lead_time_days", rank_error),
        F.max("lead_time_days").alias("max_lead_time"),
    )
    return _join_supplier_metrics(
        dim_supplier.select("supplier_key", "supplier_id"), metrics, join_key
    )


def _count_on_time() -> Column:
    return count_if(col("delay_days") <= 0)


def _join_supplier_metrics(
    suppliers: DataFrame, metrics: DataFrame, join_key: str
) -> DataFrame:
    return suppliers.join(metrics, join_key).select(
        *suppliers.columns, *metrics.drop(join_key).columns
    )
