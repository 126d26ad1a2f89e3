"""Shipment aggregations.

A shipment is a consignment joined to a purchase of the same order. An order id can be a hot key on
both sides, so totals avoid the many-to-many join: each side is pre-aggregated per order and the
aggregates are multiplied.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, desc, explode, lit, when

from tallyhouse.functions.dates import month_start, spellings
from tallyhouse.functions.numbers import percent, safe_ratio, widen_count
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.sources.scratch import materialize

ORDER_ID = "purchase_order_id"


def compute_shipment_totals(
    consignments: DataFrame,
    purchases: DataFrame,
    by_consignment: Sequence[str] = (),
    by_purchase: Sequence[str] = (),
    link: str = ORDER_ID,
) -> DataFrame:
    """Aggregate ``shipments``, ``shipment_cost`` and ``quantity`` by columns from either side.

    ``link`` is the join key. Use ``purchase_fact_key`` for records decoded from the star schema.
    """
    consignment_totals = consignments.groupBy(link, *by_consignment).agg(
        *_consignment_aggs()
    )
    purchase_totals = purchases.groupBy(link, *by_purchase).agg(*_purchase_aggs())
    return (
        consignment_totals.join(purchase_totals, link)
        .groupBy(*by_consignment, *by_purchase)
        .agg(*_joined_total_aggs())
    )


def cost_by_mode(
    consignments: DataFrame, purchases: DataFrame, link: str = ORDER_ID
) -> DataFrame:
    """Rank transport modes by mean shipment cost, highest first."""
    totals = compute_shipment_totals(
        consignments, purchases, ["transport_mode"], link=link
    )
    # Reduce the dividend's precision so the quotient keeps enough scale to avoid false ties.
    cost = col("shipment_cost").cast("decimal(22,2)")
    mean_costs = totals.withColumn("mean", cost / col("shipments"))
    return add_row_number(mean_costs, "place", [desc("mean"), "transport_mode"]).select(
        "transport_mode",
        "shipments",
        bround("mean", 2).cast("decimal(10,2)").alias("avg_cost"),
        "place",
    )


def compute_delay_by_mode(
    consignments: DataFrame, purchases: DataFrame, link: str = ORDER_ID
) -> DataFrame:
    """Compute delay frequency and duration per transport mode.

    A null delay counts as not delayed and is excluded from the average.
    """
    group_cols = ["transport_mode", "transit_delay_days"]
    delay = col("transit_delay_days")
    shipments = col("shipments")
    delayed_count = F.sum(when(delay > 0, shipments).otherwise(0))
    known_delay_count = F.sum(when(delay.isNotNull(), shipments))
    return (
        compute_shipment_totals(consignments, purchases, group_cols, link=link)
        .groupBy("transport_mode")
        .agg(
            F.sum(shipments).alias("shipments"),
            delayed_count.alias("delayed_shipments"),
            percent(delayed_count, F.sum(shipments)).alias("delayed_pct"),
            safe_ratio(F.sum(delay * widen_count(shipments)), known_delay_count).alias(
                "avg_transit_delay"
            ),
            F.max(delay).alias("max_transit_delay"),
        )
    )


def compute_cost_trend(
    consignments: DataFrame, purchases: DataFrame, link: str = ORDER_ID
) -> DataFrame:
    """Compute total and mean shipment cost by transport mode and order month."""
    purchases = purchases.withColumn("order_month", month_start("order_date"))
    totals = compute_shipment_totals(
        consignments, purchases, ["transport_mode"], ["order_month"], link
    )
    cost = col("shipment_cost")
    return totals.select(
        "transport_mode",
        "order_month",
        "shipments",
        cost.cast("decimal(20,2)").alias("total_cost"),
        safe_ratio(cost, col("shipments")).alias("avg_cost"),
    )


def weighted_costs(
    consignments: DataFrame, purchases: DataFrame, link: str = ORDER_ID
) -> DataFrame:
    """Return each consignment's ``shipment_cost``, with its shipment count as ``weight``."""
    # Materialize the counts: Spark only splits a skewed join partition if the other side is a
    # plain table.
    purchase_counts = materialize(
        purchases.groupBy(link).agg(count("*").alias("weight"))
    )
    return consignments.join(purchase_counts, link).select("shipment_cost", "weight")


def compute_same_day_totals(
    consignments: DataFrame, orders: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute daily totals using the legacy same-day join that older reports rely on.

    That join matches a consignment to every purchase placed on the date of its staged order, so
    ``links`` grows quadratically with the orders per day. The pairs are counted without being
    materialized.
    """
    consignment_totals = consignments.groupBy(ORDER_ID, "transport_mode").agg(
        *_consignment_aggs()
    )
    order_counts = orders.groupBy(
        ORDER_ID, col("order_date").alias("date_text")
    ).count()
    daily_consignments = (
        consignment_totals.join(order_counts, ORDER_ID)
        .groupBy("date_text", "transport_mode")
        .agg(
            F.sum(col("_consignments") * col("count")).alias("_consignments"),
            F.sum(col("_cost") * col("count")).alias("_cost"),
        )
    )
    daily_purchases = (
        purchases.groupBy("order_date")
        .agg(*_purchase_aggs())
        .withColumn("date_text", explode(spellings(col("order_date"))))
    )
    return (
        daily_consignments.join(daily_purchases, "date_text")
        .groupBy("order_date", "transport_mode")
        .agg(*_joined_total_aggs())
        .withColumnsRenamed(
            {
                "shipments": "links",
                "shipment_cost": "total_cost",
                "quantity": "total_quantity",
            }
        )
    )


def compute_same_day_cost_pct(daily_totals: DataFrame) -> DataFrame:
    """Compute the logistics cost KPI and total ``links`` from :func:`compute_same_day_totals`."""
    return daily_totals.agg(
        coalesce(F.sum("links"), lit(0)).alias("links"),
        percent(F.sum("total_cost"), F.sum(widen_count(col("total_quantity")))).alias(
            "logistics_cost_pct"
        ),
    )


def _consignment_aggs() -> list[Column]:
    return [count("*").alias("_consignments"), F.sum("shipment_cost").alias("_cost")]


def _purchase_aggs() -> list[Column]:
    return [count("*").alias("_purchases"), F.sum("quantity").alias("_quantity")]


def _joined_total_aggs() -> list[Column]:
    consignment_count = col("_consignments")
    purchase_count = col("_purchases")
    return [
        F.sum(consignment_count * purchase_count).alias("shipments"),
        F.sum(col("_cost") * purchase_count).alias("shipment_cost"),
        F.sum(consignment_count * col("_quantity")).alias("quantity"),
    ]
