"""Operational KPI queries: individual KPIs, per-product KPIs and published views."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import kpis, logistics
from tallyhouse.analytics.kpis import compute_kpi
from tallyhouse.jobs.kpi_views import publish_kpi_views, read_kpi_views
from tallyhouse.jobs.refresh import store_star
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.star import dimensions
from tallyhouse.star.records import StagedRecords


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total demand divided by mean stock, over demand and stock rows joined on product."""
    records = StagedRecords.read(spark, data_dir)
    return compute_kpi(
        "inventory_turnover", demand=records.demand(), stock=records.stock()
    )


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of same-product order and stock pairs where stock covers the order."""
    records = StagedRecords.read(spark, data_dir)
    return compute_kpi(
        "order_fill_rate", purchases=records.purchases(), stock=records.stock()
    )


def supplier_on_time_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of purchases delivered by the promised date."""
    return compute_kpi(
        "supplier_on_time_pct",
        purchases=StagedRecords.read(spark, data_dir).purchases(),
    )


def logistics_cost_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment cost per 100 units ordered."""
    records = StagedRecords.read(spark, data_dir)
    shipment_totals = logistics.compute_shipment_totals(
        records.consignments(), records.purchases()
    )
    return compute_kpi("logistics_cost_pct", shipments=shipment_totals)


def production_downtime_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downtime hours per unit produced."""
    return compute_kpi(
        "production_downtime_ratio", runs=StagedRecords.read(spark, data_dir).runs()
    )


def lead_time_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean (in whole days) and variability of the order-to-delivery lead time."""
    return compute_kpi(
        "lead_time_variability",
        purchases=StagedRecords.read(spark, data_dir).purchases(),
    )


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six KPIs for each product."""
    records = StagedRecords.read(spark, data_dir)
    required_cols = (
        "purchase_order_id",
        "sku",
        "quantity",
        "lead_time_days",
        "delay_days",
    )
    purchases = materialize(records.purchases().select(*required_cols))
    return kpis.compute_product_kpis(
        dimensions.products(records.feeds),
        purchases=purchases,
        shipments=logistics.compute_shipment_totals(
            records.consignments(), purchases, by_purchase=["sku"]
        ),
        runs=records.runs(),
        stock=records.stock(),
        demand=records.demand(),
    )


def kpi_views(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the star schema, publish the six KPI views and return their values as one row."""
    warehouse = Warehouse.at(spark, target)
    store_star(read_feeds(spark, data_dir), warehouse)
    publish_kpi_views(warehouse)
    return read_kpi_views(warehouse)


def fact_logistics_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shipment totals using the legacy join to purchases on order date."""
    records = StagedRecords.read(spark, data_dir)
    orders = records.feeds["stg_purchase_orders"]
    return logistics.compute_same_day_totals(
        records.consignments(), orders, records.purchases()
    )


def logistics_cost_pct_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistics cost KPI using the legacy join, for comparison with older reports."""
    return logistics.compute_same_day_cost_pct(
        fact_logistics_by_order_date(spark, data_dir)
    )
