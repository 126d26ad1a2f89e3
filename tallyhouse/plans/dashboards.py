"""Queries for the purchasing, logistics, inventory and production dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import inventory, logistics, production, purchasing
from tallyhouse.star.records import StagedRecords


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, late order count, mean lead time and mean delay."""
    return purchasing.summarize_deliveries(
        StagedRecords.read(spark, data_dir).purchases()
    )


def on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate by order month."""
    return purchasing.compute_on_time_trend(
        StagedRecords.read(spark, data_dir).purchases()
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's volume, on-time rate, delay and lead time."""
    records = StagedRecords.read(spark, data_dir)
    return purchasing.build_supplier_scorecard(
        records.deliveries(), records.dimensions["dim_supplier"]
    )


def approx_supplier_lead_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate quartiles of each supplier's lead time."""
    records = StagedRecords.read(spark, data_dir)
    suppliers = records.dimensions["dim_supplier"]
    return purchasing.approx_lead_time_quartiles(records.deliveries(), suppliers)


def cost_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transport modes by mean shipment cost."""
    records = StagedRecords.read(spark, data_dir)
    return logistics.cost_by_mode(records.consignments(), records.purchases())


def logistics_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of delays by transport mode."""
    records = StagedRecords.read(spark, data_dir)
    return logistics.compute_delay_by_mode(records.consignments(), records.purchases())


def shipment_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment cost by transport mode and order month."""
    records = StagedRecords.read(spark, data_dir)
    return logistics.compute_cost_trend(records.consignments(), records.purchases())


def stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stock positions and products that are below their reorder level."""
    return inventory.stockout_summary(StagedRecords.read(spark, data_dir).stock())


def inventory_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's shortage and surplus relative to the reorder level."""
    return inventory.inventory_imbalance(StagedRecords.read(spark, data_dir).stock())


def downtime_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of production runs by downtime reason."""
    return production.count_runs_by_reason(StagedRecords.read(spark, data_dir).runs())


def production_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime hours and output by downtime reason."""
    return production.compute_production_impact(
        StagedRecords.read(spark, data_dir).runs()
    )
