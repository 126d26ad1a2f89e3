"""Entry points for building individual star schema tables and their denormalized records."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ordering import add_row_number
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.star import dimensions
from tallyhouse.star.dimensions import build_dimension
from tallyhouse.star.facts import build_fact
from tallyhouse.star.records import StagedRecords


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from all feeds, with surrogate keys ordered by SKU."""
    return build_dimension(read_feeds(spark, data_dir), "dim_product")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension: one row per distinct version, keyed in attribute order."""
    return build_dimension(read_feeds(spark, data_dir), "dim_supplier")


def dim_date(
    spark: SparkSession, data_dir: str, strict: bool = False, target: str | None = None
) -> DataFrame:
    """Build the date dimension, keyed in date order. Invalid dates fail a ``strict`` load.

    Rows with invalid dates are written to ``reports/invalid_calendar_rows`` under ``target``.
    """
    feeds = read_feeds(spark, data_dir)
    reports = {"invalid_calendar_rows": dimensions.invalid_calendar_rows(feeds)}
    write_reports(reports, target or new_scratch_path(spark, "calendar"))
    dimensions.validate_calendar(feeds, strict)
    return build_dimension(feeds, "dim_date")


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse dimension from the inventory feed, keyed in warehouse ID order."""
    return build_dimension(read_feeds(spark, data_dir), "dim_warehouse")


def dim_transport_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transport mode dimension from the logistics feed, keyed in name order."""
    return build_dimension(read_feeds(spark, data_dir), "dim_transport_mode")


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated inventory rows with product, warehouse and supplier keys."""
    return build_fact(StagedRecords.read(spark, data_dir), "fact_inventory")


def fact_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production runs that have a non-null output, with product and date keys."""
    return build_fact(StagedRecords.read(spark, data_dir), "fact_production")


def fact_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their product key, supplier key and three date keys."""
    return build_fact(StagedRecords.read(spark, data_dir), "fact_purchase")


def fact_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical and forecasted demand with product and date keys."""
    return build_fact(StagedRecords.read(spark, data_dir), "fact_sales_forecast")


def fact_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments that have a cost, joined to purchases on the order ID.

    Fact keys are only valid within one build. To join this to ``fact_purchase``, refresh the
    star schema.
    """
    records = StagedRecords.read(spark, data_dir)
    purchases = add_row_number(
        records.purchases().select("purchase_order_id"), "purchase_fact_key"
    )
    return build_fact(records, "fact_logistics", purchases)


def decode_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with their dates, supplier attributes, lead time, delay and delay flag."""
    purchases = StagedRecords.read(spark, data_dir).purchases()
    return purchases.select(
        "purchase_order_id",
        "sku",
        "supplier_id",
        "supplier_name",
        "rating",
        "quantity",
        "order_date",
        "promised_date",
        "actual_date",
        "order_year",
        "order_quarter",
        "order_month",
        "order_week",
        "lead_time_days",
        "delay_days",
        "delay_flag",
    )


def decode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales periods with their date, year, quarter and month."""
    demand = StagedRecords.read(spark, data_dir).demand()
    period_columns = ("date", "year", "quarter", "month")
    return demand.select(
        "sku", *period_columns, "historical_demand", "forecasted_demand"
    )


def enrich_logistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with their mode and the purchase's product, quantity and delivery delay."""
    return StagedRecords.read(spark, data_dir).shipments().drop("shipment_id")
