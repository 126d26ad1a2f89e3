"""Merge an incremental delivery into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.merging import extend_dimension, upsert
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import LINE_ORDER, parse_by_position
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.star.dimensions import PRODUCT_TABLES, get_referenced_skus

ORDERS_TABLE = "stg_purchase_orders"
ORDER_ID = "purchase_order_id"
ORDER_QUARANTINE_TABLE = "stg_rejected_order_updates"


def merge_products(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert a delivery's new products into ``dim_product`` and return the updated dimension.

    Existing surrogate keys are preserved, so stored facts and fitted models remain valid.
    """
    incoming_tables = {
        table: parse_by_position(lines, table.removeprefix("stg_")).rows
        for table in PRODUCT_TABLES
    }
    with warehouse.updating(warehouse.star()) as star:
        existing = star.tables["dim_product"]
        merged = extend_dimension(
            existing, get_referenced_skus(incoming_tables), "product_key"
        )
        return star.write("dim_product", merged)


def upsert_purchase_orders(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a delivery's purchase orders into the staging table by order ID.

    Incoming orders are deduplicated to the last line per ID, and rejected lines are quarantined.
    Returns the merged table with each row's ``outcome``: kept, replaced or inserted.
    """
    rows, rejected = parse_by_position(lines, "purchase_orders")
    latest_rows = latest_per_key(rows.dropna(subset=ORDER_ID), [ORDER_ID], LINE_ORDER)
    incoming = materialize(latest_rows.drop(*LINE_ORDER))
    with warehouse.updating(warehouse.staging()) as staging:
        existing = staging.tables[ORDERS_TABLE]
        # Read only the ID column of the staged orders to find which incoming orders already exist.
        matched_ids = (
            existing.select(ORDER_ID).join(incoming, ORDER_ID, "left_semi").distinct()
        )
        changes = incoming.join(
            matched_ids.withColumn("outcome", lit("replaced")), ORDER_ID, "left"
        )
        changes = materialize(changes.fillna("inserted", "outcome"))
        merged = upsert(
            existing.withColumn("outcome", lit("kept")), changes, [ORDER_ID]
        )
        result, _ = run_concurrently(
            lambda: staging.write(ORDERS_TABLE, merged, unlisted=["outcome"]),
            lambda: staging.write(ORDER_QUARANTINE_TABLE, rejected),
        )
    return result
