"""Builders for the five dimension tables.

A surrogate key is the member's row number in sort order. The models use keys as numeric values,
so keys must not depend on input row order.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import parse_date, parse_lookup_date
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.sources.deliveries import parse_by_header, positional_keys
from tallyhouse.sources.feeds import FEED_SCHEMAS, Tables
from tallyhouse.star.schema import DIMENSIONS

log = logging.getLogger(__name__)

PRODUCT_TABLES = (
    "stg_inventory",
    "stg_production",
    "stg_purchase_orders",
    "stg_sales_forecast",
)


class InvalidCalendarError(ValueError):
    """Raised when the calendar feed contains unparseable date strings."""


def get_referenced_skus(feeds: Tables) -> DataFrame:
    """Return the SKUs referenced by any feed, including duplicates and nulls."""
    return union_all(feeds[table].select("sku") for table in PRODUCT_TABLES)


def products(feeds: Tables) -> DataFrame:
    """Return the distinct non-null SKUs, including those that appear in no fact table."""
    return get_referenced_skus(feeds).dropna().distinct()


def suppliers(feeds: Tables) -> DataFrame:
    """Return distinct supplier rows with an ID. Conflicting attributes yield multiple versions."""
    return feeds["stg_suppliers"].filter(col("supplier_id").isNotNull()).distinct()


def days(feeds: Tables) -> DataFrame:
    """Return calendar rows with a valid date, without deduplicating or recomputing attributes."""
    parsed = feeds["stg_calendar"].withColumn("full_date", parse_date(col("full_date")))
    return parsed.filter(col("full_date").isNotNull())


def warehouses(feeds: Tables) -> DataFrame:
    """Return the distinct non-null warehouse IDs in the inventory feed."""
    return feeds["stg_inventory"].select("warehouse_id").dropna().distinct()


def transport_modes(feeds: Tables) -> DataFrame:
    """Return the distinct non-null transport modes in the logistics feed, without normalizing."""
    return feeds["stg_logistics"].select("transport_mode").dropna().distinct()


DIMENSION_BUILDERS = {
    "dim_product": products,
    "dim_supplier": suppliers,
    "dim_date": days,
    "dim_warehouse": warehouses,
    "dim_transport_mode": transport_modes,
}


def build_dimension(feeds: Tables, name: str) -> DataFrame:
    """Build a dimension with surrogate keys 1 to n, ordered by its attribute columns."""
    key, *attributes = DIMENSIONS[name]
    return add_row_number(
        DIMENSION_BUILDERS[name](feeds).select(*attributes), key, attributes
    )


def suppliers_by_position(lines: DataFrame) -> DataFrame:
    """Key a delivery's suppliers by file position, to decode facts that use positional keys."""
    supplier_df = parse_by_header(lines, "suppliers", FEED_SCHEMAS["suppliers"])
    return positional_keys(supplier_df, "supplier_key")


def days_by_position(lines: DataFrame) -> DataFrame:
    """Key a delivery's calendar by file position. Rows with invalid dates keep their keys."""
    calendar_df = parse_by_header(
        lines, "calendar", FEED_SCHEMAS["calendar"], {"full_date": "date"}
    )
    parsed = calendar_df.withColumn("full_date", parse_lookup_date(col("full_date")))
    return positional_keys(parsed, "date_key")


def invalid_calendar_rows(feeds: Tables) -> DataFrame:
    """Return the calendar rows that are dropped because their date string cannot be parsed."""
    raw_date = col("full_date")
    return feeds["stg_calendar"].filter(
        raw_date.isNotNull() & parse_date(raw_date).isNull()
    )


def validate_calendar(feeds: Tables, strict: bool = False) -> None:
    """Log a warning if the calendar has invalid dates, or raise an error if ``strict``."""
    invalid_count, example = (
        invalid_calendar_rows(feeds).agg(count("*"), F.min("full_date")).first()
    )
    if not invalid_count:
        return
    message = (
        f"{invalid_count} calendar rows have invalid date text, such as {example!r}"
    )
    if strict:
        raise InvalidCalendarError(message)
    log.warning("%s; they are left out", message)
