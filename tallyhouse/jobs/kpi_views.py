"""Publish the KPIs as SQL views over the star schema tables."""

from pyspark.sql import DataFrame

from tallyhouse.analytics.kpis import KPI_QUERIES, build_kpi_sql
from tallyhouse.operators.combine import merge_columns
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.star.schema import STAR_TABLES

NAMESPACE = "analytics"

# Maps each record type used by the KPI queries to its source relation in the star schema.
_RECORD_SUBQUERIES = {
    "purchases": """(
        SELECT p.product_key, p.quantity,
               datediff(actual.full_date, ordered.full_date) AS lead_time_days,
               datediff(actual.full_date, promised.full_date) AS delay_days
        FROM {fact_purchase} p
        LEFT JOIN {days} ordered ON ordered.date_key = p.order_date_key
        LEFT JOIN {days} promised ON promised.date_key = p.promised_date_key
        LEFT JOIN {days} actual ON actual.date_key = p.actual_date_key
    )""",
    "shipments": "{fact_logistics} JOIN {fact_purchase} USING (purchase_fact_key)",
    "runs": "{fact_production}",
    "stock": "{fact_inventory}",
    "demand": "{fact_sales_forecast}",
}

# Grouping by the join key tells the optimizer it is unique, so unused date joins are eliminated.
_DATE_LOOKUP_SUBQUERY = (
    "(SELECT date_key, min(full_date) AS full_date FROM {dim_date} GROUP BY date_key)"
)


def publish_kpi_views(warehouse: Warehouse) -> None:
    """Create or replace ``analytics.v_<kpi>`` for each KPI.

    The views reference catalog tables by name, so they reflect the latest data after each refresh.
    """
    tables = {table: warehouse.catalog_name(table) for table in STAR_TABLES}
    tables["days"] = _DATE_LOOKUP_SUBQUERY.format(**tables)
    relations = {
        record_type: template.format(**tables)
        for record_type, template in _RECORD_SUBQUERIES.items()
    }
    warehouse.create_namespace(NAMESPACE)
    for kpi in KPI_QUERIES:
        query = build_kpi_sql(kpi, relations, product="product_key")
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {get_view_name(warehouse, kpi)} AS {query}"
        )


def read_kpi_views(warehouse: Warehouse) -> DataFrame:
    """Return the values of all KPI views as a single row."""
    return merge_columns(
        warehouse.spark.table(get_view_name(warehouse, kpi)) for kpi in KPI_QUERIES
    )


def get_view_name(warehouse: Warehouse, kpi: str) -> str:
    """Return the qualified catalog name of a KPI's view."""
    return warehouse.catalog_name(f"v_{kpi}", NAMESPACE)
