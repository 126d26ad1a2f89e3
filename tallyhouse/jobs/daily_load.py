"""End-to-end daily load: CSV files to staging tables, star schema and KPI views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.jobs.kpi_views import publish_kpi_views, read_kpi_views
from tallyhouse.jobs.refresh import refresh_star
from tallyhouse.jobs.staging import load_delivery
from tallyhouse.operators.combine import merge_columns
from tallyhouse.sources.warehouse import Warehouse


def run_daily_load(
    delivery_dir: str, warehouse: Warehouse, strict_calendar: bool = False
) -> DataFrame:
    """Load a delivery and publish the KPIs, returning one row of totals and KPI values.

    Each phase overwrites its output atomically, so an interrupted run can be recovered by
    rerunning it.
    """
    load_summary = load_delivery(delivery_dir, warehouse)
    row_counts = refresh_star(warehouse.staging().tables, warehouse, strict_calendar)
    publish_kpi_views(warehouse)

    def sum_layer_rows(layer: str) -> Column:
        return F.sum(when(col("layer") == layer, col("row_count")))

    return merge_columns(
        [
            load_summary.agg(
                *(F.sum(name).alias(name) for name in ("loaded_rows", "rejected_lines"))
            ),
            row_counts.agg(
                sum_layer_rows("dim").alias("dimension_rows"),
                sum_layer_rows("fact").alias("fact_rows"),
            ),
            read_kpi_views(warehouse),
        ]
    )
