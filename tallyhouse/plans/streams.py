"""Entry points for the streaming jobs. Each one processes the data currently available.

Rerunning a job with the same ``target`` resumes it, so only new files are read.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import (
    LINES_SCHEMA,
    LINES_TABLE,
    STAGING_SCHEMAS,
    read_feeds,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.star.dimensions import build_dimension
from tallyhouse.streaming import monitors
from tallyhouse.streaming.io import read_stream


def stream_shipment_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage shipment lines from landed deliveries and quarantine the invalid ones."""
    lines = read_stream(spark, f"{data_dir}/{LINES_TABLE}.parquet", LINES_SCHEMA)
    staged, quarantine = monitors.ingest_shipments(
        lines, target or new_scratch_path(spark, "stream")
    )
    staged_df, _ = run_concurrently(staged.finished, quarantine.finished)
    return staged_df


def stream_supplier_on_time(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each supplier's on-time rate per order month as orders arrive."""
    feeds = read_feeds(spark, data_dir)
    orders = _read_staging_stream(spark, data_dir, "stg_purchase_orders")
    target = target or new_scratch_path(spark, "stream")
    stream = monitors.track_supplier_on_time(orders, feeds["stg_calendar"], target)
    rates, suppliers = run_concurrently(
        stream.finished, lambda: build_dimension(feeds, "dim_supplier")
    )
    return monitors.with_supplier_keys(rates, suppliers)


def stream_downtime_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fence: float = monitors.DOWNTIME_THRESHOLD,
) -> DataFrame:
    """Emit an alert for each incoming production run whose downtime exceeds ``fence``."""
    calendar = read_feeds(spark, data_dir)["stg_calendar"]
    production = _read_staging_stream(spark, data_dir, "stg_production")
    target = target or new_scratch_path(spark, "stream")
    return monitors.alert_on_downtime(
        production, calendar, target, fence=fence
    ).finished()


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each distinct incoming inventory row that is below its reorder level."""
    suppliers = read_feeds(spark, data_dir)["stg_suppliers"]
    inventory = _read_staging_stream(spark, data_dir, "stg_inventory")
    target = target or new_scratch_path(spark, "stream")
    return monitors.alert_on_stockouts(inventory, suppliers, target).finished()


def _read_staging_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, f"{data_dir}/{table}.parquet", STAGING_SCHEMAS[table])
