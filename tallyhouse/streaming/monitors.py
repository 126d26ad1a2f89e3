"""Streaming jobs that ingest and monitor incoming feeds.

Each job stores its table and checkpoint under ``output_dir`` and resumes from there on restart.
See ``streaming.io.append_stream`` for the meaning of ``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, spark_partition_id

from tallyhouse.analytics.production import fill_downtime_reasons
from tallyhouse.analytics.purchasing import compute_on_time_trend
from tallyhouse.sources.deliveries import parse_by_position
from tallyhouse.star.records import StagedRecords
from tallyhouse.streaming.io import StreamingTable, append_stream, upsert_stream

# Default upper outlier threshold for downtime, in hours. ``outlier_summary`` gives the current one.
DOWNTIME_THRESHOLD = 5.83

_SALT_BUCKETS = 256


def ingest_shipments(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> tuple[StreamingTable, StreamingTable]:
    """Parse and stage incoming logistics lines. Return the staging and quarantine tables."""
    valid_df, rejected_df = parse_by_position(lines_df, "logistics")
    return (
        append_stream(valid_df, f"{output_dir}/stg_logistics", interval),
        append_stream(rejected_df, f"{output_dir}/rejected_lines", interval),
    )


def track_supplier_on_time(
    orders_df: DataFrame,
    calendar_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Incrementally maintain the on-time rate per supplier ID and order month.

    The state has one row per ID and month. It excludes surrogate keys, so it stays valid when the
    supplier master data changes; :func:`with_supplier_keys` adds the keys at read time.
    """
    records = StagedRecords(
        {"stg_purchase_orders": orders_df, "stg_calendar": calendar_df}
    )
    rates_df = compute_on_time_trend(
        records.deliveries().dropna(subset="supplier_id"), by=["supplier_id"]
    )
    return upsert_stream(
        rates_df, ["supplier_id", "order_month"], "order_month", output_dir, interval
    )


def with_supplier_keys(rates_df: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Add surrogate keys, repeating each rate per supplier version and dropping unknown IDs."""
    joined_df = rates_df.join(
        dim_supplier.select("supplier_key", "supplier_id"), "supplier_id"
    )
    return joined_df.select(
        "supplier_key", "order_month", *rates_df.drop("order_month").columns
    )


def alert_on_downtime(
    production_df: DataFrame,
    calendar_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    fence: float = DOWNTIME_THRESHOLD,
) -> StreamingTable:
    """Emit an alert for each production run whose downtime strictly exceeds ``fence`` hours."""
    runs_df = StagedRecords(
        {"stg_production": production_df, "stg_calendar": calendar_df}
    ).runs()
    alerts_df = fill_downtime_reasons(
        runs_df.filter(col("downtime_hours") > fence)
    ).select(
        "production_id",
        "sku",
        "production_date",
        "output_quantity",
        "downtime_hours",
        "downtime_reason",
    )
    return append_stream(alerts_df, output_dir, interval)


def alert_on_stockouts(
    inventory_df: DataFrame,
    suppliers_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Emit one alert per distinct inventory row with a shortage, a known supplier and no nulls.

    Duplicates must be suppressed however late they arrive, so the deduplication state never
    expires. It holds only the shortage rows.
    """
    shortfall = col("reorder_level").cast("bigint") - col("current_stock")
    alerts_df = (
        _deduplicate_with_salt(inventory_df.dropna().filter(shortfall > 0))
        .join(suppliers_df.select("supplier_id"), "supplier_id", "left_semi")
        .select(*inventory_df.columns, shortfall.alias("units_short"))
    )
    return append_stream(alerts_df, output_dir, interval)


def _deduplicate_with_salt(df: DataFrame) -> DataFrame:
    """Deduplicate in two stages, salting first so that a heavily duplicated row causes no skew."""
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), _SALT_BUCKETS))
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()
