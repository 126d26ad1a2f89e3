"""Load a delivery of CSV files into the staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.operators.combine import merge_columns, union_with_source
from tallyhouse.operators.profiling import total_null_count
from tallyhouse.sources.deliveries import parse_delivery
from tallyhouse.sources.feeds import FEED_SCHEMAS, Tables
from tallyhouse.sources.scratch import temporary_tables
from tallyhouse.sources.warehouse import Warehouse

QUARANTINE_TABLE = "stg_rejected_lines"


def load_delivery(delivery_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the seven staging tables with a delivery's CSV files and quarantine invalid lines.

    Returns per-feed counts of files, loaded rows, rejected lines and null cells.
    """
    with temporary_tables(warehouse.spark) as persist_result:
        rows_by_feed, rejected, file_counts = parse_delivery(
            warehouse.spark, delivery_dir
        )
        tables = {f"stg_{feed}": rows_by_feed[feed] for feed in rows_by_feed} | {
            QUARANTINE_TABLE: rejected
        }
        with warehouse.updating(warehouse.staging()) as staging:
            staged_tables = staging.write_all(tables)
        return persist_result(_build_load_summary(file_counts, staged_tables))


def _build_load_summary(file_counts: DataFrame, staged_tables: Tables) -> DataFrame:
    def profile_table(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("loaded_rows"), total_null_count(df).alias("null_cells")
        )

    metrics = [
        file_counts,
        union_with_source(
            {
                feed: profile_table(staged_tables[f"stg_{feed}"])
                for feed in FEED_SCHEMAS
            },
            "feed",
        ),
        staged_tables[QUARANTINE_TABLE]
        .groupBy("feed")
        .agg(count("*").alias("rejected_lines")),
    ]
    summary = merge_columns(metrics, by=["feed"]).fillna(0)
    return summary.select(
        "feed", "files", "loaded_rows", "rejected_lines", "null_cells"
    )
