"""Schemas and staging table readers for the seven operational feeds."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

Tables = Mapping[str, DataFrame]

_TEXT, _INT = StringType(), IntegerType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The schema of each feed, with columns in CSV field order. Dates are staged as strings.
FEED_SCHEMAS = {
    "inventory": _build_schema(
        sku=_TEXT,
        warehouse_id=_TEXT,
        supplier_id=_TEXT,
        current_stock=_INT,
        reorder_level=_INT,
    ),
    "calendar": _build_schema(
        full_date=_TEXT,
        year=_INT,
        quarter=_INT,
        month=_INT,
        week=_INT,
        day=_INT,
        day_of_week=_TEXT,
    ),
    "suppliers": _build_schema(
        supplier_id=_TEXT, supplier_name=_TEXT, location=_TEXT, rating=DoubleType()
    ),
    "production": _build_schema(
        production_id=_TEXT,
        production_date=_TEXT,
        sku=_TEXT,
        output_quantity=_INT,
        downtime_hours=DecimalType(5, 2),
        downtime_reason=_TEXT,
    ),
    "purchase_orders": _build_schema(
        purchase_order_id=_TEXT,
        order_date=_TEXT,
        sku=_TEXT,
        supplier_id=_TEXT,
        quantity=_INT,
        promised_delivery_date=_TEXT,
        actual_delivery_date=_TEXT,
    ),
    "sales_forecast": _build_schema(
        forecast_date=_TEXT, sku=_TEXT, historical_demand=_INT, forecasted_demand=_INT
    ),
    "logistics": _build_schema(
        shipment_id=_TEXT,
        purchase_order_id=_TEXT,
        transport_mode=_TEXT,
        shipment_cost=DecimalType(10, 2),
        transit_delay_days=_INT,
    ),
}

STAGING_SCHEMAS = {f"stg_{feed}": schema for feed, schema in FEED_SCHEMAS.items()}
COLUMN_TYPES = {
    column.name: column.dataType
    for schema in FEED_SCHEMAS.values()
    for column in schema
}

# A delivery that has landed but is not loaded yet: one row per line of its CSV files.
LINES_TABLE = "feed_lines"
LINES_SCHEMA = _build_schema(
    file_name=_TEXT, line_no=LongType(), feed=_TEXT, line_text=_TEXT
)

# Raw lines of an external database's fact extracts and lookup files, with the same schema.
EXTRACT_LINES_TABLE = "extract_lines"


class LazyTables(Mapping):
    """Thread-safe mapping of names to tables, each loaded or built once on first access."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._open = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._open(name)

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def read_feeds(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the staging tables, each a file or directory named ``<table>.parquet``."""
    return LazyTables(
        STAGING_SCHEMAS,
        lambda name: spark.read.schema(STAGING_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        ),
    )


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of a landed delivery from ``feed_lines.parquet`` in ``data_dir``."""
    return spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/{LINES_TABLE}.parquet")


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landed extracts from ``extract_lines.parquet`` in ``data_dir``."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/{EXTRACT_LINES_TABLE}.parquet"
    )
