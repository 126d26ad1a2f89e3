"""Load rules that derive purchase, shipment, production, stock and demand records from staging.

A record is a fact row with natural keys and dates instead of surrogate keys. Fact tables are built
from records, and a single report can use them directly to avoid building dimensions and keys that
it does not need.

Lookups are inner joins: a row appears once per matching supplier version and calendar row, and is
dropped if unmatched. ``analytics.quality.build_load_reconciliation`` accounts for the dropped rows.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, isnull

from tallyhouse.functions.dates import spellings
from tallyhouse.functions.labels import flag
from tallyhouse.operators.profiling import any_null
from tallyhouse.session import map_concurrently
from tallyhouse.sources.feeds import LazyTables, Tables, read_feeds
from tallyhouse.sources.scratch import materialize
from tallyhouse.star.dimensions import DIMENSION_BUILDERS, build_dimension
from tallyhouse.star.schema import DIMENSIONS

# Column aliases for each role of the role-playing date dimension.
DATE_ROLES = {
    "order": {
        "date_key": "order_date_key",
        "full_date": "order_date",
        "year": "order_year",
        "quarter": "order_quarter",
        "month": "order_month",
        "week": "order_week",
    },
    "promised": {"date_key": "promised_date_key", "full_date": "promised_date"},
    "actual": {"date_key": "actual_date_key", "full_date": "actual_date"},
    "production": {"date_key": "date_key", "full_date": "production_date"},
    "demand": {
        "date_key": "date_key",
        "full_date": "date",
        "year": "year",
        "quarter": "quarter",
        "month": "month",
    },
}


def select_date_role(calendar: DataFrame, role: str, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the calendar columns for ``role``, renamed to their aliases."""
    aliases = {
        old: new for old, new in DATE_ROLES[role].items() if old in calendar.columns
    }
    return calendar.select(*extra_columns, *aliases).toDF(
        *extra_columns, *aliases.values()
    )


def with_delivery_metrics(purchases: DataFrame) -> DataFrame:
    """Add lead time and delay in days (either may be negative) and a late delivery flag."""
    delay = datediff("actual_date", "promised_date")
    return purchases.withColumns(
        {
            "lead_time_days": datediff("actual_date", "order_date"),
            "delay_days": delay,
            "delay_flag": flag(delay > 0),
        }
    )


def flag_stockouts(stock: DataFrame) -> DataFrame:
    """Add ``stockout_flag``: 1 where stock is strictly below the reorder level."""
    return stock.withColumn(
        "stockout_flag", flag(col("current_stock") < col("reorder_level"))
    )


def order_id_columns(records: DataFrame) -> list[str]:
    """Return ``["purchase_order_id"]``, or an empty list for external facts without that column."""
    return [name for name in records.columns if name == "purchase_order_id"]


def enrich_shipments(
    shipments: DataFrame, purchases: DataFrame, join_key: str
) -> DataFrame:
    """Join shipments to all purchases matching ``join_key``, adding product, quantity and delay."""
    product_columns = [
        name for name in ("sku", "product_key") if name in purchases.columns
    ]
    delay = col("delay_days").alias("delivery_delay_days")
    return shipments.join(
        purchases.select(join_key, *product_columns, "quantity", delay), join_key
    )


class StagedRecords:
    """Business records derived from staged feeds. Any non-lookup feed may be a stream.

    The ``keyed_dims`` argument lists the dimensions whose surrogate keys are added to the records.
    Only those dimensions are built, once each, unless ``dimensions`` already provides them.
    """

    def __init__(self, feeds: Tables, dimensions: Tables | None = None):
        self.feeds = feeds
        self.dimensions = dimensions or LazyTables(
            DIMENSIONS, partial(build_dimension, feeds)
        )
        self._spelled_days = cache(self._spell_days)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "StagedRecords":
        """Create an instance from the staging tables in ``data_dir``."""
        return cls(read_feeds(spark, data_dir))

    def build(self, dimensions: Collection[str]) -> Mapping[str, DataFrame]:
        """Build the given dimensions concurrently and return them by name."""
        return map_concurrently(self.dimensions.__getitem__, dimensions)

    def deliveries(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return orders with a SKU and all three dates in the calendar, regardless of supplier."""
        self.build(keyed_dims)
        orders = self._on_calendar(
            self.feeds["stg_purchase_orders"], "order_date", "order", keyed_dims
        )
        orders = self._on_calendar(
            orders, "promised_delivery_date", "promised", keyed_dims
        )
        orders = self._on_calendar(orders, "actual_delivery_date", "actual", keyed_dims)
        return self._with_product(with_delivery_metrics(orders), keyed_dims)

    def purchases(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return deliveries from known suppliers. The quantity may be null."""
        return self._from_known_suppliers(self.deliveries(keyed_dims), keyed_dims)

    def purchases_in_steps(
        self, keyed_dims: Collection[str], columns: Sequence[str]
    ) -> DataFrame:
        """Return the given columns of :meth:`purchases`, materializing the deliveries first.

        The product and supplier joins may each shuffle all orders. Within a ``temporary_tables``
        scope, materializing between them ensures the two shuffles are never on disk together.
        """
        deliveries = self.deliveries(keyed_dims)
        required_columns = [
            name for name in deliveries.columns if name in (*columns, "supplier_id")
        ]
        materialized = materialize(deliveries.select(required_columns), compact=True)
        return self._from_known_suppliers(materialized, keyed_dims).select(*columns)

    def open_orders(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return orders with a SKU and a known supplier but no actual delivery date."""
        self.build(keyed_dims)
        orders = self.feeds["stg_purchase_orders"].filter(
            isnull("actual_delivery_date")
        )
        suppliers = self._lookup("dim_supplier", keyed_dims)
        return self._with_product(orders, keyed_dims).join(suppliers, "supplier_id")

    def consignments(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return logistics rows with a transport mode and a cost, before the join to purchases."""
        valid_df = self.feeds["stg_logistics"].filter(
            ~any_null(["transport_mode", "shipment_cost"])
        )
        return self._with_key(valid_df, "dim_transport_mode", keyed_dims)

    def shipments(self) -> DataFrame:
        """Return consignments joined to purchases on the order ID, one row per match."""
        return enrich_shipments(
            self.consignments(), self.purchases(), "purchase_order_id"
        )

    def runs(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return production runs with a SKU, an output quantity and a date in the calendar."""
        self.build(keyed_dims)
        runs = self.feeds["stg_production"].filter(col("output_quantity").isNotNull())
        runs = self._on_calendar(runs, "production_date", "production", keyed_dims)
        return self._with_product(runs, keyed_dims)

    def stock(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return deduplicated inventory rows that have no nulls and a known supplier."""
        self.build(keyed_dims)
        inventory = self.feeds["stg_inventory"]
        stock = inventory.filter(~any_null(inventory.columns)).distinct()
        stock = self._with_key(
            self._with_product(stock, keyed_dims), "dim_warehouse", keyed_dims
        )
        return flag_stockouts(
            stock.join(self._lookup("dim_supplier", keyed_dims), "supplier_id")
        )

    def demand(self, keyed_dims: Collection[str] = ()) -> DataFrame:
        """Return sales periods with a SKU and a calendar date. Either demand value may be null."""
        self.build(keyed_dims)
        periods = self.feeds["stg_sales_forecast"]
        periods = self._on_calendar(periods, "forecast_date", "demand", keyed_dims)
        return self._with_product(periods, keyed_dims)

    def _from_known_suppliers(
        self, df: DataFrame, keyed_dims: Collection[str]
    ) -> DataFrame:
        return df.join(self._lookup("dim_supplier", keyed_dims), "supplier_id")

    def _lookup(self, dimension: str, keyed_dims: Collection[str]) -> DataFrame:
        return (
            self.dimensions[dimension]
            if dimension in keyed_dims
            else DIMENSION_BUILDERS[dimension](self.feeds)
        )

    def _with_key(
        self, df: DataFrame, dimension: str, keyed_dims: Collection[str]
    ) -> DataFrame:
        """Add the surrogate key if requested. For a feed-derived dimension, no rows are lost."""
        if dimension not in keyed_dims:
            return df
        _, natural_key = DIMENSIONS[dimension]
        return df.join(self.dimensions[dimension], natural_key)

    def _with_product(self, df: DataFrame, keyed_dims: Collection[str]) -> DataFrame:
        return self._with_key(
            df.filter(col("sku").isNotNull()), "dim_product", keyed_dims
        )

    def _on_calendar(
        self, df: DataFrame, date_column: str, role: str, keyed_dims: Collection[str]
    ) -> DataFrame:
        """Join to the calendar on its formatted date strings, to avoid parsing each fact row.

        Apply this before the other lookups, which may shuffle: it leaves fewer and narrower rows.
        """
        calendar = select_date_role(
            self._spelled_days("dim_date" in keyed_dims), role, "_text"
        )
        return (
            df.withColumnRenamed(date_column, "_text")
            .join(calendar, "_text")
            .drop("_text")
        )

    def _spell_days(self, with_key: bool) -> DataFrame:
        calendar = self._lookup("dim_date", ["dim_date"] if with_key else [])
        return calendar.withColumn("_text", explode(spellings(col("full_date"))))
