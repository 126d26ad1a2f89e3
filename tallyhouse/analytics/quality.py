"""Data quality checks for the staged feeds and the star schema. Checks never modify their input."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tallyhouse.functions.dates import parse_date, spellings
from tallyhouse.operators import profiling
from tallyhouse.operators.combine import (
    merge_columns,
    create_literal_df,
    union_all,
    union_with_source,
)
from tallyhouse.sources.feeds import STAGING_SCHEMAS, Tables
from tallyhouse.sources.scratch import materialize
from tallyhouse.star import dimensions
from tallyhouse.star.records import StagedRecords
from tallyhouse.star.schema import CONSTRAINTS, DIMENSIONS, STAR_TABLES

INVENTORY_KEY = ("sku", "warehouse_id", "supplier_id")
REQUIRED_KEYS = {
    "stg_inventory": INVENTORY_KEY,
    "stg_production": ("sku", "production_date"),
}
DATE_COLUMNS = {
    "stg_production": ("production_date",),
    "stg_sales_forecast": ("forecast_date",),
    "stg_purchase_orders": (
        "order_date",
        "promised_delivery_date",
        "actual_delivery_date",
    ),
}

# Columns, besides the dates, that must be non-null for a staged row to load into its fact table.
REQUIRED_VALUES = {
    "stg_inventory": STAGING_SCHEMAS["stg_inventory"].names,
    "stg_production": ("sku", "output_quantity"),
    "stg_purchase_orders": ("sku", "supplier_id"),
    "stg_sales_forecast": ("sku",),
    "stg_logistics": ("purchase_order_id", "transport_mode", "shipment_cost"),
}

# Maps each feed to its foreign key column and the parent feed it references.
FEED_FOREIGN_KEYS = {
    "stg_inventory": ("supplier_id", "stg_suppliers"),
    "stg_purchase_orders": ("supplier_id", "stg_suppliers"),
    "stg_logistics": ("purchase_order_id", "stg_purchase_orders"),
}

# Maps each id column to the feeds that define its values.
ID_SOURCE_TABLES = {
    "sku": dimensions.PRODUCT_TABLES,
    "supplier_id": ("stg_suppliers",),
    "warehouse_id": ("stg_inventory",),
    "purchase_order_id": ("stg_purchase_orders",),
    "shipment_id": ("stg_logistics",),
    "production_id": ("stg_production",),
}

DIMENSION_COUNT_ALIASES = {
    "dim_product": "products",
    "dim_supplier": "suppliers",
    "dim_date": "dates",
    "dim_warehouse": "warehouses",
    "dim_transport_mode": "transport_modes",
}


def find_null_key_rows(feeds: Tables) -> DataFrame:
    """Return inventory and production rows with a null in a required key column."""
    rows_by_table = {
        table: profiling.null_key_rows(feeds[table], keys)
        for table, keys in REQUIRED_KEYS.items()
    }
    return union_with_source(rows_by_table, "table_name")


def find_duplicate_inventory_keys(feeds: Tables) -> DataFrame:
    """Return the (product, warehouse, supplier) keys that occur more than once in inventory."""
    return profiling.duplicate_keys(feeds["stg_inventory"], INVENTORY_KEY)


def find_duplicate_lookup_keys(feeds: Tables) -> DataFrame:
    """Return duplicate supplier ids, order ids and calendar dates, which cause join fan-out."""

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        key_value = col(key).cast("string").alias("key_value")
        return profiling.key_version_counts(df, key).select(
            key_value, "cnt", "versions"
        )

    duplicates_by_table = {
        "stg_suppliers": find_duplicates(feeds["stg_suppliers"], "supplier_id"),
        "stg_purchase_orders": find_duplicates(
            feeds["stg_purchase_orders"], "purchase_order_id"
        ),
        "stg_calendar": find_duplicates(dimensions.days(feeds), "full_date"),
    }
    return union_with_source(duplicates_by_table, "table_name")


def count_date_strings(feeds: Tables) -> DataFrame:
    """Count rows per date string in the feeds and materialize the result for reuse by reports."""
    return materialize(_profile_date_strings(feeds))


def find_unparseable_dates(
    feeds: Tables, date_counts: DataFrame | None = None
) -> DataFrame:
    """Return null and unparseable date strings with their row counts.

    Pass ``date_counts`` from :func:`count_date_strings` to avoid rescanning the feeds.
    """
    date_profile = _profile_date_strings(feeds) if date_counts is None else date_counts
    return date_profile.filter(isnull("full_date")).drop("full_date")


def count_dated_feed_rows(date_counts: DataFrame) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per feed scanned by :func:`count_date_strings`."""

    def count_rows(table: str) -> Column:
        is_first_date_col = (col("table_name") == table) & (
            col("column_name") == DATE_COLUMNS[table][0]
        )
        return coalesce(F.sum(when(is_first_date_col, col("row_count"))), lit(0)).alias(
            table
        )

    row_counts = date_counts.agg(*map(count_rows, DATE_COLUMNS))
    return row_counts.unpivot([], row_counts.columns, "table_name", "row_count")


def find_calendar_gaps(feeds: Tables) -> DataFrame:
    """Return valid feed dates that are missing from the calendar, with their row counts."""
    calendar_dates = dimensions.days(feeds).select("full_date")
    return (
        _profile_date_strings(feeds)
        .dropna(subset="full_date")
        .join(calendar_dates, "full_date", "left_anti")
        .groupBy("table_name", "column_name", col("full_date").alias("missing_day"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def _profile_date_strings(feeds: Tables) -> DataFrame:
    """Return each date column's distinct strings with ``row_count`` and parsed ``full_date``."""

    def unpivot_dates(table: str) -> DataFrame:
        return feeds[table].unpivot(
            [], list(DATE_COLUMNS[table]), "column_name", "date_text"
        )

    # Depend on the count so Spark cannot move parsing before the aggregation and run it per row.
    parsed_date = when(count("*") > 0, parse_date(col("date_text")))
    return (
        union_with_source(
            {table: unpivot_dates(table) for table in DATE_COLUMNS}, "table_name"
        )
        .groupBy("table_name", "column_name", "date_text")
        .agg(count("*").alias("row_count"), parsed_date.alias("full_date"))
    )


def find_orphan_references(feeds: Tables) -> DataFrame:
    """Return supplier and order ids referenced by staged rows but missing from the parent feed."""
    orphans_by_table = {
        table: profiling.orphan_counts(feeds[table], feeds[parent], key)
        for table, (key, parent) in FEED_FOREIGN_KEYS.items()
    }
    return union_with_source(orphans_by_table, "table_name")


def approx_key_counts(feeds: Tables) -> DataFrame:
    """Estimate the distinct count of each id column in the feeds. Only sketches are shuffled."""
    counts = {
        key: profiling.approx_distinct(
            union_all(feeds[table].select(key) for table in source_tables), key
        )
        for key, source_tables in ID_SOURCE_TABLES.items()
    }
    return union_with_source(counts, "key_name")


def count_dimension_rows(star: Tables) -> DataFrame:
    """Return one row with the row count of each dimension table."""
    return merge_columns(
        star[table].agg(count("*").alias(alias))
        for table, alias in DIMENSION_COUNT_ALIASES.items()
    )


def build_load_reconciliation(feeds: Tables) -> DataFrame:
    """Count each fact feed's rows by outcome: loaded, or the reason for rejection.

    Each row is counted once, under the first matching reason, so a feed's counts sum to its total.
    """
    calendar_dates = dimensions.days(feeds).select("full_date").distinct()
    calendar_strings = calendar_dates.select(explode(spellings(col("full_date"))))
    supplier_lookup = ("supplier_id", feeds["stg_suppliers"], "unknown_supplier")
    lookups = {
        "stg_inventory": supplier_lookup,
        "stg_purchase_orders": supplier_lookup,
        "stg_logistics": (
            "purchase_order_id",
            StagedRecords(feeds).purchases(),
            "no_purchase",
        ),
    }

    def count_outcomes(table: str) -> DataFrame:
        validated = _with_rejection_reason(feeds[table], table, calendar_strings)
        if table not in lookups:
            return validated.groupBy("fault").count()
        key, parent, unmatched_reason = lookups[table]
        parent_keys = parent.select(key, lit(True).alias("known")).distinct()
        reason = coalesce("fault", when(isnull("known"), unmatched_reason)).alias(
            "fault"
        )
        return (
            validated.groupBy(key, "fault")
            .count()
            .join(parent_keys, key, "left")
            .select(reason, "count")
        )

    return (
        union_with_source(
            {table: count_outcomes(table) for table in REQUIRED_VALUES}, "table_name"
        )
        .groupBy("table_name", coalesce("fault", lit("loaded")).alias("outcome"))
        .agg(F.sum("count").alias("staged_rows"))
    )


def _with_rejection_reason(
    df: DataFrame, table: str, calendar_strings: DataFrame
) -> DataFrame:
    """Add ``fault``: why the row fails required-value or date validation, or null if it passes."""
    date_cols = DATE_COLUMNS.get(table, ())
    reason = when(
        profiling.any_null([*REQUIRED_VALUES[table], *date_cols]), "missing_value"
    )
    for date_col in date_cols:
        calendar_lookup = calendar_strings.toDF(date_col).withColumn(
            f"{date_col}_listed", lit(True)
        )
        df = df.join(calendar_lookup, date_col, "left")
    if date_cols:
        is_unparseable = reduce(
            or_, (parse_date(col(date_col)).isNull() for date_col in date_cols)
        )
        not_in_calendar = profiling.any_null(
            [f"{date_col}_listed" for date_col in date_cols]
        )
        reason = reason.when(
            not_in_calendar,
            when(is_unparseable, "bad_date").otherwise("outside_calendar"),
        )
    return df.withColumn("fault", reason)


def build_constraint_report(star: Tables) -> DataFrame:
    """Count the violations of each primary and foreign key constraint in the star schema's data.

    Parquet does not enforce constraints, so they are validated here. Null foreign keys are allowed.
    """
    checked = _check_foreign_keys(_check_primary_keys(_count_keys(star)), star)
    metrics = checked.groupBy("number").agg(
        F.sum("rows").alias("checked_rows"),
        F.sum("keys").alias("distinct_keys"),
        F.sum(coalesce("surplus_rows", "orphan_rows")).alias("violations"),
    )
    constraints = create_literal_df(
        metrics.sparkSession,
        [
            (i, constraint.table, constraint.column, constraint.kind)
            for i, constraint in enumerate(CONSTRAINTS)
        ],
        "number int, table_name string, column_name string, kind string",
    )
    return constraints.join(metrics, "number", "left").fillna(0).drop("number")


def get_star_row_counts(constraint_report: DataFrame) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table in :func:`build_constraint_report`."""
    primary_keys = constraint_report.filter(col("kind") == "primary")
    return primary_keys.select("table_name", col("checked_rows").alias("row_count"))


def _count_keys(star: Tables) -> DataFrame:
    """Count ``rows`` and distinct non-null ``keys`` per foreign key value or primary key bucket.

    Primary keys run from 1 to n, so packing each bucket of 64 into a bitmap keeps the shuffle
    small. ``bit_or`` is used because ``bitmap_construct_agg`` would make Spark sort all keys first.
    """
    key, is_primary = col("key"), _is_primary_key()
    group_key = when(is_primary, shiftright(key, 6)).otherwise(key)
    bitmask = when(is_primary, expr("shiftleft(1L, int(key & 63))")).when(
        key.isNotNull(), 1
    )
    distinct_count = coalesce(bit_count(bit_or("bit")), lit(0))
    return (
        _unpivot_key_columns(star)
        .withColumns({"key": group_key, "bit": bitmask})
        .groupBy("number", "target", "key")
        .agg(count("*").alias("rows"), distinct_count.alias("keys"))
    )


def _check_primary_keys(key_counts: DataFrame) -> DataFrame:
    """Add ``surplus_rows``: the number of rows with a null or duplicate primary key."""
    violation_count = when(_is_primary_key(), col("rows") - col("keys"))
    return key_counts.withColumn("surplus_rows", violation_count)


def _check_foreign_keys(key_counts: DataFrame, star: Tables) -> DataFrame:
    """Add ``orphan_rows``. Keys are aggregated before the join, so hot keys do not cause skew."""
    dimension_keys = (
        _unpivot_key_columns(star, DIMENSIONS).select("target", "key").distinct()
    )
    is_orphan = ~_is_primary_key() & isnotnull("key") & isnull("found")
    joined = key_counts.join(
        dimension_keys.withColumn("found", lit(True)), ["target", "key"], "left"
    )
    return joined.withColumn("orphan_rows", when(is_orphan, col("rows")))


def _is_primary_key() -> Column:
    constraint_ids = [
        i for i, constraint in enumerate(CONSTRAINTS) if constraint.kind == "primary"
    ]
    return col("number").isin(constraint_ids)


def _unpivot_key_columns(
    star: Tables, tables: Iterable[str] = STAR_TABLES
) -> DataFrame:
    """Unpivot key columns into rows of constraint ``number``, ``target`` table and ``key``.

    Each table is scanned once for all of its key columns.
    """
    table_ids = {table: i for i, table in enumerate(STAR_TABLES)}

    def unpivot_table(table: str) -> DataFrame:
        stack_args = [
            f"{i}, {table_ids[constraint.dimension or table]}, bigint({constraint.column})"
            for i, constraint in enumerate(CONSTRAINTS)
            if constraint.table == table
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, target, key)"
        return star[table].selectExpr(stack_expr)

    return union_all(map(unpivot_table, tables))
