"""Data profiling for any set of tables: row and value counts, nulls, duplicates and orphans."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.combine import union_with_source
from tallyhouse.operators.ordering import count_identical_rows

# A sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14

# Optional weight column in a profiled table. It holds the number of rows that each row represents,
# which differ from each other in a non-null key.
VARIANT_COUNT_COLUMN = "_variants"


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of every table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_source(counts, "table_name")


def preview(tables: Mapping[str, DataFrame], num_rows: int = 10) -> DataFrame:
    """Return a few arbitrary rows per table as JSON in ``sample_row``, for post-load inspection."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("sample_row")
    samples = {name: df.limit(num_rows).select(row_json) for name, df in tables.items()}
    return union_with_source(samples, "table_name")


def value_counts(
    df: DataFrame, column: str | Column, count: str = "row_count"
) -> DataFrame:
    """Return the frequency of each value, including null, and its ``share_pct`` of all rows."""
    counts_df = df.groupBy(column).agg(F.count("*").alias(count))
    return counts_df.withColumn(
        "share_pct", percent(col(count), counts_df.agg(F.sum(count)).scalar())
    )


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in which any of ``keys`` is null."""
    return df.filter(any_null(keys))


def any_null(columns: Sequence[str | Column]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``null_count`` and ``row_count`` of every column, using one scan per table."""

    def count_nulls(df: DataFrame) -> DataFrame:
        row_weight = (
            col(VARIANT_COUNT_COLUMN) if VARIANT_COUNT_COLUMN in df.columns else lit(1)
        )
        columns = df.drop(VARIANT_COUNT_COLUMN).columns
        null_totals = array(
            *(_sum_or_zero(when(isnull(name), row_weight)) for name in columns)
        )
        nulls_by_column = map_from_arrays(lit(columns), null_totals)
        return df.agg(
            nulls_by_column.alias("nulls"), _sum_or_zero(row_weight).alias("row_count")
        )

    per_table_df = union_with_source(
        {name: count_nulls(df) for name, df in tables.items()}, "table_name"
    )
    exploded_nulls = explode("nulls").alias("column_name", "null_count")
    return per_table_df.select("table_name", exploded_nulls, "row_count")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return :func:`null_counts` filtered to the columns that contain nulls."""
    return null_counts(tables).filter(col("null_count") > 0)


def total_null_count(df: DataFrame) -> Column:
    """Return an aggregate expression that counts the nulls across all columns of ``df``."""
    return F.count("*") * len(df.columns) - sum(map(F.count, df.columns))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count (``cnt``). Nulls are treated as equal."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt")).filter(col("cnt") > 1)


def key_version_counts(df: DataFrame, key: str) -> DataFrame:
    """Return non-null duplicate keys with total (``cnt``) and distinct (``versions``) row counts."""
    return (
        count_identical_rows(df.dropna(subset=key))
        .groupBy(col("row")[key].alias(key))
        .agg(F.sum("copies").alias("cnt"), F.count("*").alias("versions"))
        .filter(col("cnt") > 1)
    )


def duplicate_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and ``duplicate_rows`` (excluding first occurrences)."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        row_weight = (
            col("row")[VARIANT_COUNT_COLUMN]
            if VARIANT_COUNT_COLUMN in df.columns
            else lit(1)
        )
        row_count = _sum_or_zero(col("copies") * row_weight)
        duplicate_count = row_count - _sum_or_zero(row_weight)
        return count_identical_rows(df).agg(
            row_count.alias("row_count"), duplicate_count.alias("duplicate_rows")
        )

    return union_with_source(
        {name: count_duplicates(df) for name, df in tables.items()}, "table_name"
    )


def orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is missing from ``parent_df``. Null keys are always orphans."""
    return df.join(parent_df.select(key), key, "left_anti").select(*df.columns)


def orphan_counts(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count ``orphan_rows`` per ``missing_id``, reducing both sides to distinct keys first."""
    counts_df = df.groupBy(key).agg(F.count("*").alias("orphan_rows"))
    orphans_df = orphan_rows(counts_df, parent_df.select(key).distinct(), key)
    return orphans_df.withColumnRenamed(key, "missing_id")


def approx_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's exact ``value_count`` and approximate distinct count.

    The theta sketch keeps the smallest hashes, so duplicates and row order do not affect the
    estimate.
    """
    # The sketch ignores empty strings, so hash first to count them like any other value.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return df.agg(
        F.count(column).alias("value_count"),
        theta_sketch_estimate(theta_sketch_agg(hashed, _SKETCH_BITS)).alias(
            "approx_distinct"
        ),
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
