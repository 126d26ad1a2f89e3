"""Helpers for combining DataFrames without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def merge_columns(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that are unique on ``by`` into one row per key with all their columns.

    Equivalent to a chain of full outer joins, but needs only one shuffle.
    """
    unioned = union_all(dfs)
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*agg_exprs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
