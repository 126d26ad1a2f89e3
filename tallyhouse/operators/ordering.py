"""Global row numbers and running totals, without moving the table into a single partition.

Each partition is counted locally and offset by the total of the preceding partitions. Spark picks
range partition boundaries by sampling, so the partitions are materialized before counting: a
retried task then sees the same partitions, and no number is skipped or duplicated.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
)

from tallyhouse.sources.scratch import materialize

SortKeys = Sequence[str | Column]

# Number of low bits in which monotonically_increasing_id() stores the index within the partition.
_ROW_INDEX_BITS = 33

# Maximum number of rows that a single task handles for one key or one group of duplicates.
ROWS_PER_TASK = 100_000


def sort_order(keys: SortKeys) -> list[Column]:
    """Convert sort keys to columns. A plain column name sorts ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in keys]


def sort_rows(df: DataFrame, keys: SortKeys) -> DataFrame:
    """Sort a DataFrame globally, across all partitions."""
    return df.orderBy(sort_order(keys))


def top_k(df: DataFrame, keys: SortKeys, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows in order, using a per-partition top-k instead of a full sort."""
    return sort_rows(df, keys).limit(k)


def add_row_number(
    df: DataFrame, output_col: str, order_by: SortKeys = ()
) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1.

    Without ``order_by``, rows are numbered in their existing partition order, with no shuffle.
    """
    return add_row_number_with_count(df, output_col, order_by)[0]


def add_row_number_with_count(
    df: DataFrame, output_col: str, order_by: SortKeys = ()
) -> tuple[DataFrame, int]:
    """Return the result of :func:`add_row_number` and the row count, which costs nothing extra."""
    ordered_df = sort_rows(df, order_by) if order_by else df
    materialized_df = materialize(
        ordered_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_INDEX_BITS).cast("int")
    local_index = col("_slot").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    offset, row_count = _partition_offsets(materialized_df, partition_id, lit(1))
    return (
        materialized_df.select(
            (offset + local_index + 1).alias(output_col), *df.columns
        ),
        row_count,
    )


def add_running_total(df: DataFrame, weight_col: str, order_by: SortKeys) -> DataFrame:
    """Add ``before``, the sum of the integer column ``weight_col`` over all preceding rows."""
    materialized_df = materialize(
        sort_rows(df, order_by).withColumn("_task", spark_partition_id())
    )
    offset, _ = _partition_offsets(materialized_df, col("_task"), col(weight_col))
    running_window = (
        Window.partitionBy("_task")
        .orderBy(sort_order(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = offset + F.sum(weight_col).over(running_window) - col(weight_col)
    return materialized_df.select(*df.columns, preceding_total.alias("before"))


def _partition_offsets(
    materialized_df: DataFrame, partition_id: Column, weight: Column
) -> tuple[Column, int]:
    """Return the total weight of the partitions preceding each row's, and the grand total.

    Collects one value per partition to the driver.
    """
    partition_totals = dict(
        materialized_df.groupBy(partition_id).agg(F.sum(weight)).collect()
    )
    partition_ids = range(max(partition_totals, default=0) + 1)
    prefix_sums = list(
        accumulate((partition_totals.get(i, 0) for i in partition_ids), initial=0)
    )
    # One string literal, constant-folded into an array, stays cheap with a million partitions.
    offsets = split(lit(",".join(map(str, prefix_sums))), ",").cast("array<bigint>")
    return offsets[partition_id], prefix_sums[-1]


def count_identical_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row as the struct ``row``, with its occurrence count in ``copies``."""
    # Group by a struct: with plain columns, a join's output would stay partitioned by the join key.
    return df.groupBy(struct(df.columns).alias("row")).agg(count("*").alias("copies"))


def add_occurrence_number(
    df: DataFrame, output_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Number the rows in each group of duplicates from 1, which makes every row unique.

    The result depends only on the table's content, not on its physical layout. Duplicates are
    counted before the shuffle and exploded after it in batches of ``rows_per_task``, so a heavily
    duplicated row does not cause skew.
    """
    counts_df = count_identical_rows(df)
    copies = col("copies")
    batch_start = col("first")
    # An explicit partition count stops Spark from coalescing partitions that are about to grow.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_groups_df = counts_df.filter(copies <= rows_per_task).withColumn(
        "first", lit(1)
    )
    large_groups_df = (
        counts_df.filter(copies > rows_per_task)
        .withColumn("first", explode(sequence(lit(1), copies, lit(rows_per_task))))
        .repartition(num_partitions, "row", "first")
    )
    occurrence_numbers = sequence(
        batch_start, least(batch_start + (rows_per_task - 1), copies)
    )
    return small_groups_df.unionByName(large_groups_df).select(
        "row.*", explode(occurrence_numbers).alias(output_col)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )
