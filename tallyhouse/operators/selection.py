"""Exact selection of values by rank, for any number of groups, without sorting the rows.

The first pass builds a log-scale histogram to locate the bin that contains each target rank. Each
later pass subdivides only those bins, until each holds a single distinct value. A million distinct
values take two or three passes, a trillion about five. The size of a group's histogram is bounded
regardless of its row count, and nothing is collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    size,
)

from tallyhouse.functions.numbers import signed_log
from tallyhouse.operators.combine import union_all
from tallyhouse.sources.scratch import materialize

_LOG_BINS = 512
_RANGE_BINS = 4096


def values_at_ranks(
    df: DataFrame, ranks_fn: Callable[[Column], Column], rank_error: float = 0
) -> DataFrame:
    """Return the ``value`` at each target ``rank``, with its ``group`` and the group's ``count``.

    ``df`` is scanned once per pass, so it should be materialized. It needs the columns ``group``
    (never null), ``value`` (a finite number or null) and ``weight`` (a frequency weight).
    ``ranks_fn`` maps a group's count to an array of zero-based ranks; out-of-range ranks produce no
    row. A nonzero ``rank_error`` saves passes by allowing a value whose rank is too low by up to
    that fraction of the count.
    """
    df = df.select("group", "value", "weight").filter(isnotnull("value"))
    coarse_bins = _build_histogram(df, ["group"], signed_log(col("value")) * _LOG_BINS)
    bins_with_count = coarse_bins.withColumn(
        "count", F.sum("rows").over(Window.partitionBy("group"))
    )
    pass_results = [_select_bins_for_ranks(bins_with_count, ranks_fn(col("count")))]

    needs_refinement = (col("low") < col("high")) & (
        col("rows") > col("count") * rank_error
    )
    while not (unresolved_bins := pass_results[-1].filter(needs_refinement)).isEmpty():
        ranges_df = unresolved_bins.select(
            "group", "count", "ranks", "low", "high", "first"
        ).toDF("group", "count", "ranks", "start", "stop", "earlier")
        in_range_df = df.join(ranges_df, "group").filter("value BETWEEN start AND stop")
        relative_position = expr("double(value - start) / double(stop - start)")
        fine_bins = _build_histogram(
            in_range_df, ranges_df.columns, relative_position * _RANGE_BINS
        )
        ranked_bins = fine_bins.withColumn("first", col("earlier") + col("first"))
        pass_results.append(_select_bins_for_ranks(ranked_bins, col("ranks")))

    resolved_bins = (
        union_all(pass_results)
        .filter(~needs_refinement)
        .withColumnRenamed("low", "value")
    )
    return resolved_bins.select(
        "group", "count", explode("ranks").alias("rank"), "value"
    )


def _build_histogram(df: DataFrame, keys: list[str], scaled_value: Column) -> DataFrame:
    """Bin by ``floor(scaled_value)``, with row count, min, max and ``first`` rank per bin."""
    bins = df.groupBy(*keys, floor(scaled_value).alias("step")).agg(
        F.sum("weight").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(keys).orderBy("step"))
    return bins.withColumn("first", cumulative_rows - col("rows"))


def _select_bins_for_ranks(bins: DataFrame, target_ranks: Column) -> DataFrame:
    """Materialize the bins that contain a target rank, listing the matches in ``ranks``."""
    first_rank = col("first")
    row_count = col("rows")
    bin_ranks = F.filter(
        array_distinct(target_ranks),
        lambda rank: rank.between(first_rank, first_rank + row_count - 1),
    )
    bins_with_ranks = bins.select(
        "group", "count", bin_ranks.alias("ranks"), "low", "high", first_rank, row_count
    )
    return materialize(bins_with_ranks.filter(size("ranks") > 0))
