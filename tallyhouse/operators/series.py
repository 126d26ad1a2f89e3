"""Lag and rolling-window features per key, with skew handling for very long series."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, row_number, sequence

from tallyhouse.operators.ordering import (
    ROWS_PER_TASK,
    SortKeys,
    add_occurrence_number,
    add_row_number,
    sort_order,
)
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class LookbackFeature:
    """A window expression (``over``) and the number of preceding rows it needs (``reach``)."""

    reach: int
    over: Callable[[WindowSpec], Column]


def lag_feature(column: str, offset: int = 1) -> LookbackFeature:
    """Build a feature for the value ``offset`` rows earlier, regardless of time gaps."""
    return LookbackFeature(offset, lambda window: lag(column, offset).over(window))


def trailing_mean(column: str, window_size: int = 3) -> LookbackFeature:
    """Build a feature for the mean of the last ``window_size`` values before the current row.

    The result is null if any of those values is missing.
    """

    def mean_over(window: WindowSpec) -> Column:
        lags = (
            lag(column, offset).over(window).cast("double")
            for offset in range(1, window_size + 1)
        )
        return reduce(add, lags) / window_size

    return LookbackFeature(window_size, mean_over)


def with_lookback_features(
    df: DataFrame,
    key: str,
    order_by: SortKeys,
    features: Mapping[str, LookbackFeature],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the given features and ``seq``, the row number within each key's series.

    Series of up to ``rows_per_task`` rows use a regular window partitioned by key. Longer ones are
    split into blocks that are processed by separate tasks. Rows with a null key are dropped.
    """
    df = df.filter(col(key).isNotNull())
    skewed_keys = (
        df.groupBy(key).count().filter(col("count") > rows_per_task).select(key)
    )
    if skewed_keys.isEmpty():
        return _apply_over_series(df, key, order_by, features)

    skewed_keys = materialize(skewed_keys)
    regular_df = _apply_over_series(
        df.join(skewed_keys, key, "left_anti"), key, order_by, features
    )
    skewed_df = _apply_over_blocks(
        df.join(skewed_keys, key, "left_semi"), key, order_by, features, rows_per_task
    )
    return regular_df.unionByName(skewed_df).select(*df.columns, "seq", *features)


def _apply_over_series(
    df: DataFrame, key: str, order_by: SortKeys, features: Mapping[str, LookbackFeature]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(sort_order(order_by))
    seq = row_number().over(window).cast("bigint")
    return df.withColumns({"seq": seq, **_build_window_columns(features, window)})


def _apply_over_blocks(
    df: DataFrame,
    key: str,
    order_by: SortKeys,
    features: Mapping[str, LookbackFeature],
    rows_per_task: int,
) -> DataFrame:
    """Compute the features in overlapping blocks, then drop the rows added only for lookback."""
    numbered_df = add_row_number(
        add_occurrence_number(df, "_copy", rows_per_task),
        "_position",
        [key, *order_by, *df.columns, "_copy"],
    )
    position = col("_position")
    max_lookback = max(feature.reach for feature in features.values())
    primary_block = expr(f"_position DIV {rows_per_task}")
    last_block = expr(f"(_position + {max_lookback}) DIV {rows_per_task}")
    blocks_df = numbered_df.withColumn(
        "_block", explode(sequence(primary_block, last_block))
    )

    # Repeat the series start for each block so that the join key is not skewed.
    series_start = F.min(F.min(position)).over(Window.partitionBy(key)).alias("_start")
    starts_df = blocks_df.groupBy(key, "_block").agg(series_start)
    block_window = Window.partitionBy(key, "_block").orderBy(position)
    return (
        blocks_df.join(starts_df, [key, "_block"])
        .withColumns(
            {
                "seq": position - col("_start") + 1,
                **_build_window_columns(features, block_window),
            }
        )
        .filter(col("_block") == primary_block)
        .select(*df.columns, "seq", *features)
    )


def _build_window_columns(
    features: Mapping[str, LookbackFeature], window: WindowSpec
) -> dict[str, Column]:
    return {name: feature.over(window) for name, feature in features.items()}
