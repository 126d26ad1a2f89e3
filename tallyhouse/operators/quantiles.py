"""Exact and approximate quartiles, with summary statistics and IQR outlier detection.

Spark's exact ``percentile`` collects every distinct value of a group in one task, so exact
quartiles are computed with ``operators.selection`` instead. Decimal columns stay decimal
throughout, so comparisons with the fences are not affected by floating-point error.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    first,
    isnotnull,
    lit,
    percentile_approx,
    shiftright,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from tallyhouse.functions.labels import flag
from tallyhouse.functions.numbers import percent, safe_ratio
from tallyhouse.operators.selection import values_at_ranks
from tallyhouse.sources.scratch import materialize

Number = float | Decimal | Column

QUARTILES = {"q1": 1, "q2": 2, "q3": 3}
FENCES = ("lower_fence", "upper_fence")

# Tukey's rule: an outlier lies more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = Fraction(3, 2)


class Quartiles(NamedTuple):
    """Quartiles computed by linear interpolation between the two nearest values."""

    q1: Number
    q2: Number
    q3: Number

    def fences(self, reach: Fraction = IQR_MULTIPLIER) -> tuple[Number, Number]:
        """Return the outlier fences, ``reach`` times the IQR below q1 and above q3."""
        margin = (self.q3 - self.q1) * reach.numerator / reach.denominator
        return self.q1 - margin, self.q3 + margin


class Distribution:
    """Distribution statistics for one column, overall or per group. Nulls are ignored.

    The input is scanned once, on construction; later calls read a materialized copy of the column.
    ``weight`` names a frequency weight column. The quartiles are exact unless ``rank_error`` is
    set, which is the allowed rank error as a fraction of the value count.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        weight: str | None = None,
        rank_error: float = 0,
    ):
        self._by = by
        self._values = materialize(
            df.select(
                (struct(*by) if by else lit(0)).alias("group"),
                col(column).alias("value"),
                (col(weight) if weight else lit(1)).alias("weight"),
            )
        )
        self._limits = _limits(
            values_at_ranks(self._values, _quartile_bounding_ranks, rank_error)
        )

    def overall(self) -> Quartiles | None:
        """Return the quartiles of an ungrouped distribution, or None if it has no values."""
        if self._by:
            raise ValueError("A distribution in groups has no overall quartiles")
        row = self._limits.select(*QUARTILES).first()
        return Quartiles(*row) if row else None

    def describe(self) -> DataFrame:
        """Return count, mean, sample stddev, min, quartiles and max for each non-empty group."""
        # Center on the median to avoid losing precision when the values are far from zero.
        centered = (col("value") - col("q2")).cast("double")
        count = F.sum("weight")
        total = F.sum(centered * col("weight"))
        sum_squares = F.sum(centered**2 * col("weight"))
        return self._aggregate(
            self._values.dropna(subset="value"),
            count.alias("value_count"),
            (first("q2") + total / count).alias("mean_value"),
            sqrt(safe_ratio(sum_squares - total**2 / count, count - 1)).alias(
                "std_value"
            ),
            F.min("value").alias("min_value"),
            *map(_first_as_double, QUARTILES),
            F.max("value").alias("max_value"),
        )

    def box_stats(self, tolerance: float = 1e-9) -> DataFrame:
        """Return box plot statistics. Values within ``tolerance`` of a fence are not outliers."""
        is_outlier = _is_outside_fences(tolerance)
        inlier_value = when(~is_outlier, col("value"))
        return self._aggregate(
            self._values.dropna(subset="value"),
            F.sum("weight").alias("value_count"),
            *map(_first_as_double, QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(flag(is_outlier) * col("weight")).alias("outliers"),
        )

    def outlier_summary(self, tolerance: float = 0) -> DataFrame:
        """Return the fences and the outlier count and percentage. The total includes null rows."""
        outlier_count = F.sum(flag(_is_outside_fences(tolerance)) * col("weight"))
        row_count = F.sum("weight")
        return self._aggregate(
            self._values,
            F.sum(flag(isnotnull("value")) * col("weight")).alias("value_count"),
            *map(_first_as_double, ("q1", "q3", *FENCES)),
            outlier_count.alias("outliers"),
            row_count.alias("total_rows"),
            percent(outlier_count, row_count).alias("outlier_pct"),
        )

    def _aggregate(self, values_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Join each value to its group's quartiles and fences, then aggregate by group.

        Materializing the quartiles and fences lets Spark broadcast them when they are small, and
        split skewed groups otherwise.
        """
        group_cols = [col("group")[name].alias(name) for name in self._by]
        joined_df = values_df.join(materialize(self._limits), "group", "left")
        return joined_df.groupBy(*group_cols).agg(*aggregates)


def _quartile_position(count: Column, quartile: int) -> tuple[Column, Column]:
    """Return a quartile's lower rank and its offset towards the next rank, in quarters."""
    scaled_rank = (count - 1) * quartile
    return shiftright(scaled_rank, 2), (scaled_rank % 4).cast("int")


def _quartile_bounding_ranks(count: Column) -> Column:
    positions = [_quartile_position(count, quartile) for quartile in QUARTILES.values()]
    return array(
        *(
            rank + offset
            for rank, quarters in positions
            for offset in (0, flag(quarters > 0))
        )
    )


def _limits(ranked_df: DataFrame) -> DataFrame:
    """Compute each group's quartiles and fences from the values at the bounding ranks."""
    dtype = ranked_df.schema["value"].dataType
    is_decimal = isinstance(dtype, DecimalType)
    result_type = (
        f"decimal({dtype.precision + 4},{dtype.scale + 3})" if is_decimal else "double"
    )

    def interpolate(quartile: int) -> Column:
        rank, quarters = _quartile_position(col("count"), quartile)
        is_bounding_rank = col("rank").between(rank, rank + flag(quarters > 0))
        bounding_value = when(is_bounding_rank, col("value").cast(result_type))
        lower = F.min(bounding_value)
        upper = F.max(bounding_value)
        return (lower + (upper - lower) * first(quarters) / 4).cast(result_type)

    quartile_cols = [
        interpolate(quartile).alias(name) for name, quartile in QUARTILES.items()
    ]
    fences = (
        fence.cast(result_type) for fence in Quartiles(*map(col, QUARTILES)).fences()
    )
    return (
        ranked_df.groupBy("group")
        .agg(*quartile_cols)
        .withColumns(dict(zip(FENCES, fences)))
    )


def _first_as_double(name: str) -> Column:
    return first(name).cast("double").alias(name)


def _is_outside_fences(tolerance: float = 0) -> Column:
    lower, upper = map(col, FENCES)
    return ~col("value").between(lower - tolerance, upper + tolerance)


def median(df: DataFrame, column: str) -> Number | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    quartiles = Distribution(df, column).overall()
    return quartiles.q2 if quartiles else None


def iqr_outliers(
    df: DataFrame, column: str, reach: Fraction = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the column's quartiles and return its outliers via :func:`filter_outside_fences`."""
    return filter_outside_fences(df, column, Distribution(df, column).overall(), reach)


def filter_outside_fences(
    df: DataFrame,
    column: str,
    quartiles: Quartiles | None,
    reach: Fraction = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows strictly outside the fences, with ``side`` set to low or high.

    The fences are passed as literals so that the filter can be pushed down to the scan.
    """
    lower, upper = quartiles.fences(reach) if quartiles else (None, None)
    value = col(column)
    return df.filter((value < lower) | (value > upper)).withColumn(
        "side", when(value < lower, "low").otherwise("high")
    )


def approx_quartiles(column: str, rank_error: float) -> list[Column]:
    """Return aggregates ``q1`` to ``q3`` from one mergeable sketch, accurate to ``rank_error``."""
    probabilities = [quartile / 4 for quartile in QUARTILES.values()]
    # Request a tenth of the allowed error to keep the estimate well within the bound.
    sketch = percentile_approx(
        col(column).cast("double"), probabilities, round(10 / rank_error)
    )
    return [sketch[i].alias(name) for i, name in enumerate(QUARTILES)]
