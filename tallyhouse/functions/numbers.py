"""Strict number parsing, safe division, rounding and hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    log1p,
    rint,
    shiftrightunsigned,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain numeric string as ``data_type``, returning null if malformed or out of range.

    A cast alone would also accept padding, plus signs, exponents and ``NaN``. Extra decimal
    places are rounded half away from zero.
    """
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    number = text.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        number = when(F.abs(number) < float("inf"), number)
    return when(text.rlike(pattern), number)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null instead of raising when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return safe_ratio(part * 100.0, total)


def widen_count(count: Column) -> Column:
    """Cast a count to decimal so that products, such as pair counts, do not overflow 64 bits."""
    return count.cast("decimal(19,0)")


def exact_decimal_mean(value: Column) -> Column:
    """Aggregate a decimal column of scale 2 to its mean, using an exact sum and one division.

    Mathematically equal means produce the same double, which rank tests rely on to detect ties.
    """
    return safe_ratio(F.sum((value * 100).cast("bigint")), F.count(value) * 100)


def whole_number_std(value: Column) -> Column:
    """Aggregate an integer column to its sample standard deviation, using exact sums.

    The low-order bits of ``stddev_samp`` depend on row order. Model features must be
    deterministic, because the random split hashes them.
    """
    value = value.cast("bigint")
    count = widen_count(F.count(value))
    total = widen_count(F.sum(value))
    variance_numerator = count * F.sum(widen_count(value * value)) - total * total
    return sqrt(safe_ratio(variance_numerator, count * (count - 1)))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round a double half to even by scaling, rounding and scaling back, as NumPy does."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def signed_log(value: Column) -> Column:
    """Apply a signed log transform, which preserves order and maps doubles into (-710, 710)."""
    return signum(value) * log1p(F.abs(value.cast("double")))


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a non-negative 63-bit hash of the columns' values."""
    # Spark's hash skips nulls, so include null indicators to distinguish (1, null) from (null, 1).
    return shiftrightunsigned(xxhash64(lit(seed), *columns, *map(isnull, columns)), 1)
