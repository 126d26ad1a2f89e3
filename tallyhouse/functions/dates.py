"""Parsing and formatting of the feeds' day-first date strings, and related date helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    lit,
    lpad,
    replace,
    split_part,
    trunc,
    when,
)

# Hyphen-separated day (1-2 digits), month (1-2 digits) and year (4 digits). Year 0 is invalid.
DAY_FIRST_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse a day-first date string, returning null for other formats or invalid dates."""
    day, month, year = (split_part(text, lit("-"), lit(part)) for part in (1, 2, 3))
    return when(
        text.rlike(DAY_FIRST_PATTERN), concat_ws("-", year, month, day).try_cast("date")
    )


def parse_lookup_date(text: Column) -> Column:
    """Parse like :func:`parse_date`, also accepting the slash-separated dates in analysts' files.

    Mixed separators are not accepted.
    """
    return when(text.contains("-"), parse_date(text)).otherwise(
        parse_date(replace(text, lit("/"), lit("-")))
    )


def spellings(date: Column) -> Column:
    """Return an array of the one to four strings that :func:`parse_date` parses to this date."""
    day, month, year = (
        extract(date).cast("string") for extract in (F.day, F.month, F.year)
    )
    day_variants = (day, lpad(day, 2, "0"))
    month_variants = (month, lpad(month, 2, "0"))
    year = lpad(year, 4, "0")
    return array_distinct(
        array(
            [concat_ws("-", d, m, year) for d in day_variants for m in month_variants]
        )
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
