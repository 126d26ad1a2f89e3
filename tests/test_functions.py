"""Tests for column expressions."""

import csv
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from tallyhouse.functions import dates, labels, numbers
from tallyhouse.operators.combine import create_literal_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_literal_df(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_parse_date_accepts_day_first_with_optional_padding(apply):
    texts = ["05-03-2023", "5-3-2023", "29-2-2024", "31-12-9999"]
    expected = [
        date(2023, 3, 5),
        date(2023, 3, 5),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ]
    assert apply(dates.parse_date, texts) == expected


def test_parse_date_returns_null_for_invalid_input(apply):
    texts = [
        None,
        "",
        "TBD",
        "29-02-2023",
        "03-13-2023",
        "2023-03-05",
        "5/3/2023",
        "5-3-23",
    ]
    texts += [
        " 5-3-2023",
        "5-3-2023\n",
        "5-3-2023 08:00",
        "005-3-2023",
        "0-3-2023",
        "1-1-0000",
    ]
    assert apply(dates.parse_date, texts) == [None] * len(texts)


def test_spellings_returns_all_padded_and_unpadded_date_strings(apply):
    actual = apply(
        dates.spellings,
        [date(2023, 3, 5), date(2023, 11, 25), date(987, 1, 10)],
        "date",
    )
    assert list(map(sorted, actual)) == [
        ["05-03-2023", "05-3-2023", "5-03-2023", "5-3-2023"],
        ["25-11-2023"],
        ["10-01-0987", "10-1-0987"],
    ]


@pytest.mark.parametrize(
    "kind, accepted, refused",
    [
        (
            IntegerType(),
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "+5", " 5"],
        ),
        (
            DecimalType(5, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["999.995", "1.", ".5", "1e1"],
        ),
        (
            DoubleType(),
            {"4": 4.0, "-3.25": -3.25},
            ["9" * 400, "NaN", "Infinity", "1d"],
        ),
    ],
)
def test_parse_number_accepts_only_plain_notation_within_range(
    apply, kind, accepted, refused
):
    actual = apply(
        lambda value: numbers.parse_number(value, kind), [*accepted, *refused]
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_percent_returns_null_on_division_by_zero(apply):
    assert apply(lambda n: numbers.percent(lit(1), n), [8, 0, None], "int") == [
        12.5,
        None,
        None,
    ]


def test_round_half_even_matches_numpy_on_ties(apply):
    ties = [(i + 0.5) / 10_000 for i in range(2_000)]
    rounded = apply(lambda value: numbers.round_half_even(value, 4), ties, "double")
    assert rounded == np.round(ties, 4).tolist()


def test_exact_decimal_mean_is_identical_for_equal_fractions(spark):
    hours = [
        ("a", "0.10"),
        ("a", "0.20"),
        ("a", "0.30"),
        ("b", "0.20"),
        ("b", None),
        ("c", None),
    ]
    df = create_literal_df(spark, hours, "key string, hours string")
    mean = numbers.exact_decimal_mean(col("hours").cast("decimal(5,2)"))
    assert dict(df.groupBy("key").agg(mean).collect()) == {
        "a": 0.2,
        "b": 0.2,
        "c": None,
    }


def test_whole_number_std_handles_extreme_values(apply):
    values = [2**31 - 1, 2**31 - 2, -(2**31), 7]
    assert apply(numbers.whole_number_std, values, "int") == [
        pytest.approx(np.std(values, ddof=1))
    ]
    assert apply(numbers.whole_number_std, [5, None], "int") == [None]


def test_risk_band_lower_bounds_are_inclusive(apply):
    bands = apply(labels.risk_band, [0.0, 0.3999, 0.4, 0.6999, 0.7, 1.0], "double")
    assert bands == ["Low Risk"] * 2 + ["Medium Risk"] * 2 + ["High Risk"] * 2


def test_decode_label_returns_null_for_unknown_code(apply):
    actual = apply(
        lambda code: labels.decode_label(code, labels.STOCK_STATUS), [0, 1, 2], "int"
    )
    assert actual == ["Safe", "At Risk", None]


def test_fill_reason_replaces_only_exact_null_markers(apply):
    actual = apply(labels.fill_reason, [None, "", "None", "NA", "NULL", "none", " NA"])
    assert actual == ["Unknown"] * 5 + ["none", " NA"]
