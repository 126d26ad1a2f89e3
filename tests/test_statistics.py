"""Check quartiles, outliers and significance tests against brute-force reference results."""

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, sequence

from tallyhouse.operators import quantiles
from tallyhouse.operators.combine import create_literal_df
from tallyhouse.operators.selection import values_at_ranks
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_describe_matches_numpy_in_every_group(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=501).tolist(),
        "tied": rng.integers(0, 4, 202).astype(float).tolist(),
        None: [1.0, 10.0],
    }
    data = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_literal_df(
        spark, [*data, ("one", 7.0), ("none", None)], "name string, x double"
    )
    expected = [
        (
            group,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for group, x in groups.items()
    ] + [("one", 1, 7.0, None, *[7.0] * 5)]
    assert_same_rows(
        quantiles.Distribution(df, "x", ["name"]).describe().collect(), expected
    )


def test_weights_count_as_repeated_rows(spark):
    df = create_literal_df(
        spark, [(1.0, 3), (2.0, 1), (9.0, 2)], "x double, times bigint"
    )
    actual = quantiles.Distribution(df, "x", weight="times").describe()
    x = [1, 1, 1, 2, 9, 9]
    expected = (
        6,
        np.mean(x),
        np.std(x, ddof=1),
        *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_same_rows(actual.collect(), [expected])


def test_values_at_ranks_is_exact_for_tightly_clustered_values(spark):
    clustered = [1e9 + 0.5**power for power in range(24)] + [
        1e-300 * step for step in range(30)
    ]
    values = sorted([*clustered, *clustered[:9], -1e300, -2.5, 1e300])
    df = create_literal_df(
        spark, [(7, x, 1) for x in values], "group int, value double, weight int"
    )
    actual = values_at_ranks(df, lambda count: sequence(lit(-1), count))
    assert rows(actual) == [(7, len(values), rank, x) for rank, x in enumerate(values)]


def test_many_skewed_groups_match_numpy_without_collecting_to_driver(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    sizes = [20_000, *rng.integers(2, 30, 2_500)]
    groups = [1e4 + rng.standard_t(2, size) for size in sizes]
    data = [(name, value) for name, x in enumerate(groups) for value in x.tolist()]
    df = create_literal_df(spark, data, "name int, x double")
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", lambda _: pytest.fail("rows were collected"))
        distribution = quantiles.Distribution(df, "x", ["name"])
        summary_df = distribution.describe()
        box_stats_df = distribution.box_stats()

    for x, summary, box_stats in zip(
        groups, rows(summary_df), rows(box_stats_df), strict=True
    ):
        low, q1, q2, q3, high = np.quantile(x, [0, 0.25, 0.5, 0.75, 1])
        inliers = x[np.abs(x - (q1 + q3) / 2) <= 2 * (q3 - q1)]
        assert_same_rows(
            [summary[1:]], [(len(x), x.mean(), x.std(ddof=1), low, q1, q2, q3, high)]
        )
        expected = (
            len(x),
            q1,
            q2,
            q3,
            inliers.min(),
            inliers.max(),
            len(x) - len(inliers),
        )
        assert_same_rows([box_stats[1:]], [expected])


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    # The quartiles are 0.58 and 2.76, so the IQR fences are exactly -2.69 and 6.03.
    hours = ["-2.70", "-2.69", "0.58", "1.00", "1.50", "2.00", "2.76", "6.03", "6.04"]
    df = create_literal_df(
        spark, [[None], *([Decimal(text)] for text in hours)], "x decimal(5,2)"
    )
    outliers = [(Decimal("-2.70"), "low"), (Decimal("6.04"), "high")]
    assert rows(quantiles.iqr_outliers(df, "x")) == outliers
    assert quantiles.iqr_outliers(df, "x", reach=Fraction(1)).count() == 4
