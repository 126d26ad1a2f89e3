"""Tests that train/test splits are exactly sized, unbiased and independent of data layout."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, greatest, lit, when

from tallyhouse.operators import splits
from tests.support import rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("size", [0, 1, 5, 6, 30_001])
def test_random_split_holds_out_20_percent_rounded_up(spark, size):
    held_out = math.ceil(size / 5)
    split = splits.random_split(spark.range(size))
    assert splits.split_sizes(split).first() == (size - held_out, held_out)


@pytest.mark.parametrize("share, held_out", [(0, 0), (Fraction(1, 3), 1000), (1, 3000)])
def test_random_split_with_custom_test_fraction(spark, share, held_out):
    assert (
        splits.get_test_rows(splits.random_split(spark.range(3000), share)).count()
        == held_out
    )


def test_random_split_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(400).select(
        (col("id") % 150).alias("a"), lit(None).cast("int").alias("b")
    )
    split = rows(splits.random_split(df))
    assert rows(splits.random_split(df.orderBy(desc("a")).repartition(3))) == split
    assert rows(splits.random_split(df, seed=7)) != split
    assert [row[:2] for row in split] == rows(df)


def test_random_split_is_uniform_across_duplicates_and_value_ranges(spark):
    df = spark.range(30_000).select(greatest("id", lit(9_999)).alias("value"))
    is_test = (col("split") == "test").cast("int")
    test_fractions = (
        splits.random_split(df).groupBy(expr("value DIV 5000")).agg(avg(is_test))
    )
    assert [fraction for _, fraction in test_fractions.collect()] == pytest.approx(
        [0.2] * 5, abs=0.02
    )


def test_stratified_split_holds_out_20_percent_per_class_with_balanced_weights(spark):
    label = when(col("id") < 2, 2).when(col("id") < 15, 1).otherwise(0)
    split = splits.stratified_split(
        spark.range(5_017).withColumn("label", label), "label"
    )
    weighted = splits.add_balanced_weights(split, "label")
    assert Counter(row.label for row in splits.get_test_rows(split).collect()) == {
        0: 1000,
        1: 3,
    }
    totals = splits.get_train_rows(weighted).groupBy("label").agg(F.sum("class_weight"))
    assert dict(totals.collect()) == pytest.approx(dict.fromkeys([0, 1, 2], 4014 / 3))


@pytest.mark.parametrize("size", [1, 5, 14])
def test_ordered_split_holds_out_last_rows(spark, size):
    split = rows(splits.ordered_split(spark.range(size), [desc("id")]))
    split_labels = ["train"] * (4 * size // 5) + ["test"] * size
    assert split == [(i + 1, size - 1 - i, split_labels[i]) for i in range(size)]
