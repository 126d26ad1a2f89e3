"""Deterministic train/test splits of exact size.

Every split adds a ``split`` column that depends only on the table's content. Row order,
partitioning and task retries do not affect which set a row is assigned to.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.functions.labels import decode_label
from tallyhouse.functions.numbers import content_hash, widen_count
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.ordering import (
    SortKeys,
    add_row_number_with_count,
    add_occurrence_number,
)
from tallyhouse.operators.selection import values_at_ranks
from tallyhouse.sources.scratch import materialize, shuffle_cleanup, temporary_tables

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)
SEED = 42

_MAX_HASH = 2**63 - 1
# Hashes are uniformly distributed, so with 100,000 rows or more the cutoff is almost always within
# this margin of its expected value (the test fraction of the hash range).
_CUTOFF_MARGIN = _MAX_HASH // 200


@dataclass(frozen=True)
class HashBuckets:
    """Hash buckets of a DataFrame, processed one at a time to limit peak shuffle disk usage.

    Rows are bucketed by a hash of the ``by`` columns, so duplicate rows share a bucket. If those
    columns come from one side of a join, Spark pushes the bucket filter below the join.
    """

    count: int = 1
    by: Sequence[str] = ()

    def of(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into one DataFrame per bucket, with each row in exactly one of them."""
        if self.count < 2:
            return [df]
        bucket_id = pmod(xxhash64(*(self.by or df.columns)), lit(self.count))
        return [df.filter(bucket_id == i) for i in range(self.count)]


SINGLE_BUCKET = HashBuckets()


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return df.filter(col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the test rows of a split."""
    return df.filter(col("split") == TEST)


def split_sizes(df: DataFrame) -> DataFrame:
    """Return a single row with the ``train_rows`` and ``test_rows`` counts."""
    return df.agg(
        *(
            count_if(col("split") == split_name).alias(f"{split_name}_rows")
            for split_name in (TRAIN, TEST)
        )
    )


def ordered_split(
    df: DataFrame, order_by: SortKeys, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Number the rows as ``row_no`` and hold out the last ``test_fraction`` of them, rounded up."""
    with shuffle_cleanup(df.sparkSession):
        numbered_df, row_count = add_row_number_with_count(df, "row_no", order_by)
    return _assign_split(
        numbered_df, col("row_no") > row_count - math.ceil(row_count * test_fraction)
    )


def random_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Hold out a random ``test_fraction``, rounded up. Duplicate rows are sampled independently."""
    return _split_by_hash(df, lit(0), test_fraction, ceil, seed)[0]


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    buckets: HashBuckets = SINGLE_BUCKET,
    weighted: bool = False,
) -> DataFrame:
    """Hold out a random ``test_fraction`` of each class, rounded to the nearest row.

    ``label`` must name a non-null, low-cardinality integer column. The choice of ``buckets`` does
    not affect which rows are held out. If ``weighted`` is set, :func:`add_balanced_weights` is
    applied too, reusing the class counts computed during the split.
    """
    split_df, train_counts = _split_by_hash(
        df, col(label), test_fraction, bround, seed, buckets
    )
    return add_balanced_weights(split_df, label, train_counts) if weighted else split_df


def add_balanced_weights(
    df: DataFrame, label: str, class_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add ``class_weight`` so that every class has the same total weight in the training set.

    If there is no ``split`` column, all rows are treated as training rows. ``class_counts`` is
    computed from the training rows unless provided.
    """
    if class_counts is None:
        train_df = get_train_rows(df) if "split" in df.columns else df
        class_counts = dict(train_df.groupBy(label).count().collect())
    weights = {
        class_id: sum(class_counts.values()) / (len(class_counts) * count)
        for class_id, count in class_counts.items()
    }
    return df.withColumn(
        "class_weight", decode_label(col(label), weights).cast("double")
    )


def _assign_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _split_by_hash(
    df: DataFrame,
    stratum: Column,
    test_fraction: Fraction,
    round_fn: Callable[[Column], Column],
    seed: int,
    buckets: HashBuckets = SINGLE_BUCKET,
) -> tuple[DataFrame, dict[int, int]]:
    """Hash each row's content and hold out the rows with the lowest hashes in each stratum.

    Returns the split DataFrame and the training row count of each stratum that has training rows.
    Hashes are recomputed on every read, as materializing them would nearly double the table size.
    """

    def compute_test_size(row_count: Column) -> Column:
        return round_fn(
            widen_count(row_count) * test_fraction.numerator / test_fraction.denominator
        ).cast("bigint")

    def number_duplicates(bucket_df: DataFrame) -> DataFrame:
        with temporary_tables(df.sparkSession) as retain:
            # Materialize first so that upstream shuffle files are removed before the next shuffle.
            return retain(
                add_occurrence_number(materialize(bucket_df, compact=True), "_copy"),
                compact=True,
            )

    numbered_df = union_all(map(number_duplicates, buckets.of(df)))
    # Center the hashes on the expected cutoff, since values_at_ranks has its finest bins near zero.
    centered_hash = content_hash(numbered_df.columns, seed) - int(
        test_fraction * _MAX_HASH
    )
    hashed_df = numbered_df.withColumns({"_stratum": stratum, "_draw": centered_hash})
    hash_values_df = hashed_df.select("_stratum", "_draw", lit(1)).toDF(
        "group", "value", "weight"
    )
    with temporary_tables(df.sparkSession):
        cutoffs, train_counts = _find_hash_cutoffs(hash_values_df, compute_test_size)
    is_test = col("_draw") <= decode_label(col("_stratum"), cutoffs)
    return _assign_split(hashed_df, is_test).select(*df.columns, "split"), train_counts


def _find_hash_cutoffs(
    hash_values_df: DataFrame, test_size_fn: Callable[[Column], Column]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the highest test-set hash and the training row count for each stratum.

    A single scan clamps the hashes to a margin around zero and counts rows per clamped value. The
    rank search runs on that aggregate, about 1% of the rows, and falls back to all hashes only if
    a cutoff lies outside the margin.
    """

    def get_cutoff_ranks(row_count: Column) -> Column:
        return array(test_size_fn(row_count) - 1)

    value, weight = col("value"), col("weight")
    clamped = least(greatest(value, lit(-_CUTOFF_MARGIN)), lit(_CUTOFF_MARGIN)).alias(
        "value"
    )
    hash_counts_df = materialize(
        hash_values_df.groupBy("group", clamped).agg(F.sum(weight).alias("weight"))
    )
    totals_df = hash_counts_df.groupBy("group").agg(
        test_size_fn(F.sum(weight)).alias("test"),
        (F.sum(weight) - test_size_fn(F.sum(weight))).alias("train"),
        F.sum(when(value == -_CUTOFF_MARGIN, weight).otherwise(0)).alias("far_below"),
        F.sum(when(value == _CUTOFF_MARGIN, weight).otherwise(0)).alias("far_above"),
    )
    strata = totals_df.collect()
    within_margin = all(
        row.far_below < row.test and row.far_above <= row.train for row in strata
    )
    cutoffs_df = values_at_ranks(
        hash_counts_df if within_margin else hash_values_df, get_cutoff_ranks
    )
    cutoffs = dict(cutoffs_df.select("group", "value").collect())
    return cutoffs, {row.group: row.train for row in strata if row.train}
