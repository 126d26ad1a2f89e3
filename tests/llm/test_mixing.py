"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tallyhouse.operators.combine import create_literal_df
from tests.support import rows, settings

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_corpus(spark, sizes: dict):
    data = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    data_with_ids = [(doc_id, *row) for doc_id, row in enumerate(data)]
    return create_literal_df(
        spark, data_with_ids, "doc_id bigint, source string, text string"
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus(
        spark, dict.fromkeys([None, "\U0001f600", "Ａ", "a", "B"], [1])
    )
    expected = {"B": 3, "a": 1, "Ａ": 2, "\U0001f600": 3, None: 1}
    assert dict(assign_cyclic_weights(docs_df).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1,500-word budget, "a" is capped first; "c" only after it gets its share of the excess.
    docs_df = make_corpus(spark, {"a": [10] * 5, "b": [10] * 65, "c": [10] * 30})
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert rows(totals_df) == [
        ("a", 50, 100, 100),
        ("b", 650, 800, 800),
        ("c", 300, 600, 600),
    ]


def test_mix_meets_targets_independently_of_partitioning(spark):
    rng = random.Random(1)
    counts = {"hot": 900, "small": 60, "heavy": 200, "unweighted": 20, None: 150}
    sizes = {
        name: [rng.randint(1, 200) for _ in range(count)]
        for name, count in counts.items()
    }
    docs_df = make_corpus(spark, sizes)
    weight_rows = [
        ("hot", 1.0),
        ("small", 4.0),
        ("heavy", 0.125),
        ("heavy", 0.125),
        (None, 0.1),
    ]
    weights_df = create_literal_df(spark, weight_rows, "source string, weight double")
    plan_df = plan_mix(docs_df, weights_df, share=1.0)
    plan_rows = plan_df.collect()

    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(map(sum, sizes.values())))
    assert (
        targets["hot"] == pytest.approx(4 * targets["heavy"])
        and targets["unweighted"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        rate = target / sum(sizes[source])
        assert {row.copies for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(sizes[source])

    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(plan_mix(docs_df.repartition(5), weights_df, share=1.0)) == rows(
            plan_df
        )
    assert rows(plan_mix(docs_df, weights_df, share=1.0, seed=7)) != rows(plan_df)

    emitted = Counter(
        (row.doc_id, row.copy_no) for row in apply_mix(docs_df, plan_df).collect()
    )
    assert emitted == {
        (row.doc_id, copy + 1): 1 for row in plan_rows for copy in range(row.copies)
    }
