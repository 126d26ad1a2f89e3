"""Tests that prediction tasks use disk for only one step at a time. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import session
from tallyhouse.operators import forests
from tallyhouse.operators.splits import ordered_split, stratified_split
from tallyhouse.plans import predictions
from tallyhouse.sources import scratch
from tests.support import get_physical_plan, rows, list_scratch_tables

NUM_ORDERS = 100_000
FOREST_SETTINGS = forests.ForestSettings(max_depth=1, trees=12)


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in block_manager.localDirsString()
        for file in Path(root).glob("*/*.data")
    }


def total_size_bytes(tables: set[Path]) -> int:
    return sum(
        file.stat().st_size for table in tables for file in table.glob("*.parquet")
    )


@pytest.fixture
def orders(spark) -> DataFrame:
    return spark.range(NUM_ORDERS).selectExpr(
        "'PO' || id AS purchase_order_id",
        "id % 20 AS product_key",
        "id % 7 AS supplier_key",
        "id % 3 AS quantity",
        "int(id % 7 < 2) AS delay_flag",
    )


def test_stratified_split_leaves_one_small_table_and_no_shuffle_files(spark, orders):
    tables_before = list_scratch_tables(spark)
    shuffle_files_before = list_shuffle_files(spark)
    split_df = stratified_split(orders.repartition(4), "delay_flag")
    assert list_shuffle_files(spark) <= shuffle_files_before
    assert len(new_tables := list_scratch_tables(spark) - tables_before) == 1
    assert total_size_bytes(new_tables) < 8 * NUM_ORDERS
    assert rows(split_df.groupBy("split").count()) == [
        ("test", 20_000),
        ("train", 80_000),
    ]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each step that writes a scratch table."""
    plans, original_store = [], scratch._store

    def store_and_record_plan(df: DataFrame, *args) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", store_and_record_plan)
    return plans


def test_large_depth_trials_run_sequentially_and_drop_scratch_tables(
    spark, by_hand_dir, monkeypatch
):
    table_snapshots = []

    def fake_select_depth(model, depths) -> DataFrame:
        table_snapshots.append(list_scratch_tables(spark))
        return spark.range(model.split.count())

    monkeypatch.setattr(session, "SHARED_ROWS", 0)
    monkeypatch.setattr(predictions, "select_depth", fake_select_depth)
    predictions.classifier_depth_selection(spark, by_hand_dir)
    delay_tables, stockout_tables = (
        tables - list_scratch_tables(spark) for tables in table_snapshots
    )
    assert delay_tables and stockout_tables and not delay_tables & stockout_tables


def test_large_order_lookup_is_batched_and_gives_same_split(
    spark, odd_dir, monkeypatch
):
    unbatched_rows = rows(predictions.delay_stratified_split(spark, odd_dir))
    batch_sizes, original_store = [], scratch._store

    def store_and_count_rows(df: DataFrame, *args) -> DataFrame:
        stored_df = original_store(df, *args)
        if df.columns[-1] == "delay_flag":
            batch_sizes.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count_rows)
    monkeypatch.setattr(predictions, "SHARED_ROWS", 0, raising=False)
    assert rows(predictions.delay_stratified_split(spark, odd_dir)) == unbatched_rows
    assert sum(batch_sizes) == len(unbatched_rows) > 2 * max(batch_sizes)


def test_ordered_split_leaves_no_shuffle_files(spark, orders):
    shuffle_files_before = list_shuffle_files(spark)
    split_df = ordered_split(
        orders.repartition(4), ["product_key", "purchase_order_id"]
    )
    assert len(split_df.filter("split = 'test'").collect()) == 20_000
    assert list_shuffle_files(spark) <= shuffle_files_before
