"""Tests that query plans scale linearly and keep partitions balanced under heavy key skew."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tallyhouse.analytics import logistics
from tallyhouse.analytics.kpis import compute_kpi
from tallyhouse.operators.ordering import add_occurrence_number
from tallyhouse.plans import dashboards, kpis, predictions, quality, study
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.star.records import StagedRecords
from tests import made_up_feeds
from tests.support import get_physical_plan, rows, settings

NUM_ROWS = 300_000
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def one_key(spark):
    """Return a factory for DataFrames whose rows all share the same SKU and purchase order ID."""

    def make_skewed_df(*columns: str):
        return spark.range(NUM_ROWS).selectExpr(
            "'A' AS sku", "'PO1' AS purchase_order_id", *columns
        )

    return lambda *columns: make_skewed_df(*columns).checkpoint()


def test_kpis_scale_to_ninety_billion_joined_rows(one_key):
    stock = one_key("int(id) AS current_stock")
    fill_rate = compute_kpi(
        "order_fill_rate", purchases=one_key("int(id) AS quantity"), stock=stock
    )
    assert fill_rate.first()[0] == pytest.approx(
        100 * (NUM_ROWS + 1) / 2 / NUM_ROWS, rel=1e-12
    )
    turnover = compute_kpi(
        "inventory_turnover", demand=one_key("2e9 AS historical_demand"), stock=stock
    )
    assert turnover.first()[0] == pytest.approx(
        2e9 * NUM_ROWS**2 / ((NUM_ROWS - 1) // 2), rel=1e-12
    )


def test_totals_scale_to_ninety_billion_shipments(one_key):
    totals = logistics.compute_shipment_totals(
        one_key("2.50 AS shipment_cost"), one_key("3 AS quantity")
    )
    assert rows(totals) == [(NUM_ROWS**2, 2.5 * NUM_ROWS**2, 3 * NUM_ROWS**2)]


def test_profiles_and_outlier_fences_scale_to_ninety_billion_shipments(spark, tmp_path):
    feeds = made_up_feeds.by_hand()
    skewed_feeds = {
        name: feeds[name][:1] * NUM_ROWS
        for name in ("stg_purchase_orders", "stg_logistics")
    }
    skewed_feeds["stg_logistics"].append(("SH9", "PO1", "Air", Decimal("900.00"), None))
    feeds_dir = made_up_feeds.write(tmp_path, feeds | skewed_feeds)
    num_shipments = NUM_ROWS * (NUM_ROWS + 1)
    expected_nulls = ("fact_logistics", "transit_delay_days", NUM_ROWS, num_shipments)
    assert expected_nulls in rows(quality.null_profile(spark, feeds_dir))
    expected_duplicates = (
        "fact_logistics",
        num_shipments,
        num_shipments - 2 * NUM_ROWS,
    )
    assert expected_duplicates in rows(quality.duplicate_row_counts(spark, feeds_dir))
    expected_fences = ("shipment_cost", num_shipments, 100, 100, 100, 100, NUM_ROWS)
    assert expected_fences in rows(study.approx_outlier_fences(spark, feeds_dir))


def test_aqe_splits_every_skewed_join_when_all_rows_are_duplicates(spark, by_hand_dir):
    def replicate_first_row(feed_df):
        copy_number = explode(sequence(lit(1), lit(40_000)))
        return (
            feed_df.limit(1)
            .withColumn("n", copy_number)
            .repartition(16, "n")
            .drop("n")
            .checkpoint()
        )

    feeds = read_feeds(spark, by_hand_dir)
    orders = StagedRecords(
        {
            **feeds,
            "stg_purchase_orders": replicate_first_row(feeds["stg_purchase_orders"]),
        }
    )
    shipments = StagedRecords(
        {**feeds, "stg_logistics": replicate_first_row(feeds["stg_logistics"])}
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        for df, num_joins in (
            (orders.purchases(["dim_product", "dim_supplier", "dim_date"]), 5),
            (add_occurrence_number(shipments.shipments(), "copy"), 1),
        ):
            assert len(df.collect()) == 40_000
            assert (
                len(
                    re.findall(
                        r"\(\d+\) SortMergeJoin\(skew=true\)", get_physical_plan(df)
                    )
                )
                == num_joins
            )


@pytest.mark.parametrize(
    "query",
    [
        kpis.product_kpis,
        kpis.fact_logistics_by_order_date,
        quality.load_reconciliation,
        dashboards.downtime_reason_counts,
        study.outlier_summary,
        study.delay_downtime_mann_whitney,
        predictions.future_periods,
    ],
)
def test_plans_have_no_cross_join_global_window_or_python_udf(
    spark, by_hand_dir, query
):
    plan = get_physical_plan(query(spark, by_hand_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_kpi_scan_prunes_columns_and_pushes_down_filter(spark, by_hand_dir):
    plan = get_physical_plan(kpis.production_downtime_ratio(spark, by_hand_dir))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))
    )
    assert set(scanned_columns) == {
        "production_date",
        "sku",
        "output_quantity",
        "downtime_hours",
        "full_date",
    }
    assert "IsNotNull(output_quantity)" in plan
