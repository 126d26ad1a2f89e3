"""Tests for load rules and KPIs against hand-calculated results, and for star schema validation."""

from datetime import date

import pytest
from tallyhouse.analytics.kpis import compute_kpi
from tallyhouse.plans import kpis, predictions
from tallyhouse.plans import quality as quality_plans
from tallyhouse.plans import star as star_plans
from tallyhouse.sources.feeds import read_feeds
from tallyhouse.star.dimensions import InvalidCalendarError
from tallyhouse.star.facts import build_star
from tallyhouse.star.records import StagedRecords
from tallyhouse.star.schema import STAR_TABLES
from tests import made_up_feeds
from tests.support import assert_same_rows, rows, run_reference_sql


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return build_star(read_feeds(spark, odd_dir))


@pytest.mark.parametrize(
    "query, expected",
    [
        (kpis.inventory_turnover, [305 / (225 // 11)]),
        (kpis.order_fill_rate, [100 * 3 / 5]),
        (kpis.supplier_on_time_pct, [100 * 2 / 3]),
        (kpis.logistics_cost_pct, [100 * 180 / 60]),
        (kpis.logistics_cost_pct_by_order_date, [5, 100 * 330 / 100]),
        (kpis.production_downtime_ratio, [2 / 200]),
        (kpis.lead_time_variability, [23 // 3, (49 / 3) ** 0.5]),
        (quality_plans.dimension_counts, [4, 2, 365, 2, 4]),
    ],
)
def test_metrics_match_hand_calculated_values(spark, by_hand_dir, query, expected):
    assert_same_rows(query(spark, by_hand_dir).collect(), [expected])


def test_kpis_support_grouping_and_fractional_means(spark, by_hand_dir):
    records = StagedRecords.read(spark, by_hand_dir)
    on_time = compute_kpi(
        "supplier_on_time_pct", by=["supplier_name"], purchases=records.purchases()
    )
    assert rows(on_time) == [("Alder", 100), ("Birch", 0)]
    input_dfs = {"demand": records.demand(), "stock": records.stock()}
    turnover = compute_kpi("inventory_turnover", whole_means=False, **input_dfs)
    assert turnover.first()[0] == pytest.approx(305 / (225 / 11))


def test_load_reconciliation_accounts_for_every_order(spark, by_hand_dir):
    outcomes = quality_plans.load_reconciliation(spark, by_hand_dir)
    orders = outcomes.where("table_name = 'stg_purchase_orders'").drop("table_name")
    expected = {"loaded": 3, "missing_value": 1, "bad_date": 1, "outside_calendar": 1}
    assert dict(orders.collect()) == expected


def test_future_periods_hold_demand_features_constant(spark, by_hand_dir):
    assert rows(predictions.future_periods(spark, by_hand_dir)) == [
        (1, 1, date(2023, 6, 1), 2023, 6, 2, 50, 30.0),
        (1, 2, date(2023, 7, 1), 2023, 7, 3, 50, 30.0),
        (1, 3, date(2023, 8, 1), 2023, 8, 3, 50, 30.0),
    ]


def test_invalid_calendar_date_is_logged_or_raises_in_strict_mode(
    spark, odd_dir, caplog
):
    star_plans.dim_date(spark, odd_dir)
    assert "'TBD'" in caplog.text
    with pytest.raises(InvalidCalendarError, match="'TBD'"):
        star_plans.dim_date(spark, odd_dir, strict=True)


def test_invalid_calendar_rows_are_written_to_report(spark, tmp_path):
    invalid_rows = [
        (date_str, 2023, 1, 2, 9, 31, "Friday")
        for date_str in ("31-02-2023", "5/3/2023")
    ]
    calendar = [*made_up_feeds.by_hand()["stg_calendar"], *invalid_rows, (None,) * 7]
    feeds_dir = made_up_feeds.write(tmp_path / "feeds", {"stg_calendar": calendar})
    assert star_plans.dim_date(spark, feeds_dir, target=str(tmp_path)).count() == 365
    assert (
        rows(spark.read.parquet(str(tmp_path / "reports" / "invalid_calendar_rows")))
        == invalid_rows
    )


def test_shipment_order_id_matches_referenced_purchase(spark, odd_dir):
    shipments = star_plans.fact_logistics(spark, odd_dir).toPandas()
    assert (
        shipments.groupby("purchase_fact_key").purchase_order_id.nunique() == 1
    ).all()
    key_counts = shipments.groupby("purchase_order_id").purchase_fact_key.nunique()
    purchase_counts = run_reference_sql(
        "purchases", odd_dir
    ).purchase_order_id.value_counts()
    assert (
        key_counts.max() > 1
        and key_counts.to_dict() == purchase_counts[key_counts.index].to_dict()
    )


def test_star_table_columns_match_declared_schema(star):
    assert {name: tuple(table.columns) for name, table in star.items()} == STAR_TABLES
