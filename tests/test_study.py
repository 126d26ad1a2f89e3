"""Check the study's hypothesis tests, regression and approximations against brute-force results."""

import math

import numpy as np
import pytest

from tallyhouse.analytics.quality import ID_SOURCE_TABLES
from tallyhouse.analytics.shipment_cost import FEATURES
from tallyhouse.functions.labels import TRANSPORT_MODES
from tallyhouse.operators.profiling import approx_distinct
from tallyhouse.plans import dashboards, quality, study
from tests import brute_force
from tests.support import assert_same_rows, connect_duckdb, rows, run_reference_sql


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def findings(spark, folder):
    return study.statistical_findings(spark, folder).first()


def test_delay_downtime_statistics_match_reference(spark, folder, findings):
    products = run_reference_sql("product_delay_downtime", folder)
    median = products.avg_delay.median()
    products = products.dropna()
    pearson = study.delay_downtime_pearson(spark, folder).first()
    expected = pytest.approx(
        brute_force.pearson(products.avg_delay, products.avg_downtime)
    )
    assert (
        (pearson.r, pearson.p_value)
        == expected
        == (findings.pearson_r, findings.pearson_p)
    )
    coefficients = np.polyfit(products.avg_delay, products.avg_downtime, 1)
    assert [pearson.slope, pearson.intercept] == pytest.approx(coefficients)

    groups = dict(list(products.groupby("delay_group").avg_downtime))
    high = groups["High Delay"]
    low = groups["Low Delay"]
    u, p = brute_force.mann_whitney(high, low)
    expected = (median, len(high), len(low), high.mean(), low.mean(), u, p, p < 0.05)
    assert_same_rows(
        study.delay_downtime_mann_whitney(spark, folder).collect(), [expected]
    )
    assert (findings.mann_whitney_u, findings.mann_whitney_p) == pytest.approx((u, p))


def test_lead_time_stockout_correlation_matches_reference(spark, sample_dir):
    products = run_reference_sql("product_lead_stockout", sample_dir)
    r, p = brute_force.pearson(products.stockout_risk, products.avg_lead_time)
    num_at_risk = products.stockout_risk.sum()
    actual = study.lead_time_stockout_correlation(spark, sample_dir).first()
    assert actual[:3] == (len(products), num_at_risk, len(products) - num_at_risk)
    assert actual[3:6] == pytest.approx((r, p, p < 0.05))


def test_findings_match_individual_queries(spark, folder, findings):
    biserial = study.lead_time_stockout_correlation(spark, folder).first()
    assert (findings.biserial_r, findings.biserial_p) == pytest.approx(biserial[3:5])
    assert findings.cost_outlier_rows == len(
        run_reference_sql("shipment_cost_outliers", folder)
    )
    assert findings.downtime_outlier_rows == len(
        run_reference_sql("downtime_outliers", folder)
    )
    causes = run_reference_sql("downtime_root_causes", folder)
    modes = run_reference_sql("cost_by_mode", folder)
    assert findings.top_downtime_cause == causes.set_index("place").downtime_reason[1]
    assert findings.costliest_mode == modes.set_index("place").transport_mode[1]


def test_cost_regression_matches_least_squares_on_same_split(spark, folder, findings):
    shipments = run_reference_sql("enrich_logistics", folder).dropna(
        subset=["transit_delay_days", "quantity"]
    )
    valid_shipments = shipments[shipments.transport_mode.isin(TRANSPORT_MODES)]
    split = study.shipment_cost_split(spark, folder).toPandas()
    train = split[split.split == "train"]
    test = split[split.split == "test"]
    assert (len(split), len(test)) == (
        len(valid_shipments),
        math.ceil(len(valid_shipments) / 5),
    )
    assert split.mode_sea.sum() == (valid_shipments.transport_mode == "Sea").sum()

    coefficients = brute_force.least_squares(train[list(FEATURES)], train.shipment_cost)
    actual = test.shipment_cost.astype(float)
    predicted = brute_force.add_intercept_column(test[list(FEATURES)]) @ coefficients
    r2 = brute_force.r_squared(actual, predicted)
    rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    expected = (len(train), len(test), r2, rmse, coefficients[-1], *coefficients[:-1])
    assert tuple(study.shipment_cost_model(spark, folder).first()) == pytest.approx(
        expected
    )
    assert (findings.cost_r2, findings.cost_rmse) == pytest.approx((r2, rmse))

    plot_data = study.shipment_cost_actual_vs_predicted(spark, folder).toPandas()
    assert sorted(plot_data.predicted_cost) == pytest.approx(sorted(predicted))
    cost_range = (test.shipment_cost.min(), test.shipment_cost.max())
    assert set(zip(plot_data.min_actual, plot_data.max_actual)) == {cost_range}


def assert_within_rank_error(estimate, values, quantile, error):
    values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - error) * n)
    max_rank = math.ceil((quantile + error) * n) + 1
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]


def test_approx_fences_are_within_tolerance_and_outlier_counts_are_exact(spark, folder):
    query_by_measure = {"shipment_cost": "shipments", "downtime_hours": "runs"}
    for row in study.approx_outlier_fences(spark, folder).collect():
        values = run_reference_sql(query_by_measure.pop(row.measure), folder)[
            row.measure
        ].dropna()
        assert_within_rank_error(row.q1, values, 0.25, 0.001)
        assert_within_rank_error(row.q3, values, 0.75, 0.001)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        is_inlier = values.between(row.lower_fence - 1e-6, row.upper_fence + 1e-6)
        assert (row.value_count, row.outliers) == (len(values), (~is_inlier).sum())
    assert not query_by_measure


def test_approx_lead_time_quartiles_are_within_tolerance(spark, folder):
    lead_times = dict(
        list(
            run_reference_sql("purchases", folder)
            .groupby("supplier_key")
            .lead_time_days
        )
    )
    for row in dashboards.approx_supplier_lead_quartiles(spark, folder).collect():
        days = lead_times.pop(row.supplier_key)
        exact_stats = (row.order_count, row.min_lead_time, row.max_lead_time)
        assert exact_stats == (len(days), min(days), max(days))
        for estimate, quantile in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_within_rank_error(estimate, days, quantile, 0.01)
    assert not lead_times


def test_approx_key_counts_are_exact_at_low_cardinality(spark, folder):
    def get_exact_counts(key):
        union_sql = " UNION ALL ".join(
            f"SELECT {key} FROM {table}" for table in ID_SOURCE_TABLES[key]
        )
        query = (
            f"SELECT '{key}', count({key}), count(DISTINCT {key}) FROM ({union_sql})"
        )
        return connection.sql(query).fetchall()[0]

    with connect_duckdb(folder) as connection:
        assert rows(quality.approx_key_counts(spark, folder)) == sorted(
            map(get_exact_counts, ID_SOURCE_TABLES)
        )


def test_approx_distinct_is_accurate_at_high_cardinality_and_ignores_duplicates(spark):
    ids = spark.range(300_000)
    estimate = approx_distinct(ids, "id").first().approx_distinct
    assert estimate == pytest.approx(300_000, rel=0.03)
    assert approx_distinct(ids.union(ids).coalesce(1), "id").first() == (
        600_000,
        estimate,
    )


def test_empty_feeds_produce_null_or_zero_statistics(spark, empty_dir):
    findings = study.statistical_findings(spark, empty_dir).first().asDict()
    non_null_findings = {
        name: value for name, value in findings.items() if value is not None
    }
    assert non_null_findings == {
        "mann_whitney_u": 0,
        "cost_outlier_rows": 0,
        "downtime_outlier_rows": 0,
    }
    assert rows(study.shipment_cost_model(spark, empty_dir)) == [(0, 0, *[None] * 8)]
    fences = study.approx_outlier_fences(spark, empty_dir).drop("measure")
    assert rows(fences) == [(0, None, None, None, None, 0)] * 2
