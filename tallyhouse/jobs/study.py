"""Run the full statistical study on a star schema."""

from collections import ChainMap
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tallyhouse.analytics import logistics, production, study
from tallyhouse.analytics.shipment_cost import CostRegression
from tallyhouse.operators.combine import merge_columns
from tallyhouse.operators.profiling import any_null, duplicate_row_counts, null_profile
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Tables
from tallyhouse.sources.reports import write_reports
from tallyhouse.sources.scratch import materialize
from tallyhouse.star import decode
from tallyhouse.star.foreign import import_report, import_star
from tallyhouse.star.schema import PRIMARY_KEYS

STUDY_FACT_TABLES = (
    "fact_purchase",
    "fact_logistics",
    "fact_production",
    "fact_inventory",
)

_PRODUCT = "product_key"
_PURCHASE = "purchase_fact_key"


def run_study(star: Tables, output_dir: str) -> DataFrame:
    """Write the data quality, hypothesis test, cost and outlier reports to ``output_dir``.

    Returns the key findings as a single row.
    """

    def build_and_write(builder: Callable[[Tables], Tables]) -> Tables:
        return write_reports(builder(star), output_dir)

    builders = (
        _build_data_quality_reports,
        _run_hypothesis_tests,
        _build_shipment_cost_reports,
        _build_outlier_reports,
    )
    return _summarize_findings(
        ChainMap(
            *run_concurrently(
                *(partial(build_and_write, builder) for builder in builders)
            )
        )
    )


def run_study_on_extracts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Run :func:`run_study` on raw extract lines from another database and write an import report.

    The findings also include the total purchase count and the number of purchases whose dates and
    supplier name all resolve against the dimensions.
    """
    star = import_star(lines, STUDY_FACT_TABLES)
    findings, _ = run_concurrently(
        lambda: run_study(star, output_dir),
        lambda: write_reports({"extract_import": import_report(star)}, output_dir),
    )
    is_decoded = ~any_null(
        ["order_date", "promised_date", "actual_date", "supplier_name"]
    )
    purchase_counts = decode.with_supplier(decode.purchases(star), star).agg(
        count("*").alias("purchase_rows"),
        count_if(is_decoded).alias("decoded_purchases"),
    )
    return merge_columns([findings, purchase_counts])


def _build_data_quality_reports(star: Tables) -> dict[str, DataFrame]:
    facts = {name: star[name].drop(PRIMARY_KEYS[name]) for name in STUDY_FACT_TABLES}
    return {"fact_rows": duplicate_row_counts(facts), "fact_nulls": null_profile(facts)}


def _run_hypothesis_tests(star: Tables) -> dict[str, DataFrame]:
    delivery_means = materialize(
        study.compute_delivery_means(decode.purchases(star), _PRODUCT)
    )
    delay_downtime = study.join_delay_and_downtime(
        delivery_means, star["fact_production"], _PRODUCT
    )
    delay_groups, median_delay = study.split_at_median_delay(delay_downtime)
    lead_time_risk = study.join_lead_time_and_risk(
        delivery_means, decode.stock(star), _PRODUCT
    )
    return {
        "pearson_test": study.correlate_delay_and_downtime(delay_groups),
        "mann_whitney_test": study.run_delay_downtime_rank_test(
            delay_groups, median_delay
        ),
        "point_biserial_test": study.correlate_lead_time_and_risk(lead_time_risk),
    }


def _build_shipment_cost_reports(star: Tables) -> dict[str, DataFrame]:
    valid_consignments = decode.consignments(star).dropna(
        subset=["transport_mode", "shipment_cost"]
    )
    regression, ranking = run_concurrently(
        lambda: CostRegression(decode.shipments(star)).summary(),
        lambda: logistics.cost_by_mode(
            valid_consignments, star["fact_purchase"], _PURCHASE
        ),
    )
    return {"cost_regression": regression, "cost_by_mode": ranking}


def _build_outlier_reports(star: Tables) -> dict[str, DataFrame]:
    runs = star["fact_production"]
    get_weighted_costs = partial(
        logistics.weighted_costs, star["fact_logistics"], star["fact_purchase"]
    )
    fences, root_causes = run_concurrently(
        lambda: study.outlier_summary(get_weighted_costs(link=_PURCHASE), runs),
        lambda: production.rank_root_causes(production.downtime_outliers(runs)),
    )
    return {"outlier_fences": fences, "downtime_root_causes": root_causes}


def _summarize_findings(reports: Tables) -> DataFrame:
    def select_metrics(
        report_name: str, condition: str = "true", **columns: str
    ) -> DataFrame:
        return (
            reports[report_name]
            .filter(condition)
            .select(*columns.values())
            .toDF(*columns)
        )

    return merge_columns(
        [
            select_metrics("pearson_test", pearson_r="r", pearson_p="p_value"),
            select_metrics(
                "mann_whitney_test",
                mann_whitney_u="u_statistic",
                mann_whitney_p="p_value",
            ),
            select_metrics("point_biserial_test", biserial_r="r", biserial_p="p_value"),
            select_metrics(
                "outlier_fences",
                "measure = 'shipment_cost'",
                cost_outlier_rows="outliers",
            ),
            select_metrics(
                "outlier_fences",
                "measure = 'downtime_hours'",
                downtime_outlier_rows="outliers",
            ),
            select_metrics(
                "downtime_root_causes",
                "place = 1",
                top_downtime_cause="downtime_reason",
            ),
            select_metrics(
                "cost_by_mode", "place = 1", costliest_mode="transport_mode"
            ),
            select_metrics("cost_regression", cost_r2="r2", cost_rmse="rmse"),
        ]
    )
