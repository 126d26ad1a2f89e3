"""Entry points for the full statistical study and its individual analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import logistics, production, study
from tallyhouse.analytics.shipment_cost import CostRegression
from tallyhouse.jobs.study import STUDY_FACT_TABLES, run_study, run_study_on_extracts
from tallyhouse.operators.quantiles import Distribution, filter_outside_fences
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import read_extract_lines, read_feeds
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.star.facts import build_star
from tallyhouse.star.records import StagedRecords


def statistical_findings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all tests, the cost regression and outlier detection, and return one row of findings."""
    star = build_star(read_feeds(spark, data_dir), STUDY_FACT_TABLES)
    return run_study(star, target or new_scratch_path(spark, "study"))


def study_from_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the study on external database extracts and report how many purchases were decoded."""
    return run_study_on_extracts(
        read_extract_lines(spark, data_dir), target or new_scratch_path(spark, "study")
    )


def product_delay_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay and mean downtime per product, split into groups at the median delay."""
    products, _ = study.split_at_median_delay(
        _product_delay_and_downtime(StagedRecords.read(spark, data_dir))
    )
    return products


def product_lead_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean lead time and whether any of its stock is below reorder level."""
    records = StagedRecords.read(spark, data_dir)
    return study.join_lead_time_and_risk(
        study.compute_delivery_means(records.purchases()), records.stock()
    )


def delay_downtime_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and linear fit of products' mean delay and mean downtime."""
    return study.correlate_delay_and_downtime(
        _product_delay_and_downtime(StagedRecords.read(spark, data_dir))
    )


def delay_downtime_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether products with above-median delay have more downtime (Mann-Whitney U)."""
    products, median = study.split_at_median_delay(
        _product_delay_and_downtime(StagedRecords.read(spark, data_dir))
    )
    return study.run_delay_downtime_rank_test(products, median)


def lead_time_stockout_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between products' mean lead time and stockout risk."""
    return study.correlate_lead_time_and_risk(product_lead_stockout(spark, data_dir))


def describe_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for products' mean delay, mean downtime and mean lead time."""
    records = StagedRecords.read(spark, data_dir)
    means = materialize(study.compute_delivery_means(records.purchases()))
    return study.describe_products(
        materialize(study.join_delay_and_downtime(means, records.runs())),
        study.join_lead_time_and_risk(means, records.stock()),
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the study's box plots."""
    records = StagedRecords.read(spark, data_dir)
    runs = records.runs()
    means, costs = run_concurrently(
        lambda: materialize(study.compute_delivery_means(records.purchases())),
        lambda: _weighted_shipment_costs(records),
    )
    delay_groups, _ = study.split_at_median_delay(
        study.join_delay_and_downtime(means, runs)
    )
    lead_times = study.join_lead_time_and_risk(means, records.stock())
    return study.box_stats(delay_groups, lead_times, costs, runs)


def supplier_lead_time_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of lead time per supplier."""
    purchases = StagedRecords.read(spark, data_dir).purchases()
    return Distribution(purchases, "lead_time_days", ["supplier_id"]).box_stats()


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outlier fences and the outlier share for shipment cost and downtime."""
    records = StagedRecords.read(spark, data_dir)
    return study.outlier_summary(_weighted_shipment_costs(records), records.runs())


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and downtime fences from approximate quartiles, which need fewer passes."""
    records = StagedRecords.read(spark, data_dir)
    return study.approx_outlier_fences(
        _weighted_shipment_costs(records), records.runs()
    )


def shipment_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose cost is outside the outlier fences."""
    records = StagedRecords.read(spark, data_dir)
    quartiles = Distribution(
        _weighted_shipment_costs(records), "shipment_cost", weight="weight"
    ).overall()
    return filter_outside_fences(
        records.shipments().drop("shipment_id"), "shipment_cost", quartiles
    )


def downtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production runs whose downtime is an outlier."""
    output_columns = (
        "sku",
        "production_date",
        "output_quantity",
        "downtime_hours",
        "downtime_reason",
    )
    return production.downtime_outliers(
        StagedRecords.read(spark, data_dir).runs().select(*output_columns)
    )


def downtime_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reasons for downtime outliers by descending frequency."""
    return production.rank_root_causes(downtime_outliers(spark, data_dir))


def shipment_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost regression features with a random 80/20 train/test split."""
    return _build_cost_regression(spark, data_dir).split()


def shipment_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set metrics and coefficients of the cost regression."""
    return _build_cost_regression(spark, data_dir).summary()


def shipment_cost_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted cost of each shipment in the test set."""
    return _build_cost_regression(spark, data_dir).actual_vs_predicted()


def _build_cost_regression(spark: SparkSession, data_dir: str) -> CostRegression:
    return CostRegression(StagedRecords.read(spark, data_dir).shipments())


def _product_delay_and_downtime(records: StagedRecords) -> DataFrame:
    return study.join_delay_and_downtime(
        study.compute_delivery_means(records.purchases()), records.runs()
    )


def _weighted_shipment_costs(records: StagedRecords) -> DataFrame:
    return logistics.weighted_costs(records.consignments(), records.purchases())
