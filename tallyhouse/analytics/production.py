"""Causes and impact of production downtime. Missing reasons are reported as ``Unknown``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyhouse.functions.labels import fill_reason
from tallyhouse.functions.numbers import safe_ratio
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.operators.profiling import value_counts
from tallyhouse.operators.quantiles import iqr_outliers


def fill_downtime_reasons(runs: DataFrame) -> DataFrame:
    """Fill missing downtime reasons with ``Unknown``."""
    return runs.withColumn("downtime_reason", fill_reason(col("downtime_reason")))


def count_runs_by_reason(runs: DataFrame) -> DataFrame:
    """Count runs per downtime reason, with each reason's share of all runs."""
    return value_counts(fill_downtime_reasons(runs), "downtime_reason", count="runs")


def compute_production_impact(runs: DataFrame) -> DataFrame:
    """Compute hours lost, output and their ratio per downtime reason."""
    total_hours = F.sum("downtime_hours")
    total_output = F.sum("output_quantity")
    return (
        fill_downtime_reasons(runs)
        .groupBy("downtime_reason")
        .agg(
            count("*").alias("runs"),
            total_hours.cast("decimal(20,2)").alias("hours_lost"),
            total_output.alias("output_units"),
            safe_ratio(total_hours, total_output).alias("downtime_ratio"),
        )
    )


def downtime_outliers(runs: DataFrame) -> DataFrame:
    """Return runs whose downtime is outside the IQR bounds computed over all runs."""
    return fill_downtime_reasons(iqr_outliers(runs, "downtime_hours"))


def rank_root_causes(outliers: DataFrame) -> DataFrame:
    """Rank the reasons in :func:`downtime_outliers`; ``place`` 1 is the most frequent."""
    counts = outliers.groupBy("downtime_reason").agg(count("*").alias("outlier_runs"))
    ranked = add_row_number(counts, "place", [desc("outlier_runs"), "downtime_reason"])
    return ranked.select(*counts.columns, "place")
