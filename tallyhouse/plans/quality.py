"""Data quality checks to run before and after a load."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import quality
from tallyhouse.operators import profiling
from tallyhouse.sources.feeds import Tables, read_feeds
from tallyhouse.star import dimensions
from tallyhouse.star.facts import build_star, build_facts_without_keys


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged inventory and production rows with a null in a required key."""
    return quality.find_null_key_rows(read_feeds(spark, data_dir))


def inventory_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (product, warehouse, supplier) keys in the inventory feed."""
    return quality.find_duplicate_inventory_keys(read_feeds(spark, data_dir))


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate supplier IDs, order IDs and calendar dates, which fan out fact joins."""
    return quality.find_duplicate_lookup_keys(read_feeds(spark, data_dir))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings in the fact feeds that cannot be parsed."""
    return quality.find_unparseable_dates(read_feeds(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact feed dates missing from the calendar, with their occurrence counts."""
    return quality.find_calendar_gaps(read_feeds(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier and order references in staged rows that have no matching record."""
    return quality.find_orphan_references(read_feeds(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded rows of each fact feed, and the dropped rows by reason."""
    return quality.build_load_reconciliation(read_feeds(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products, suppliers, warehouses, orders, shipments and runs."""
    return quality.approx_key_counts(read_feeds(spark, data_dir))


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the exact row count of each dimension."""
    feeds = read_feeds(spark, data_dir)
    return quality.count_dimension_rows(
        {
            name: builder(feeds)
            for name, builder in dimensions.DIMENSION_BUILDERS.items()
        }
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and count violations of its ten primary and thirteen foreign keys."""
    return quality.build_constraint_report(build_star(read_feeds(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the staged feeds and fact tables."""
    return profiling.null_profile(_load_feeds_and_facts(spark, data_dir))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each staged feed and fact table."""
    return profiling.duplicate_row_counts(_load_feeds_and_facts(spark, data_dir))


def _load_feeds_and_facts(spark: SparkSession, data_dir: str) -> Tables:
    feeds = read_feeds(spark, data_dir)
    return {**feeds, **build_facts_without_keys(feeds)}
