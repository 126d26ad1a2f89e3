"""Builders for the five fact tables: foreign keys and measures, with surrogate keys from 1."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyhouse.operators.ordering import add_row_number
from tallyhouse.operators.profiling import VARIANT_COUNT_COLUMN
from tallyhouse.session import map_concurrently
from tallyhouse.sources.feeds import LazyTables, Tables
from tallyhouse.sources.scratch import materialize, temporary_tables
from tallyhouse.sources.tables import TableSet
from tallyhouse.star.dimensions import build_dimension
from tallyhouse.star.records import StagedRecords
from tallyhouse.star.schema import (
    DIMENSIONS,
    FACTS,
    PRIMARY_KEYS,
    STAR_TABLES,
    get_referenced_dimensions,
)

_FACT_SOURCES = {
    "fact_inventory": StagedRecords.stock,
    "fact_production": StagedRecords.runs,
    "fact_purchase": StagedRecords.purchases,
    "fact_sales_forecast": StagedRecords.demand,
    "fact_logistics": StagedRecords.consignments,
}


def build_fact_rows(
    records: StagedRecords, name: str, fact_purchase: DataFrame | None = None
) -> DataFrame:
    """Build the rows of a fact table without its primary key.

    ``fact_logistics`` requires ``fact_purchase``: each consignment is joined to every purchase
    with the same order ID.
    """
    df = _FACT_SOURCES[name](records, get_referenced_dimensions(name))
    if name == "fact_logistics":
        purchases = fact_purchase.select("purchase_fact_key", "purchase_order_id")
        df = df.join(purchases, "purchase_order_id")
    return df.select(*FACTS[name][1:])


def build_fact(
    records: StagedRecords, name: str, fact_purchase: DataFrame | None = None
) -> DataFrame:
    """Return :func:`build_fact_rows` with a primary key assigned in arbitrary order."""
    return add_row_number(
        build_fact_rows(records, name, fact_purchase), PRIMARY_KEYS[name]
    )


def build_star(
    feeds: Tables,
    facts: Collection[str] = tuple(FACTS),
    into: TableSet | None = None,
    in_steps: bool = False,
) -> dict[str, DataFrame]:
    """Build the given facts and their dimensions, each as soon as its dependencies are ready.

    If ``into`` is given, every table is written there for the caller to publish. The scratch copy
    used for row numbering is then deleted immediately, and downstream tables read the written one.
    Also setting ``in_steps`` reduces peak disk usage at the cost of an extra write of purchases.
    """

    def build_table(name: str) -> DataFrame:
        if name in DIMENSIONS:
            return build_dimension(feeds, name)
        if in_steps and name == "fact_purchase":
            purchases = records.purchases_in_steps(
                get_referenced_dimensions(name), FACTS[name][1:]
            )
            return add_row_number(purchases, PRIMARY_KEYS[name])
        fact_purchase = star["fact_purchase"] if name == "fact_logistics" else None
        return build_fact(records, name, fact_purchase)

    def build_and_write_table(name: str) -> DataFrame:
        with temporary_tables(into.spark):
            return into.write(name, build_table(name))

    star = LazyTables(STAR_TABLES, build_and_write_table if into else build_table)
    records = StagedRecords(feeds, dimensions=star)
    return map_concurrently(
        star.__getitem__, [*get_referenced_dimensions(*facts), *facts]
    )


def build_facts_without_keys(feeds: Tables) -> dict[str, DataFrame]:
    """Build the five fact tables without primary keys, for data profiling.

    Consignments are not expanded to one row per purchase. Instead, ``VARIANT_COUNT_COLUMN`` holds
    the number of purchases with the same order ID.
    """
    records = StagedRecords(feeds)
    records.build(DIMENSIONS)
    facts = {
        name: build_fact_rows(records, name)
        for name in FACTS
        if name != "fact_logistics"
    }
    purchase_counts = (
        records.purchases()
        .groupBy("purchase_order_id")
        .agg(count("*").alias(VARIANT_COUNT_COLUMN))
    )
    consignments = records.consignments(["dim_transport_mode"])
    shipments = consignments.join(materialize(purchase_counts), "purchase_order_id")
    return facts | {
        "fact_logistics": shipments.select(
            *FACTS["fact_logistics"][2:], VARIANT_COUNT_COLUMN
        )
    }
