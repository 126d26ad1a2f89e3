"""Load and validate a manufacturer's operational feeds, and generate reports and predictions."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import fact_extracts, merges
from tallyhouse.jobs.daily_load import run_daily_load
from tallyhouse.jobs.incremental import apply_delivery
from tallyhouse.jobs.kpi_views import publish_kpi_views, read_kpi_views
from tallyhouse.jobs.predictions import run_predictions
from tallyhouse.jobs.refresh import refresh_star
from tallyhouse.jobs.staging import load_delivery
from tallyhouse.jobs.study import run_study
from tallyhouse.plans.directory import QUERIES, get_query_description
from tallyhouse.session import build_session
from tallyhouse.sources.deliveries import read_delivery
from tallyhouse.sources.extracts import export_csv, read_export
from tallyhouse.sources.feeds import Tables, read_feeds
from tallyhouse.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 30


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a CSV delivery into staging, rebuild the star schema and publish the KPIs."""
    return run_daily_load(
        args.delivery, _get_warehouse(spark, args), args.strict_calendar
    )


def stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the staging tables with a CSV delivery."""
    return load_delivery(args.delivery, _get_warehouse(spark, args))


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an incremental delivery's products and purchase orders into the existing tables."""
    warehouse = _get_loaded_warehouse(spark, args)
    lines = read_delivery(spark, args.delivery)
    merges.merge_products(lines, warehouse)
    return merges.upsert_purchase_orders(lines, warehouse).groupBy("outcome").count()


def update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge all feeds of an incremental delivery into the staging tables and the star schema."""
    return apply_delivery(
        read_delivery(spark, args.delivery), _get_loaded_warehouse(spark, args)
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the star schema from the staging tables."""
    warehouse = _get_warehouse(spark, args)
    feeds = read_feeds(spark, args.feeds) if args.feeds else warehouse.staging().tables
    if not feeds:
        raise SystemExit(
            f"{args.warehouse} has no staging tables; stage a delivery first"
        )
    return refresh_star(feeds, warehouse, args.strict_calendar)


def kpis(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the KPI views over the star schema and show their values."""
    warehouse = _get_loaded_warehouse(spark, args)
    warehouse.register(warehouse.star())
    publish_kpi_views(warehouse)
    return read_kpi_views(warehouse)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the fact tables as CSV and show control totals computed from the exported files."""
    star = _get_loaded_warehouse(spark, args).star().tables
    return fact_extracts.export_and_verify(star, args.output)


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the statistical study on the star schema."""
    return run_study(_read_star_tables(spark, args), args.output)


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the models and write the four dashboard exports."""
    return run_predictions(_read_star_tables(spark, args), args.output, args.depth)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of staged feeds."""
    result = QUERIES[args.name](spark, args.data_dir)
    if not args.csv:
        return result
    export_csv(result, args.csv, args.name)
    return read_export(spark, args.csv, args.name, result.schema)


ARGUMENTS = {
    "warehouse": {"help": "folder that holds the stored tables"},
    "delivery": {"help": "folder with the delivered CSV files"},
    "output": {"help": "folder to write the results into"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "data_dir": {"help": "folder of stg_*.parquet tables"},
    "--csv": {
        "metavar": "FOLDER",
        "help": "also export the whole result into this folder",
    },
    "--depth": {
        "type": int,
        "help": "depth limit of the two risk forests, up to 30 (default 8)",
    },
    "--feeds": {
        "help": "folder of stg_*.parquet tables to use instead of the warehouse's own"
    },
    "--keyed-by": {
        "metavar": "DELIVERY",
        "help": "the folder holds fact extracts of another database, which loaded this delivery",
    },
    "--strict-calendar": {
        "action": "store_true",
        "help": "fail on an invalid calendar date",
    },
}

COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], tuple[str, ...]] = {
    run: ("warehouse", "delivery", "--strict-calendar"),
    stage: ("warehouse", "delivery"),
    merge: ("warehouse", "delivery"),
    update: ("warehouse", "delivery"),
    refresh: ("warehouse", "--feeds", "--strict-calendar"),
    kpis: ("warehouse",),
    extract: ("warehouse", "output"),
    study: ("warehouse", "output", "--keyed-by"),
    predict: ("warehouse", "output", "--keyed-by", "--depth"),
    query: ("name", "data_dir", "--csv"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    result = args.command(build_session(args.master), args)
    result.show(
        MAX_DISPLAY_ROWS,
        truncate=False,
        vertical=args.command in (run, kpis, study, predict),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--prefix", default="", help="put in front of the catalog's namespaces"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the first rows of each report"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    query_help = "\n".join(
        f"{name}\n    {get_query_description(name)}" for name in QUERIES
    )
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=query_help if command is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _get_loaded_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _get_warehouse(spark, args)
    if not warehouse.star().tables:
        raise SystemExit(f"{args.warehouse} has no star; run a delivery into it first")
    return warehouse


def _read_star_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.keyed_by:
        lookup_lines = read_delivery(spark, args.keyed_by)
        return fact_extracts.star_from_extracts(spark, args.warehouse, lookup_lines)
    return _get_loaded_warehouse(spark, args).star().tables
