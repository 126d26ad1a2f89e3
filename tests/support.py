"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.cross_check import load_sql
from tallyhouse.star.schema import FACTS, PRIMARY_KEYS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
FACT_KEYS = [PRIMARY_KEYS[fact] for fact in FACTS]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sort_rows(df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the scratch tables currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    found = _sort_rows(found)
    expected = _sort_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql(name)).df()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result. Fact keys may be assigned in any order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    actual_rows = df.collect()
    if df.columns[0] in FACT_KEYS:
        assert sorted(row[0] for row in actual_rows) == list(
            range(1, len(actual_rows) + 1)
        )
    non_key_indices = [i for i, name in enumerate(df.columns) if name not in FACT_KEYS]
    assert_same_rows(
        *(
            [[row[i] for i in non_key_indices] for row in side]
            for side in (actual_rows, expected_rows)
        )
    )


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return value is None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
