"""Tests for feed deliveries, extracts, stored tables and scratch storage. All data is synthetic."""

from types import SimpleNamespace

import pytest

from tallyhouse.operators.combine import create_literal_df
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.feeds import LINES_SCHEMA
from tests.support import rows, list_scratch_tables


def make_lines_df(spark, feed, **files):
    data = [
        (name, line_number, feed, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return create_literal_df(spark, data, LINES_SCHEMA.toDDL())


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_temporary_tables_cleanup_preserves_kept_and_preexisting_tables(spark):
    existing_df = scratch.materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with scratch.temporary_tables(spark) as keep:
        first_df, second_df = run_concurrently(
            *[lambda: scratch.materialize(existing_df)] * 2
        )
        retained_df = keep(first_df.union(second_df))
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (existing_df.count(), retained_df.count()) == (3, 6)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="other", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_concurrent_steps_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert run_concurrently(
            lambda: context.getLocalProperty("owner"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)
