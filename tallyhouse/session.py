"""Spark session configuration and helpers for running independent steps concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Above this row count, a single step saturates the cluster.
SHARED_ROWS = 5_000_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One product or supplier can account for a third of a feed, so split skewed partitions even
    # if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single refresh generates more classes than the default codegen cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several calls into the JVM for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The streams never evict keys, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def estimate_num_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``rows``, with a minimum of one per core.

    Intended for compute-heavy steps, where Spark's size-based partitioning gives too few tasks.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    A step that writes a table or fits a model blocks its thread while using only part of the
    cluster. Steps inherit the caller's job group and tags, so cancellation propagates to them.
    If a step fails, its exception is raised after the others have finished.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def run_concurrently_if_small(rows: int, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently, or sequentially if ``rows`` is large, to limit peak disk usage."""
    return (
        run_concurrently(*steps) if rows <= SHARED_ROWS else [step() for step in steps]
    )


def map_concurrently(
    func: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Apply ``func`` to each name concurrently and return the results keyed by name."""
    names = list(names)
    return dict(zip(names, run_concurrently(*(partial(func, name) for name in names))))
