"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Each application makes one folder of its own there, which is removed when it ends. Nothing outside
that folder is ever removed.
"""

import atexit
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_scratch_roots: dict[str, str] = {}
_active_scope_counts: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}
# Paths written by materialize() in the innermost temporary_tables() scope.
_scope_tables: ContextVar[list[str] | None] = ContextVar("block_tables", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is valid until the application exits."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, so executor loss cannot drop or change rows. Parquet allows column
    pruning downstream and gives Spark an accurate size for broadcast join decisions. The table is
    deleted when the enclosing :func:`temporary_tables` scope exits, or otherwise on application
    exit. ``compact`` enables zstd compression, which is slightly slower to write but uses much
    less disk, especially for IDs.
    """
    return _store(df, _scope_tables.get(), compact)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a scope whose materialized tables are deleted on exit.

    Yields a function that materializes a DataFrame in the outer scope. Shuffle cleanup is enabled
    within the scope, so a long job only needs disk space for one step at a time.
    """
    outer_paths, scope_paths = _scope_tables.get(), []
    token = _scope_tables.set(scope_paths)
    try:
        with shuffle_cleanup(spark):
            yield lambda df, compact=False: _store(df, outer_paths, compact)
    finally:
        _scope_tables.reset(token)
        for path in scope_paths:
            files.delete_path(spark, path)


def stores_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function to materialize its result and delete intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with temporary_tables(df.sparkSession) as materialize_result:
            return materialize_result(build(*args, **kwargs))

    return wrapper


def _store(df: DataFrame, made: list[str] | None, compact: bool) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, compression="zstd" if compact else None)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which Spark deletes each step's shuffle files when the step finishes.

    Scopes may nest and overlap across threads; the last to exit restores the original setting.
    """
    with _lock:
        if not _active_scope_counts[spark]:
            _original_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _original_cleanup_settings.pop(spark)
                )


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _scratch_roots:
            checkpoint_dir = (
                spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
            )
            root = f"{checkpoint_dir or _local_scratch_root(sc.master)}/tallyhouse-{uuid.uuid4().hex}"
            files.create_temp_dir(spark, root)
            _scratch_roots[sc.applicationId] = root
        return _scratch_roots[sc.applicationId]


def _local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
