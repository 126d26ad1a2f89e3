"""Helpers for running NumPy functions over text in Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.expressions import text_or_empty

Value = TypeVar("Value")

# Target text size per chunk. Documents are never split, so a chunk may exceed it by one document.
CHUNK_BYTES = 1 << 19

# Each chunk is a list of columns.
Chunks = Iterable[Sequence[Sequence]]

# Odd multipliers with good bit dispersion, from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[Chunks], Chunks],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` once per partition. It consumes chunks of ``df`` and yields output chunks.

    ``text`` is passed as UTF-8 bytes, with nulls replaced by empty values.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_text_chunks(batches, chunk_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.withColumn("text", text_or_empty().cast("binary")).mapInArrow(
        process_partition, schema
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Chunks:
    """Yield the batches' columns as lists, in chunks of about ``chunk_bytes`` of ``text``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield [
                column.to_pylist()
                for column in batch.slice(start, stop - start).columns
            ]


@contextmanager
def shared_with_tasks(
    spark: SparkSession, value: Value
) -> Iterator[Callable[[], Value]]:
    """Broadcast a size-bounded value, including its class definitions, and destroy it on exit.

    Yields a function that tasks call to deserialize the value.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield lambda: cloudpickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


class Tokens:
    """The tokens of several texts, flattened into one array of 64-bit ``hashes``.

    ``owner`` holds the index of each token's text and ``position`` its offset within that text.
    """

    def __init__(self, texts: Sequence[Sequence[bytes]]):
        self.counts = np.fromiter(map(len, texts), np.int64, len(texts))
        token_hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts))
        self.hashes = np.fromiter(token_hashes, np.uint64, self.counts.sum())
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        start_offsets = np.cumsum(self.counts) - self.counts
        self.position = np.arange(len(self.hashes)) - start_offsets[self.owner]

    def run_starts(self, window_size: int) -> np.ndarray:
        """Return the start indices of the ``window_size``-token n-grams within a single text."""
        return np.flatnonzero(self.position + window_size <= self.counts[self.owner])


def run_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by window start."""
    return _reduce_sliding_windows(hashes, window_size, hash_pairs)


def sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values, indexed by its start."""
    return _reduce_sliding_windows(values, window_size, np.minimum)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= _HASH_MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    return mixed


def _reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = combine(values[:-shift], values[shift:])
        current_size += shift
    return values
