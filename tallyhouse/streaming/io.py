"""Streaming I/O: a Parquet file source, and append and upsert sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.merging import upsert
from tallyhouse.sources.files import qualify_path, escape_glob
from tallyhouse.sources.scratch import materialize, temporary_tables
from tallyhouse.sources.tables import TableSet

# Approximate micro-batch size limit. Bounds the input of each task when processing a backlog.
MAX_BATCH_BYTES = 32 * 1024**3


@dataclass(frozen=True)
class StreamingTable:
    """A sink table and the query that writes to it. ``read`` returns the rows written so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finished(self) -> DataFrame:
        """Block until the query terminates, then return the table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    parent, _, name = escape_glob(qualify_path(spark, path)).rpartition("/")
    # A plain path must be a directory, but a single-alternative glob can also match a file.
    pattern = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(pattern)


def append_stream(
    df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingTable:
    """Append a stream to the table in ``output_dir``, with exactly-once semantics across restarts.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates.
    """
    path = f"{output_dir}/rows"
    query = _start(
        df.writeStream.format("parquet").option("path", path), output_dir, interval
    )
    return StreamingTable(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def upsert_stream(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    partition_col: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregate grouped by ``key_cols`` into the table in ``output_dir``.

    ``partition_col`` is the date column in ``key_cols`` that partitions the table. Each micro-batch
    rewrites only the affected partitions. It contains updated totals rather than increments, so
    replaying it after a restart is idempotent.
    """
    spark = agg_df.sparkSession
    store = TableSet(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_tables(spark):
            updates_df = materialize(batch_df)
            if partitions := [
                row[partition_col]
                for row in updates_df.select(partition_col).distinct().collect()
            ]:
                existing_df = store.read_parts("rows", partitions)
                merged_df = (
                    updates_df
                    if existing_df is None
                    else upsert(existing_df, updates_df, key_cols)
                )
                store.write_parts("rows", merged_df, partition_col, partitions)
                store.publish()

    def read() -> DataFrame:
        existing_df = TableSet(spark, output_dir).tables.get("rows")
        return (
            spark.createDataFrame([], agg_df.schema)
            if existing_df is None
            else existing_df
        )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamingTable(_start(writer, output_dir, interval), read)


def _start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )
