"""Corpus reader and DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    isnotnull,
    length,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null ID are dropped. Among duplicates, the row with the longest text is kept, with
    ties broken by content hash. If there are no duplicates, only the IDs are shuffled.
    """
    valid_df = df.filter(isnotnull("doc_id"))
    if (
        valid_df.groupBy("doc_id")
        .agg((count("*") > 1).alias("repeats"))
        .filter("repeats")
        .isEmpty()
    ):
        return valid_df
    packed_df = valid_df.select("doc_id", struct("*").alias("row"))
    sort_key = struct(length("row.text"), xxhash64(to_json("row")))
    return (
        packed_df.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and drop those listed in ``rejected``.

    The rejected IDs are materialized first so that Spark knows their size. If they are small enough
    to broadcast, the anti join avoids shuffling the texts.
    """
    rejected_ids = materialize(rejected.select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a DataFrame as the build side of a shuffle hash join.

    Use for a table that has one small row per key but grows with the corpus. Each task builds a
    hash table from its own partition, so the table is never broadcast, and the other side, often
    the texts, is streamed without sorting.
    """
    return df.hint("shuffle_hash")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(agg_exprs)`` for joining back to rows with possibly skewed keys.

    Spark splits skewed partitions only if both sides are shuffled for the join itself. Grouping by
    a struct prevents the join from reusing the aggregate's partitioning.
    """
    grouped = df.groupBy(struct(*keys).alias("_key")).agg(*agg_exprs)
    return grouped.select("_key.*", *grouped.columns[1:])


def uniform_draw(seed: int, *columns: str) -> Column:
    """Return a deterministic uniform value in (0, 1) by hashing the seed and the columns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
