"""Build a training mix from raw documents in five stages of ``tallyhouse.llm`` operators.

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages handle edge cases the same way. Rows with a null
``doc_id`` are dropped, and duplicate ids are resolved by keeping the row with the longest text.
Texts are never truncated. Other columns pass through regardless of their names or values, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm import mixing
from tallyhouse.llm.corpus import read_table, exclude_documents
from tallyhouse.llm.decontamination import contained_items
from tallyhouse.llm.expressions import WORD_PATTERN
from tallyhouse.llm.importance import classify_quality
from tallyhouse.llm.line_runs import remove_line_runs, repeated_runs
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.sources.scratch import temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    predictions = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, predictions.filter(~col("kept")))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop texts left with no words.

    Recomputes ``n_chars`` if the column exists.
    """
    cleaned = remove_line_runs(docs, repeated_runs(docs)).filter(
        col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and empty texts form one group."""
    groups = near_duplicate_groups(docs)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return exclude_documents(
        docs, contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and add ``copy_no``.

    A null source is treated as a separate source. Null and empty texts are dropped.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to Parquet and read back as the next stage's input. It is deleted
    once the next stage has written its own output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        with temporary_tables(spark) as materialize:
            return materialize(stage(spark, run_stages(upstream_stages), sf_dir))

    return run_stages(STAGES)
