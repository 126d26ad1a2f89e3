"""Predefined queries that each run one operator, with default settings, on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import mixing
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import contained_items
from tallyhouse.llm.expressions import split_words
from tallyhouse.llm.importance import classify_quality
from tallyhouse.llm.language_model import fit_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_runs import remove_line_runs, repeated_runs
from tallyhouse.llm.pii import RECOGNIZERS, detect_pii
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substrings import remove_repeated_spans


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two epochs.

    Sources are assigned the weights 3, 1 and 2 round-robin.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    Weights are relative to the documents labelled as high quality.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word spans; return per-document word counts and a digest of the rest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the sentences they were found in."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    array_cols = ("licenses", "sentences")
    return scanned.withColumns({name: array_join(name, ",") for name in array_cols})


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate runs of lines removed, and the removed character count."""
    docs = read_table(spark, data_dir, "documents")
    text_length = coalesce(length("text"), lit(0)).cast("bigint")
    docs_with_length = docs.select(
        "doc_id", "text", text_length.alias("n_chars_before")
    )
    cleaned = remove_line_runs(docs_with_length, repeated_runs(docs_with_length))
    return cleaned.withColumn("n_removed_chars", col("n_chars_before") - text_length)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document that contains a benchmark item, with the item and its overlap."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contained_items(docs, items)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the ``certain`` kinds."""
    detections = detect_pii(read_table(spark, data_dir, "documents"))
    certain_kinds = [
        recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain
    ]

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        array_max(col("spans")["score"]).alias("max_score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts, and whether it is kept."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_punctuation_lines",
        "n_lost_words",
        sha2("text", 256).alias("cleaned_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = fit_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
