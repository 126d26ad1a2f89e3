"""Substring deduplication: remove long repeated word spans using a compacted de Bruijn graph.

Every window of k words is an *edge* from its first k - 1 words to its last k - 1, and a document
is a walk along those edges. The job has five steps:

1. Use minimizers to filter out text that cannot be duplicated, which is the bulk of most corpora.
2. Count the edges of the remaining passages and keep those that occur in multiple documents.
3. Self-join to link consecutive edges between which no walk branches, starts or ends. Compact each
   chain into one *path*, identified by its first edge and the location of its first occurrence.
4. Join on the first edge to find later occurrences of each path, and merge those that are
   contiguous in the same source into spans.
5. Verify each span against the words at its source location.

Edges are 64-bit hashes. Because of step 5, a collision can cause a duplicate window to be missed
but never causes an incorrect removal.
"""

import re
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lead,
    sha2,
    split,
    struct,
    when,
)

from tallyhouse.llm.batches import (
    Chunks,
    Tokens,
    map_text_chunks,
    run_hashes,
    sliding_window_min,
)
from tallyhouse.llm.corpus import hint_shuffle_hash, deduplicate_by_id
from tallyhouse.sources.scratch import materialize, stores_result

WINDOW_WORDS = 50

# A window's location: document, passage (the index of its first word) and offset in the passage.
_LOCATION_COLUMNS = ("doc_id", "passage", "offset")

_WORD_WITH_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a single document are kept.
    Returns ``doc_id``, ``text`` (each retained word with its trailing whitespace), ``n_words``,
    ``n_removed`` and ``removed``, the removed word index ranges, with ``end`` exclusive.

    Null text is treated as empty, texts shorter than the window are unchanged, and long texts are
    searched in full. Among identical texts, the one with the smallest id is kept. Null and
    duplicate ids are handled as in :func:`deduplicate_by_id`, other columns are ignored, and empty
    input returns no rows.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    ranges = _collect_ranges_by_document(repeated_spans(docs, window))
    schema = (
        "doc_id bigint, text binary, n_words bigint, n_removed bigint,"
        " removed array<struct<start: int, end: int>>"
    )
    cleaned = map_text_chunks(
        docs.join(hint_shuffle_hash(ranges), "doc_id", "left"),
        _remove_word_ranges,
        schema,
    )
    return cleaned.withColumn("text", col("text").cast("string"))


@stores_result
def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least ``window`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``end`` as word indexes, and the ``source_id`` and
    ``source_start`` at which the same words first occur. Spans from different sources may overlap.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    passages = _find_candidate_passages(
        deduplicate_by_id(docs).select("doc_id", "text"), window
    )
    schema = "edge bigint, previous bigint, doc_id bigint, passage int, offset int"
    walks = map_text_chunks(passages, partial(_build_graph_walks, window), schema)
    paths = _compact_paths(walks)
    spans = _verify_spans(
        materialize(_find_duplicate_spans(walks, paths, window)), passages
    )
    start = col("copy.passage") + col("copy.offset")
    return spans.select(
        "copy.doc_id",
        start.alias("start"),
        (start + col("words")).alias("end"),
        col("source.doc_id").alias("source_id"),
        (col("source.passage") + col("source.offset")).alias("source_start"),
    )


@stores_result
def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the passages whose windows share a minimizer with another document.

    Identical windows have identical minimizers, so no duplicate is missed. Adjacent windows usually
    share a minimizer, so this step shuffles only about one row per third of a window.
    """
    schema = "minimizer bigint, doc_id bigint, start int, end int"
    minimizer_ranges = materialize(
        map_text_chunks(docs, partial(_compute_minimizer_ranges, window), schema)
    )
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("spread")
    shared = materialize(
        minimizer_ranges.groupBy("minimizer").agg(is_shared).filter("spread")
    )
    ranges = _collect_ranges_by_document(
        minimizer_ranges.join(shared, "minimizer", "left_semi")
    )
    candidates = docs.join(hint_shuffle_hash(materialize(ranges)), "doc_id")
    return map_text_chunks(
        candidates, _extract_passages, "doc_id bigint, passage int, text binary"
    )


@stores_result
def _compact_paths(walks: DataFrame) -> DataFrame:
    """Return the first ``edge``, ``source`` and number of ``edges`` of each non-branching path."""
    edge = col("edge")
    has_one_predecessor = F.min("previous") == F.max("previous")
    edges = materialize(
        walks.groupBy(edge)
        .agg(
            count("*").alias("walks"),
            F.min(struct(*_LOCATION_COLUMNS)).alias("source"),
            F.max("doc_id").alias("last_id"),
            # The bitwise complement is a join key that matches nothing and avoids null-key skew.
            when(has_one_predecessor, F.min("previous"))
            .otherwise(bitwise_not(edge))
            .alias("previous"),
        )
        .filter(col("source.doc_id") < col("last_id"))
        .drop("last_id")
    )
    # No branch occurs between an edge and its only predecessor if their walk counts are equal.
    incoming = edges.select(
        edge.alias("previous"), "walks", col("source").alias("last")
    )
    outgoing = edges.select("previous", "walks", edge, col("source").alias("first"))
    endpoints = (
        incoming.join(outgoing, ["previous", "walks"], "full")
        .filter(isnull("first") | isnull("last"))
        .select(edge, coalesce("first", "last").alias("source"))
    )
    # A path is contiguous in its source, so its two endpoints are adjacent when sorted by offset.
    offset = col("source.offset")
    by_passage = Window.partitionBy("source.doc_id", "source.passage")
    length = (
        lead(offset).over(by_passage.orderBy(offset, edge.asc_nulls_last()))
        - offset
        + 1
    )
    return endpoints.withColumn("edges", length).dropna(subset=["edge", "edges"])


def _find_duplicate_spans(walks: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Return candidate spans as ``copy`` and ``source`` locations and a length in ``words``."""
    duplicates = (
        walks.join(hint_shuffle_hash(paths), "edge")
        .filter(col("doc_id") > col("source.doc_id"))
        .withColumn("shift", col("source.offset") - col("offset"))
        .withColumn("source", col("source").dropFields("offset"))
    )
    alignment_keys = ["doc_id", "passage", "source", "shift"]
    cumulative_edges = F.sum("edges").over(
        Window.partitionBy(alignment_keys).orderBy("offset")
    )
    # Gaps and islands: the running count of skipped edges changes only at a gap.
    merged = (
        duplicates.withColumn(
            "skipped", col("offset") + col("edges") - cumulative_edges
        )
        .groupBy(*alignment_keys, "skipped")
        .agg(F.min("offset").alias("offset"), F.sum("edges").cast("int").alias("edges"))
    )
    return merged.select(
        struct(*_LOCATION_COLUMNS).alias("copy"),
        col("source").withField("offset", col("offset") + col("shift")).alias("source"),
        (col("edges") + (window - 1)).alias("words"),
    )


def _verify_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the spans whose words have the same SHA-256 digest in the copy and the source."""
    tokens = split(col("text").cast("string"), " ").alias("tokens")
    span_tokens = F.slice("tokens", col("offset") + 1, col("words"))
    return (
        spans.select("*", inline(array("copy", "source")))
        .join(passages.select("doc_id", "passage", tokens), ["doc_id", "passage"])
        .select(*spans.columns, sha2(array_join(span_tokens, " "), 256).alias("digest"))
        .groupBy(spans.columns)
        .agg((F.min("digest") == F.max("digest")).alias("equal"))
        .filter("equal")
    )


def _collect_ranges_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("ranges")
    )


def _compute_minimizer_ranges(window: int, chunks: Chunks) -> Chunks:
    """Yield the word ranges covered by consecutive windows with the same minimizer.

    A window's minimizer is its smallest n-gram hash, where n is about a third of the window size.
    """
    ngram_size = window // 3 + 1
    for ids, texts in chunks:
        tokens = Tokens([text.split() for text in texts])
        starts = tokens.run_starts(window)
        minimizers = sliding_window_min(
            run_hashes(tokens.hashes, ngram_size), window - ngram_size + 1
        )[starts]
        boundaries = np.flatnonzero(
            (tokens.position[starts] == 0) | (minimizers != np.roll(minimizers, 1))
        )
        first_token = starts[boundaries]
        n_windows = np.diff(boundaries, append=len(starts))
        start = tokens.position[first_token]
        doc_ids = np.array(ids)[tokens.owner[first_token]]
        yield minimizers[boundaries].view(
            np.int64
        ), doc_ids, start, start + n_windows + (window - 1)


def _extract_passages(chunks: Chunks) -> Chunks:
    for ids, texts, ranges in chunks:
        passages = [
            (doc_id, start, b" ".join(words[start:end]))
            for doc_id, words, doc_ranges in zip(ids, map(bytes.split, texts), ranges)
            for start, end in _merge_ranges(doc_ranges)
        ]
        yield list(zip(*passages))


def _build_graph_walks(window: int, chunks: Chunks) -> Chunks:
    for ids, passages, texts in chunks:
        tokens = Tokens([text.split() for text in texts])
        starts = tokens.run_starts(window)
        edge = run_hashes(tokens.hashes, window)[starts].view(np.int64)
        row_index = tokens.owner[starts]
        offset = tokens.position[starts]
        previous = np.where(offset == 0, ~edge, np.roll(edge, 1))
        yield edge, previous, np.array(ids)[row_index], np.array(passages)[
            row_index
        ], offset


def _remove_word_ranges(chunks: Chunks) -> Chunks:
    def clean_document(
        doc_id: int, text: bytes, ranges: Iterable[Sequence[int]] | None
    ) -> tuple:
        if not ranges:
            return doc_id, text, len(text.split()), 0, []
        words = _WORD_WITH_SPACE_PATTERN.findall(text)
        removed = _merge_ranges(ranges)
        starts, ends = zip(*removed)
        retained_ranges = zip((0, *ends), (*starts, None))
        retained = [word for start, end in retained_ranges for word in words[start:end]]
        return (
            doc_id,
            b"".join(retained),
            len(words),
            len(words) - len(retained),
            removed,
        )

    for columns in chunks:
        yield list(zip(*map(clean_document, *columns)))


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort the ranges and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
