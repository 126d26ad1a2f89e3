"""Quality classification using importance resampling.

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the *target* text
(documents labelled high quality) and one on the whole raw corpus. A document's importance weight is
its likelihood ratio under the two models. Taking the top k log weights after adding Gumbel noise
gives a weighted sample without replacement. See Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023).

Words that occur in many toxic examples go on a *watchlist*. Each gets a dedicated bucket to avoid
hash collisions with other words. A watchlist word absent from the target has zero target
probability.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    floor,
    isnotnull,
    least,
    lit,
    log,
    try_divide,
    when,
)

from tallyhouse.llm.batches import (
    Chunks,
    Tokens,
    hash_pairs,
    map_text_chunks,
    run_hashes,
    shared_with_tasks,
)
from tallyhouse.llm.corpus import deduplicate_by_id, uniform_draw
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.operators.splits import SEED
from tallyhouse.sources.scratch import materialize, stores_result

# Maximum number of labelled documents used to fit the target model. Their ids are broadcast.
MAX_EXAMPLES = 200_000

# Weights are only comparable between texts of equal length, so the log weight of a longer text is
# normalized to this many n-grams.
PASSAGE_NGRAMS = 256

_UNIGRAM_BUCKETS = 1 << 20
_BIGRAM_BUCKETS = 1 << 18
_BUCKETS = _UNIGRAM_BUCKETS + _BIGRAM_BUCKETS

# Pseudocount added to each target bucket, and proportionally to each raw bucket, so that the ratio
# for a rare n-gram stays close to 1.
_SMOOTHING = 5.0

# Watchlist thresholds: the minimum fraction of toxic examples that contain a word, and the maximum
# probability that a neutral word with that many occurrences would appear only in toxic examples.
_TOXIC_SHARE, _CHANCE = 0.005, 1e-4
# A watchlist word is not smoothed if its occurrences per target example are at or below this rate.
_TARGET_SAMPLE_RATE = 1e-4
# Clean text occasionally contains such words, so allow up to this many per text.
_TOLERATED_WATCHLIST_WORDS = 1

_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


class LogRatios(NamedTuple):
    """Per-bucket log ratios of target probability to raw probability.

    The trailing buckets correspond to the watchlist words, whose sorted hashes are in ``watched``.
    """

    logs: np.ndarray
    watched: np.ndarray


@stores_result
def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``keep`` documents, weighted by similarity to the high-quality examples in ``labels``.

    ``labels`` has ``doc_id`` plus ``quality`` and ``toxic``, each 0, 1 or null for unknown.
    Duplicate labels resolve to the worst value. The target set is the non-toxic documents with
    quality 1. If ``keep`` is omitted, the sample size is the number of documents above the weight
    threshold that best separates quality 0 from 1. If either class is missing from the labels, the
    sample then includes every document with a non-null weight.

    Returns ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key`` and ``kept``. A text that is
    null, has no tokens, or contains two or more words that the labels associate with toxic text
    gets a null weight and is never kept. Long texts are not truncated. Identical texts get the same
    weight but independent noise. Null and duplicate ids are handled as in
    :func:`deduplicate_by_id`. Other columns are ignored, and empty ``docs`` give an empty result.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    worst_label_aggs = F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    labels = materialize(
        labels.groupBy("doc_id")
        .agg(*worst_label_aggs)
        .join(docs, "doc_id", "left_semi")
    )
    weights = compute_log_weights(
        docs, fit_log_ratios(docs, _sample_examples(labels, max_examples, seed))
    )
    return gumbel_top_k(
        weights, _choose_sample_size(weights, labels) if keep is None else keep, seed
    )


def fit_log_ratios(docs: DataFrame, examples: DataFrame) -> LogRatios:
    """Fit both models in a single pass over all documents, shuffling only the bucket counts.

    ``examples`` must be small enough to broadcast and have ``doc_id`` and the boolean columns
    ``target`` and ``toxic``.
    """
    n_target = examples.filter("target").count()
    flagged_docs = docs.join(broadcast(examples), "doc_id", "left")
    watched = _build_toxic_watchlist(
        flagged_docs.filter("target OR toxic").select("text", "toxic")
    )

    schema = "bucket int, raw bigint, target bigint"
    partial_counts = map_text_chunks(
        flagged_docs.select("text", "target"), partial(_count_ngrams, watched), schema
    )
    sums = (F.sum(name).alias(name) for name in ("raw", "target"))
    counts = materialize(partial_counts.groupBy("bucket").agg(*sums))
    scale = counts.agg(try_divide(F.sum("target"), F.sum("raw"))).first()[0]

    ratio = (col("target") + _SMOOTHING) / (col("raw") * scale + _SMOOTHING)
    is_toxic_only = (col("bucket") >= _BUCKETS) & (
        col("target") <= _TARGET_SAMPLE_RATE * n_target
    )
    log_ratio = when(is_toxic_only, -np.inf).otherwise(log(ratio)).cast("float")
    buckets, values = counts.select("bucket", log_ratio).toArrow().columns
    log_ratios = np.zeros(_BUCKETS + len(watched), np.float32)
    log_ratios[buckets.to_numpy()] = values.to_numpy()
    return LogRatios(log_ratios, watched)


def compute_log_weights(docs: DataFrame, ratios: LogRatios) -> DataFrame:
    """Compute and materialize ``doc_id``, ``n_ngrams`` and ``log_weight`` (null for zero weight)."""
    schema = "doc_id bigint, n_ngrams bigint, log_ratio double"
    n_ngrams = col("n_ngrams")
    log_ratio = col("log_ratio")
    log_weight = when(
        (n_ngrams > 0) & (log_ratio > -np.inf),
        log_ratio * least(lit(1.0), PASSAGE_NGRAMS / n_ngrams),
    )
    with shared_with_tasks(docs.sparkSession, ratios) as load:
        scored = map_text_chunks(
            docs.select("doc_id", "text"), partial(_score_chunks, load), schema
        )
        return materialize(
            scored.select("doc_id", n_ngrams, log_weight.alias("log_weight"))
        )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add ``gumbel_key`` and flag the top ``k`` as ``kept``, breaking ties by lowest ``doc_id``."""
    gumbel_key = col("log_weight") - log(-log(uniform_draw(seed, "doc_id")))
    keyed = weights.withColumn("gumbel_key", gumbel_key)
    ranked = add_row_number(keyed, "_rank", [desc_nulls_last("gumbel_key"), "doc_id"])
    is_kept = (col("_rank") <= k) & isnotnull("gumbel_key")
    return ranked.withColumn("kept", is_kept).drop("_rank")


def _sample_examples(labels: DataFrame, max_examples: int, seed: int) -> DataFrame:
    is_toxic = col("toxic").eqNullSafe(1)
    is_target = col("quality").eqNullSafe(1) & ~is_toxic
    flagged = labels.select(
        "doc_id", is_target.alias("target"), is_toxic.alias("toxic")
    )
    # Offset the seed: reusing the Gumbel seed would select the documents with the lowest noise.
    random_order = [uniform_draw(seed + 1, "doc_id"), "doc_id"]
    ranked = add_row_number(flagged.filter("target OR toxic"), "rank", random_order)
    return ranked.filter(col("rank") <= max_examples).drop("rank")


def _choose_sample_size(weights: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the log weight threshold that misclassifies the fewest labels.

    The threshold is the midpoint of the optimal range. Log weights lie within a few thousand of
    zero, which bounds the number of histogram bins collected to the driver.
    """
    quality = col("quality")
    histogram = (
        weights.dropna(subset="log_weight")
        .join(labels, "doc_id", "left")
        .groupBy(floor("log_weight"))
        .agg(count("*"), count_if(quality == 1), count_if(quality == 0))
    )
    bins, n_docs, n_good, n_bad = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    if not (n_good.any() and n_bad.any()):
        return int(n_docs.sum())
    errors = (np.cumsum(n_good) - n_good) + np.cumsum(n_bad[::-1])[::-1]
    best_indices = np.flatnonzero(errors == errors.min())
    last_bad_bin = bins[max(best_indices[0] - 1, 0)]
    first_good_bin = bins[best_indices[-1]]
    return int(n_docs[2 * bins >= last_bad_bin + first_good_bin].sum())


def _build_toxic_watchlist(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of words that occur in many toxic examples.

    Occurrences are deduplicated by their two neighbouring tokens, so duplicate texts do not inflate
    word counts. The example counts that determine the minimum word count are also deduplicated. The
    result size is at most ``1 / _TOXIC_SHARE`` times the distinct occurrences per toxic example.
    """
    signatures = map_text_chunks(
        examples, _compute_signatures, "signature bigint, toxic boolean"
    ).distinct()
    n_toxic, n_target = signatures.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    if not (n_toxic and n_target):
        return np.empty(0, np.uint64)
    min_count = max(
        _TOXIC_SHARE * n_toxic, math.log(_CHANCE, n_toxic / (n_toxic + n_target))
    )
    toxic_texts = examples.filter("toxic").select("text")
    occurrences = map_text_chunks(
        toxic_texts, _extract_first_occurrences, "word bigint, neighbours bigint"
    ).distinct()
    frequent_words = (
        occurrences.groupBy("word").count().filter(col("count") >= min_count)
    )
    return np.sort(frequent_words.toArrow()["word"].to_numpy().view(np.uint64))


def _extract_first_occurrences(chunks: Chunks) -> Chunks:
    """Yield the word hash and context hash for the first occurrence of each word in each text."""
    for (texts,) in chunks:
        tokens = _tokens(texts)
        hashes = tokens.hashes
        _, first_indices = np.unique(
            hash_pairs(hashes, tokens.owner.view(np.uint64)), return_index=True
        )
        yield hashes[first_indices].view(np.int64), _hash_token_contexts(tokens)[
            first_indices
        ].view(np.int64)


def _compute_signatures(chunks: Chunks) -> Chunks:
    """Compute each text's signature: the sum of its two smallest distinct trigram hashes.

    Exact duplicates always share a signature, and most near-duplicates do too.
    """
    for texts, is_toxic in chunks:
        tokens = _tokens(texts)
        trigram_hashes = hash_pairs(tokens.hashes, _hash_token_contexts(tokens))
        hashes_by_text = np.split(trigram_hashes, np.cumsum(tokens.counts)[:-1])
        yield np.array([np.unique(hashes)[:2].sum() for hashes in hashes_by_text]).view(
            np.int64
        ), is_toxic


def _hash_token_contexts(tokens: Tokens) -> np.ndarray:
    """Hash the previous and next token of each token, without crossing text boundaries."""
    is_first = tokens.position == 0
    prev_hashes = np.where(is_first, 0, np.roll(tokens.hashes, 1))
    next_hashes = np.roll(np.where(is_first, 0, tokens.hashes), -1)
    return hash_pairs(prev_hashes, next_hashes)


def _tokens(texts: Sequence[bytes]) -> Tokens:
    return Tokens([_TOKEN_PATTERN.findall(text) for text in texts])


def _hash_ngrams(
    texts: Sequence[bytes], watched: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and source text index of every unigram and bigram."""
    tokens = _tokens(texts)
    hashes = tokens.hashes
    bigram_starts = tokens.run_starts(2)
    # Map consecutive repeats to a sentinel hash, so repetition is detected regardless of the word.
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = 0
    watchlist_idx = (
        pc.index_in(hashes, value_set=pa.array(watched)).fill_null(-1).to_numpy()
    )
    unigrams = np.where(
        watchlist_idx < 0,
        (hashes % _UNIGRAM_BUCKETS).view(np.int64),
        _BUCKETS + watchlist_idx,
    )
    bigrams = _UNIGRAM_BUCKETS + run_hashes(hashes, 2)[bigram_starts] % _BIGRAM_BUCKETS
    buckets = np.concatenate([unigrams, bigrams.view(np.int64)])
    return buckets, np.concatenate([tokens.owner, tokens.owner[bigram_starts]])


def _count_ngrams(watched: np.ndarray, chunks: Chunks) -> Chunks:
    """Count n-grams per bucket, for all texts and for target texts."""
    raw_counts, target_counts = np.zeros((2, _BUCKETS + len(watched)), np.int64)
    for texts, is_target in chunks:
        buckets, doc_indices = _hash_ngrams(texts, watched)
        np.add.at(raw_counts, buckets, 1)
        np.add.at(target_counts, buckets[np.array(is_target, bool)[doc_indices]], 1)
    nonzero_buckets = np.flatnonzero(raw_counts)
    yield nonzero_buckets, raw_counts[nonzero_buckets], target_counts[nonzero_buckets]


def _score_chunks(load: Callable[[], LogRatios], chunks: Chunks) -> Chunks:
    ratios = load()
    for ids, texts in chunks:
        buckets, doc_indices = _hash_ngrams(texts, ratios.watched)
        log_ratios = ratios.logs[buckets]
        is_toxic_only = np.isinf(log_ratios)
        sums = np.bincount(
            doc_indices, np.where(is_toxic_only, 0, log_ratios), len(ids)
        ).astype(float)
        sums[
            np.bincount(doc_indices[is_toxic_only], minlength=len(ids))
            > _TOLERATED_WATCHLIST_WORDS
        ] = -np.inf
        yield ids, np.bincount(doc_indices, minlength=len(ids)), sums
