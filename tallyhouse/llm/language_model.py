"""Text scoring with a maximum-entropy language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent
tokens each get a dedicated output slot in the :mod:`tallyhouse.llm.maxent` model. All other tokens
are hashed by suffix into shared slots, and split a slot's probability in proportion to their
smoothed counts:

    P(token | history) = P(slot | history) * (count + 1/2) / mass of the slot.

Each shared slot also reserves a mass of 1/2 for unseen tokens. The full token counts stay in a
table; only the weights and the frequent tokens, both of bounded size, are broadcast.

Training runs for one epoch, split into a few steps. In each step, the shards start from the same
weights and run gradient descent independently, and Spark averages their updates.
"""

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    pmod,
    substring,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Chunks,
    map_text_chunks,
    shared_with_tasks,
    iter_text_chunks,
)
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.maxent import HISTORY, ROWS, SLOTS, WIDTH, MaxEntModel
from tallyhouse.operators.splits import SEED
from tallyhouse.sources.scratch import materialize, temporary_tables

# Uppercase, so it cannot collide with a lowercased word.
_END_TOKEN = b"END"

_SMOOTHING = 0.5
_SHARED_SLOTS = 384
_DEDICATED_SLOTS = SLOTS - _SHARED_SLOTS
_SUFFIX_BYTES = 3
_MAX_VOCAB_TOKEN_BYTES = 64

# Arrow rehashes the vocabulary for every chunk, so use large chunks to amortize the cost.
_CHUNK_BYTES = 8 << 20

# Updates are quantized to integer multiples of this, so their sum is exact and order-independent.
_UPDATE_QUANTIZATION_STEP = 2.0**-10
_UPDATE_COLUMNS = [f"w{i}" for i in range(WIDTH)]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Documents are hash-partitioned across ``steps`` training steps, and each step into shards of
    about ``shard_tokens`` tokens. ``listed_tokens`` caps the size of the broadcast vocabulary.
    """

    steps: int = 4
    rate: float = 0.5
    shard_tokens: int = 2_000_000
    listed_tokens: int = 250_000
    seed: int = SEED


class Vocabulary:
    """Frequent tokens in descending order of frequency, and the ``mass`` of each slot.

    A token's id is its index in that list. These ids are followed by one out-of-vocabulary (OOV)
    id per shared slot, and finally by the id used to pad the start of each text.
    """

    def __init__(self, tokens: pa.Array, counts: np.ndarray, oov_mass: np.ndarray):
        self.listed = len(tokens)
        self.start = self.listed + _SHARED_SLOTS
        self._tokens = tokens
        shared_slots = np.concatenate(
            [_get_suffix_slots(tokens[_DEDICATED_SLOTS:]), np.arange(_SHARED_SLOTS)]
        )
        dedicated_slots = np.arange(min(self.listed, _DEDICATED_SLOTS))
        self.slots = np.concatenate(
            [dedicated_slots, _DEDICATED_SLOTS + shared_slots]
        ).astype(np.int32)
        self.smoothed = counts + _SMOOTHING
        self.mass = np.bincount(
            self.slots, [*self.smoothed, *(oov_mass + _SMOOTHING)], SLOTS
        )

    def encode(self, texts: Iterable[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return the concatenated token ids of the left-padded texts, and their OOV tokens."""
        tokens, lengths = _tokens(texts)
        vocab_indices = pc.index_in(tokens, value_set=self._tokens)
        token_ids = vocab_indices.fill_null(-1).to_numpy().copy()
        oov_positions = np.flatnonzero(token_ids < 0)
        oov_tokens = tokens.take(oov_positions)
        token_ids[oov_positions] = self.listed + _get_suffix_slots(oov_tokens)
        offsets = np.cumsum(lengths) - lengths
        return np.insert(token_ids, np.repeat(offsets, HISTORY), self.start), oov_tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the materialized count of each training ``token``."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Vocabulary
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's log10 probability (``score``) and ``perplexity``.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and
        ``base_score``, the score under a baseline unigram model with add-1/2 smoothing.

        A null text is treated as empty and consists of only the end token. Long texts are not
        truncated, and identical texts get the same score. Null and duplicate ids are handled as in
        :func:`deduplicate_by_id`. Other columns are ignored, and empty input gives an empty result.
        """
        schema = (
            "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_shares double,"
            " unlisted array<binary>"
        )
        texts = deduplicate_by_id(docs).select("doc_id", "text")
        with shared_with_tasks(docs.sparkSession, (self.lexicon, self.weights)) as load:
            scored = materialize(
                map_text_chunks(
                    texts, partial(_score_chunks, load), schema, _CHUNK_BYTES
                )
            )

        log_count = log10(coalesce("count", lit(0)) + _SMOOTHING)
        oov_stats = (
            scored.select("doc_id", explode("unlisted").alias("token"))
            .join(self.counts, "token", "left")
            .groupBy("doc_id")
            .agg(
                count("count").alias("more_known"),
                # Sum as decimals so the result does not depend on row order.
                F.sum(log_count.cast("decimal(18,15)"))
                .cast("double")
                .alias("more_log_counts"),
            )
        )
        n_tokens = col("n_tokens")
        log_counts = col("log_counts") + col("more_log_counts")
        log_total = math.log10(
            self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        )
        score = log_counts + col("log_shares")
        return (
            scored.join(oov_stats, "doc_id", "left")
            .fillna(0, ["more_known", "more_log_counts"])
            .select(
                "doc_id",
                n_tokens,
                (col("n_known") + col("more_known")).alias("n_known"),
                (log_counts - n_tokens * log_total).alias("base_score"),
                score.alias("score"),
                F.pow(lit(10), -score / n_tokens).alias("perplexity"),
            )
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all of ``docs``. The result depends on their ids and texts, not their partitioning.

    Nulls and duplicates are handled as in :meth:`LanguageModel.score`. If ``docs`` is empty, the
    model treats every token as unknown.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs).select("doc_id", "text")
    with temporary_tables(spark) as persist_table:
        schema = "token binary, count bigint"
        partial_counts = map_text_chunks(
            texts.select("text"), _count_tokens, schema, _CHUNK_BYTES
        )
        counts = persist_table(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = counts.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        vocab = _build_vocabulary(counts, config.listed_tokens)

        weights = np.zeros((ROWS, WIDTH), np.float32)
        n_shards = math.ceil(n_tokens / (config.steps * config.shard_tokens))
        for step in range(config.steps if n_tokens else 0):
            with shared_with_tasks(spark, (vocab, weights)) as load:
                weights += _compute_mean_update(texts, load, config, step, n_shards)
    return LanguageModel(counts, n_tokens, n_distinct, vocab, weights)


def _build_vocabulary(counts: DataFrame, max_size: int) -> Vocabulary:
    """Build a vocabulary of at most ``max_size`` of the most frequent tokens.

    The frequency cutoff is chosen from a log-scale histogram with at most a few hundred bins.
    """
    is_short = length("token") <= _MAX_VOCAB_TOKEN_BYTES
    count_bin = floor(log2("count") * 8)
    cutoff_bin, cumulative_size = -1, 0
    for bin_id, bin_size in sorted(
        counts.filter(is_short).groupBy(count_bin).count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bin_size) > max_size:
            cutoff_bin = bin_id
            break
    in_vocab = is_short & (count_bin > cutoff_bin)
    vocab_table = counts.filter(in_vocab).toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("token", "ascending")])

    suffix_slot = (
        crc32(substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % _SHARED_SLOTS
    )
    mass = F.sum("count") + _SMOOTHING * count("*")
    oov_mass = np.zeros(_SHARED_SLOTS)
    for slot, slot_mass in (
        counts.filter(~in_vocab).groupBy(suffix_slot).agg(mass).collect()
    ):
        oov_mass[slot] = slot_mass
    return Vocabulary(
        vocab_table["token"].combine_chunks(), vocab_table["count"].to_numpy(), oov_mass
    )


def _compute_mean_update(
    texts: DataFrame,
    load: Callable[[], tuple],
    config: TrainingConfig,
    step: int,
    n_shards: int,
) -> np.ndarray:
    """Train the shards of one step and return their mean weight update."""
    learning_rate = config.rate / math.sqrt(step + 1)

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(
            *load(), shard.sort_by("doc_id"), learning_rate, config.seed
        )

    shard_id = pmod(xxhash64(lit(config.seed), "doc_id"), lit(config.steps * n_shards))
    sharded = texts.select(
        "doc_id", text_or_empty().cast("binary").alias("text"), shard_id.alias("part")
    )
    schema = ", ".join(f"{name} int" for name in ["row", *_UPDATE_COLUMNS])
    step_shards = sharded.filter(col("part") % config.steps == step).groupBy("part")
    summed_updates = (
        step_shards.applyInArrow(train, schema).groupBy("row").sum(*_UPDATE_COLUMNS)
    )
    rows, *sums = (column.to_numpy() for column in summed_updates.toArrow().columns)
    update = np.zeros((ROWS, WIDTH), np.float32)
    update[rows] = np.column_stack(sums) * (_UPDATE_QUANTIZATION_STEP / n_shards)
    return update


def _train_shard(
    vocab: Vocabulary,
    weights: np.ndarray,
    shard: pa.Table,
    learning_rate: float,
    seed: int,
) -> pa.Table:
    chunks = iter_text_chunks(shard.select(["text"]).to_batches(), _CHUNK_BYTES)
    token_ids = np.concatenate([vocab.encode(texts)[0] for (texts,) in chunks])
    positions = np.random.default_rng(seed).permutation(
        np.flatnonzero(token_ids != vocab.start)
    )
    model = MaxEntModel(vocab.mass, weights)
    model.learn(token_ids, positions, vocab.slots[token_ids[positions]], learning_rate)
    update = np.rint((model.weights - weights) / _UPDATE_QUANTIZATION_STEP).astype(
        np.int32
    )
    rows = np.flatnonzero(update.any(axis=1)).astype(np.int32)
    return pa.table([rows, *update[rows].T], names=["row", *_UPDATE_COLUMNS])


def _score_chunks(load: Callable[[], tuple], chunks: Chunks) -> Chunks:
    """Compute each text's partial score, excluding OOV token counts, which require a join."""
    vocab, weights = load()
    model = MaxEntModel(vocab.mass, weights)
    for ids, texts in chunks:
        token_ids, oov_tokens = vocab.encode(texts)
        is_padding = token_ids == vocab.start
        positions = np.flatnonzero(~is_padding)
        doc_indices = np.cumsum(is_padding)[positions] // HISTORY - 1
        target_ids = token_ids[positions]
        slots = vocab.slots[target_ids]
        in_vocab = target_ids < vocab.listed
        log_shares = model.log10_probabilities(token_ids, positions, slots) - np.log10(
            vocab.mass[slots]
        )
        sum_by_doc = partial(np.bincount, minlength=len(ids))
        offsets = np.concatenate(
            [[0], np.cumsum(sum_by_doc(doc_indices[~in_vocab]))]
        ).astype(np.int32)
        yield (
            ids,
            sum_by_doc(doc_indices),
            sum_by_doc(doc_indices[in_vocab]),
            sum_by_doc(
                doc_indices[in_vocab], np.log10(vocab.smoothed[target_ids[in_vocab]])
            ),
            sum_by_doc(doc_indices, log_shares),
            pa.ListArray.from_arrays(offsets, oov_tokens),
        )


def _count_tokens(chunks: Chunks) -> Chunks:
    for (texts,) in chunks:
        yield pc.value_counts(_tokens(texts)[0]).flatten()


def _tokens(texts: Iterable[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the flattened tokens and the token count of each text."""
    terminated_texts = pa.array(
        [(text.lower() + b" " + _END_TOKEN).lstrip() for text in texts], pa.binary()
    )
    token_lists = pc.ascii_split_whitespace(terminated_texts.view(pa.string()))
    return (
        token_lists.flatten().view(pa.binary()),
        token_lists.value_lengths().to_numpy(),
    )


def _get_suffix_slots(tokens: pa.Array) -> np.ndarray:
    """Map each token to a shared slot by hashing its suffix."""
    suffixes = pc.binary_replace_slice(
        tokens, 0, -_SUFFIX_BYTES, b""
    ).dictionary_encode()
    checksums = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
    return (checksums % _SHARED_SLOTS)[suffixes.indices.to_numpy()]
