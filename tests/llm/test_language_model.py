"""Tests for the language model: normalized probabilities, exact counts and held-out accuracy."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cross_check import UNIGRAM_SCORES_SQL
from tallyhouse.llm.language_model import Vocabulary, TrainingConfig, fit_language_model
from tallyhouse.llm.maxent import HISTORY, ROWS, SLOTS, WIDTH, MaxEntModel
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df
from tests.support import assert_same_rows


def with_echoes(seed: int, triples: int = 100) -> str:
    """Generate skip-gram triples: the first word determines the third, and the second is random."""
    rng = random.Random(seed)
    pair_ids = (rng.randrange(8) for _ in range(triples))
    return " ".join(
        f"open{pair_id} any{rng.randrange(500)} close{pair_id}" for pair_id in pair_ids
    )


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    model = MaxEntModel(
        rng.integers(0, 9, SLOTS), rng.normal(size=(ROWS, WIDTH)).astype(np.float32)
    )
    log_probs = model.log10_probabilities(
        np.arange(9), np.full(SLOTS, HISTORY), np.arange(SLOTS)
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_batch_updates_accumulate_for_repeated_weight_rows():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 6, 500)
    positions = np.arange(HISTORY, 500)
    initial_weights = np.zeros((ROWS, WIDTH), np.float32)
    forward_model = MaxEntModel(np.ones(SLOTS), initial_weights)
    reverse_model = MaxEntModel(np.ones(SLOTS), initial_weights)
    forward_model.learn(symbols, positions, symbols[positions] * 100, rate=0.5)
    reverse_model.learn(
        symbols, positions[::-1], symbols[positions[::-1]] * 100, rate=0.5
    )
    assert forward_model.weights.max() > 0.1 and not initial_weights.any()
    np.testing.assert_allclose(forward_model.weights, reverse_model.weights, atol=1e-5)


def test_tokenizes_on_ascii_whitespace_only():
    vocab = Vocabulary(pa.array([b"a"]), np.ones(1), np.zeros(384))
    texts = ["", " \t\r\n", "\x0bA\x0cEnd END ", "É\u00a0é\x1cb \x00 \u0085", "a"]
    symbols, oov_tokens = vocab.encode([text.encode() for text in texts])
    eos = oov_tokens[0].as_py()
    assert oov_tokens.to_pylist() == [
        *(eos, eos, b"end", b"end", eos),
        *("É\u00a0é\x1cb".encode(), b"\x00", "\u0085".encode(), eos, eos),
    ]
    layout = "".join({vocab.start: "_", 0: "a"}.get(symbol, "?") for symbol in symbols)
    assert layout == "__?__?__a???__????__a?" and eos != b"end"
    suffix_buckets = [zlib.crc32(token[-3:]) % 384 for token in oov_tokens.to_pylist()]
    assert [
        symbol - 1 for symbol in symbols if 0 < symbol < vocab.start
    ] == suffix_buckets


def test_sharded_training_learns_skip_grams_independently_of_partitioning(spark):
    docs_df = make_documents_df(spark, map(with_echoes, range(400)))
    config = TrainingConfig(steps=2, shard_tokens=25_000, listed_tokens=100)
    model = fit_language_model(docs_df, config)
    assert 16 <= model.lexicon.listed <= 100 and model.distinct_tokens == 517
    smoothed_total = model.train_tokens + (model.distinct_tokens + 384) / 2
    assert model.lexicon.mass.sum() == smoothed_total

    words = with_echoes(999).split()
    mismatched = list(words)
    mismatched[2::3] = words[:1:-3]
    scores = collect_by_doc_id(
        model.score(
            make_documents_df(spark, [" ".join(words), " ".join(mismatched), "unseen"])
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert (
        scores[0].score > scores[1].score + 50
        and scores[0].score > scores[0].base_score + 150
    )
    assert (scores[0].n_known, scores[2].n_known) == (301, 1)

    retrained_model = fit_language_model(docs_df.orderBy("text").repartition(5), config)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_out_of_vocabulary_tokens_use_count_table(spark):
    long_word = "x" * 100
    texts = [f"A a b {long_word}", "b C é", f"c {long_word} É"]
    model = fit_language_model(
        make_documents_df(spark, texts[:2]), TrainingConfig(steps=1, listed_tokens=3)
    )
    scored = collect_by_doc_id(model.score(make_documents_df(spark, texts)))[2]
    # Nine training tokens, six distinct. Counts: c = 1, long_word = 1, É = 0, end token = 2.
    assert (scored.n_tokens, scored.n_known) == (4, 3)
    assert scored.base_score == pytest.approx(
        np.log10(np.array([1.5, 1.5, 0.5, 2.5]) / 12.5).sum()
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    (scored,) = (
        fit_language_model(make_documents_df(spark, []))
        .score(make_documents_df(spark, ["a b"]))
        .collect()
    )
    assert (scored.n_tokens, scored.n_known) == (3, 0)
    assert scored.base_score == pytest.approx(0, abs=1e-9) and scored.score < 0


def test_query_matches_reference_sql_and_beats_unigram_baseline(spark, training_dir):
    scored = queries.language_model_scores(spark, training_dir).toPandas()
    held_out = scored[scored.held_out]
    held_out_ids = [
        doc_id for doc_id in scored.doc_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    assert list(held_out.doc_id) == held_out_ids
    with duckdb.connect() as connection:
        connection.read_parquet(f"{training_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            UNIGRAM_SCORES_SQL, {"held_out": held_out_ids}
        ).df()
    assert_same_rows(scored[expected.columns].values.tolist(), expected.values.tolist())
    assert (held_out.score > held_out.base_score).mean() > 0.9
