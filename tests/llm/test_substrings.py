"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries, substrings
from tallyhouse.llm.batches import run_hashes
from tallyhouse.llm.cross_check import SUBSTRING_DEDUP_WORD_COUNT_SQL
from tallyhouse.llm.substrings import remove_repeated_spans, repeated_spans
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df, generate_text
from tests.support import assert_matches_sql, rows


def brute_force_removed_positions(texts: list[str], window: int) -> list[set[int]]:
    first_doc_ids, removed = {}, []
    for doc_id, words in enumerate(map(str.split, texts)):
        removed.append(set())
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed[-1].update(range(start, start + window))
    return removed


def get_removed_positions(row) -> set[int]:
    return {position for start, end in row.removed for position in range(start, end)}


def make_low_vocabulary_texts(seed: int) -> list[str]:
    """Generate texts from a vocabulary so small that their graph has many branches and cycles."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    return [
        *texts,
        *rng.choices(texts, k=10),
        "a " * 50,
        "a b " * 30,
        "a " * 70,
        "b a " * 20,
    ]


@pytest.mark.parametrize("window", [1, 4, 7])
def test_low_vocabulary_texts_match_brute_force(spark, many_tasks, window):
    texts = make_low_vocabulary_texts(window)
    results = collect_by_doc_id(
        remove_repeated_spans(make_documents_df(spark, texts), window)
    )
    for doc_id, expected in enumerate(brute_force_removed_positions(texts, window)):
        expected_words = [
            word for i, word in enumerate(texts[doc_id].split()) if i not in expected
        ]
        row = results[doc_id]
        assert (get_removed_positions(row), row.n_removed) == (expected, len(expected))
        assert row.text.split() == expected_words


def test_span_is_not_split_by_partially_overlapping_documents(spark):
    passage = [f"p{i}" for i in range(200)]
    texts = [
        f"{generate_text(30, 1)} {' '.join(passage)}",
        " ".join(passage[40:130]),
        f"{generate_text(7, 2)} " + "\n".join(passage) + " end",
        " ".join(passage[:49]),
    ]
    spans_df = repeated_spans(make_documents_df(spark, texts))
    assert rows(spans_df) == [(1, 0, 90, 0, 70), (2, 7, 207, 0, 30)]


def test_preserves_whitespace_of_remaining_words(spark):
    docs_df = make_documents_df(spark, ["x y z", "one\ttwo\n\nx  y\nz three \r\nfour"])
    assert (
        collect_by_doc_id(remove_repeated_spans(docs_df, 3))[1].text
        == "one\ttwo\n\nthree \r\nfour"
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def weak_run_hashes(hashes, width):
        return run_hashes(hashes, width) % np.uint64(64)

    monkeypatch.setattr(substrings, "run_hashes", weak_run_hashes)
    texts = [generate_text(100, seed) for seed in range(8)]
    assert not any(brute_force_removed_positions(texts, 6))
    assert repeated_spans(make_documents_df(spark, texts), 6).isEmpty()


def test_substring_dedup_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(result_df, SUBSTRING_DEDUP_WORD_COUNT_SQL, sample_dir)
