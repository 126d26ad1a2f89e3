"""Tests for the quality classifier on held-out labels and for Gumbel top-k sampling."""

import math
from itertools import count

import pytest
import xxhash
from pyspark.sql.functions import col, expr

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.importance import classify_quality, gumbel_top_k
from tallyhouse.operators.combine import create_literal_df
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df, generate_text


def test_separates_held_out_documents_by_quality(spark, training_dir):
    docs_df, labels_df = (
        read_table(spark, training_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    predictions_df = classify_quality(docs_df, labels_df.filter(~is_held_out)).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    rates_df = (
        predictions_df.filter("toxic = 0")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    retention_rates = dict(rates_df.collect())
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1


def test_rejects_unlabelled_repetitive_and_toxic_documents(spark):
    texts = [generate_text(120, seed) for seed in range(200)]
    # Texts with a synthetic toxic word, then low-quality texts that each repeat a unique word.
    texts += [
        f"grumpwit {generate_text(120, seed)} grumpwit" for seed in range(200, 220)
    ]
    texts += [f"echo{i} " * 100 for i in range(20)]
    label_rows = [(i, int(i < 220), int(200 <= i < 220)) for i in range(0, 240, 2)]
    docs_df = make_documents_df(spark, texts)
    labels_df = create_literal_df(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )
    predictions = collect_by_doc_id(classify_quality(docs_df, labels_df))
    assert {doc_id for doc_id, row in predictions.items() if row.kept} == set(
        range(200)
    )

    sampled = (
        classify_quality(docs_df, labels_df, keep=30, max_examples=60)
        .filter("kept")
        .collect()
    )
    assert len(sampled) == 30 and all(row.doc_id < 220 for row in sampled)


def get_retained_ids(
    spark, clean: list[str], toxic: list[str], unlabelled: list[str]
) -> set[int]:
    """Return the indices of the unlabelled texts that the classifier retains."""
    label_rows = [(i, 1, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    labels_df = create_literal_df(
        spark, label_rows, "doc_id bigint, quality int, toxic int"
    )
    predictions = collect_by_doc_id(
        classify_quality(
            make_documents_df(spark, clean + toxic + unlabelled), labels_df
        )
    )
    return {i for i in range(len(unlabelled)) if predictions[len(label_rows) + i].kept}


def test_hash_collision_does_not_affect_toxicity_detection(spark):
    def hash_bucket(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word.encode()) % (1 << 20)

    # Find a benign word that hashes to the same bucket as the synthetic toxic word.
    toxic_bucket = hash_bucket("grumpwit")
    colliding_word = next(
        word
        for word in map("word{}".format, count())
        if hash_bucket(word) == toxic_bucket
    )
    clean = [f"{colliding_word} {generate_text(80, seed)}" for seed in range(100)]
    toxic = [f"grumpwit {generate_text(80, seed)}" for seed in range(100, 112)]
    unlabelled = [
        f"{word} {generate_text(80, 200)} {word}"
        for word in (colliding_word, "grumpwit")
    ]
    assert get_retained_ids(spark, clean, toxic, unlabelled) == {0}


def test_rare_words_in_duplicated_toxic_text_are_not_flagged(spark):
    clean = [generate_text(80, seed) for seed in range(100)]
    # Near-duplicates of one text containing a synthetic toxic word and a benign fictional name.
    toxic = [
        f"grumpwit from Quillby Fenmoor {generate_text(80, 100)} post{i}"
        for i in range(30)
    ]
    assert get_retained_ids(
        spark, clean, toxic, [f"Quillby Fenmoor {generate_text(80, 200)}"]
    ) == {0}


@pytest.mark.parametrize("ending", ["", " post{}"], ids=["exact", "near"])
def test_heavily_duplicated_toxic_text_does_not_mask_other_toxic_texts(spark, ending):
    clean = [generate_text(80, seed) for seed in range(100)]
    # Two synthetic toxic words: one in six texts, the other in duplicates making up a third of the rows.
    toxic = [f"grumpwit {generate_text(80, seed)} grumpwit" for seed in range(100, 106)]
    duplicates = [
        f"snarlpot {generate_text(80, 106)}{ending.format(i)}" for i in range(57)
    ]
    unlabelled = [
        generate_text(80, 200),
        f"grumpwit {generate_text(80, 201)} grumpwit",
        *toxic,
    ]
    assert get_retained_ids(spark, clean, toxic + duplicates, unlabelled) == {0}


def test_gumbel_top_k_samples_in_proportion_to_weights(spark, many_tasks):
    is_upweighted = col("id") % 2
    weights_df = (
        spark.range(200_000)
        .select("id", is_upweighted * math.log(3))
        .toDF("doc_id", "log_weight")
    )
    sampled = [
        row.doc_id % 2
        for row in gumbel_top_k(weights_df, 4_000).filter("kept").collect()
    ]
    assert len(sampled) == 4_000 and sum(sampled) / 4_000 == pytest.approx(
        0.75, abs=0.03
    )
