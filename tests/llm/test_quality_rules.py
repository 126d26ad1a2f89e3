"""Tests for quality rules on synthetic page text and for text metrics against reference SQL."""

import random

from pyspark.sql.functions import expr

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.cross_check import TEXT_METRICS_SQL
from tallyhouse.llm.quality_rules import LINE_RULES, apply_quality_rules
from tests.llm import made_up_corpus
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df, generate_text
from tests.support import assert_matches_sql


def test_lines_are_flagged_by_expected_rule(spark):
    lines = {
        "This site uses cookies.": "boilerplate",
        "Home | News | Shop | About us.": "navigation",
        "» Read more...": "navigation",
        "A heading without a stop": "punctuation",
        "BUY$$$ NOW!!! CHEAP### DEALS***.": "punctuation",
        'She said, "It is done."\r': None,
        "Write to me.too@mail.example or call +1 (555) 010-0199.": None,
        f"{generate_text(30, 1)} The privacy policy was then": None,
        "  ": None,
    }
    results = collect_by_doc_id(
        apply_quality_rules(make_documents_df(spark, [*lines, "\n".join(lines)]))
    )
    for doc_id, expected in enumerate(lines.values()):
        failed_rules = [
            rule for rule in LINE_RULES if results[doc_id][f"n_{rule}_lines"]
        ]
        assert failed_rules == ([expected] if expected else [])
    assert results[len(lines)].text == "\n".join(
        line for line, rule in lines.items() if not rule
    )


def test_document_thresholds_are_inclusive(spark):
    def make_unique_words(count: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [f"{make_unique_words(50)}.", f"{make_unique_words(49)}."]
    texts += [
        f"{make_unique_words(70)}.\n{make_unique_words(n_dropped, 'x')}"
        for n_dropped in (30, 31)
    ]
    texts += [f"{'again ' * repeats}{make_unique_words(50)}." for repeats in (50, 51)]
    results = collect_by_doc_id(apply_quality_rules(make_documents_df(spark, texts)))
    assert [results[i].kept for i in range(6)] == [True, False] * 3
    assert [i for i in range(6) if results[i].base_failed] == [1, 5]


def test_filter_on_kept_column_handles_very_long_text(spark):
    # Predicate pushdown moves the filter to the scan, inlining the expressions it depends on.
    docs_df = make_documents_df(
        spark, [generate_text(made_up_corpus.LONG_TEXT_WORDS, 1), "again " * 100_000]
    )
    assert list(collect_by_doc_id(apply_quality_rules(docs_df).filter("kept"))) == [0]


def test_text_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [*"aab#<é\U0001f600 \x1c    \n\n\t\r\x0b\x0c", "a b a "]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)),
    ]
    for data_dir in (
        sample_dir,
        made_up_corpus.write(tmp_path, documents=list(enumerate(texts))),
    ):
        quality_df = queries.quality_rules(spark, data_dir)
        assert_matches_sql(
            quality_df.select(quality_df.columns[:7]), TEXT_METRICS_SQL, data_dir
        )


def test_kept_column_agrees_with_quality_labels(spark, training_dir):
    quality_df = queries.quality_rules(spark, training_dir).filter("n_words >= 50")
    labelled_df = quality_df.join(read_table(spark, training_dir, "labels"), "doc_id")
    assert labelled_df.agg(expr("avg(int(int(kept) = quality))")).first()[0] > 0.98
