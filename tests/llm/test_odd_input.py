"""Tests that every query and stage behaves as documented on edge-case rows and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT_WORDS,
    SCHEMAS,
    make_edge_case_corpus,
)

FIRST, LAST = -(2**63), 2**63 - 1
WORD_COUNTS = {
    FIRST: 80,
    1: 0,
    2: 0,
    3: 0,
    4: 80,
    5: 70,
    6: 90,
    7: LONG_TEXT_WORDS,
    8: 80,
    LAST: 3,
}

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}
STAGES = {stage.__name__: stage for _, stage in corpus_pipeline.STAGES}


def run_all(spark, corpus_dir):
    """Run all queries and stages, and return a function that looks up a result by name.

    The jobs run concurrently because small jobs are dominated by scheduling overhead.
    """

    def run(name: str) -> list:
        if name in QUERIES:
            return QUERIES[name](spark, corpus_dir).collect()
        return STAGES[name](
            spark, read_table(spark, corpus_dir, "documents"), corpus_dir
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run, name) for name in [*QUERIES, *STAGES]}
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def result(spark, odd_corpus):
    return run_all(spark, odd_corpus)


@pytest.fixture(scope="module")
def result_of_nothing(spark, empty_corpus):
    return run_all(spark, empty_corpus)


def column(rows: list, name: str) -> dict:
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row[name] for row in rows}


@pytest.mark.parametrize("name", [*QUERIES, *STAGES])
def test_empty_input_returns_no_rows(result_of_nothing, name):
    assert result_of_nothing(name) == []


@pytest.mark.parametrize("name", ["license_scan", "personal_data", "quality_rules"])
def test_row_level_operators_return_one_row_per_input_row(result, name):
    expected = [row[0] for row in make_edge_case_corpus()["documents"]]
    assert sorted((row.doc_id for row in result(name)), key=str) == sorted(
        expected, key=str
    )


def test_scans_find_no_matches_and_quality_rules_reject_empty_texts(result):
    assert {(row.licenses, row.category) for row in result("license_scan")} == {
        ("", "none")
    }
    assert {row.spans for row in result("personal_data")} == {""}
    outcomes = {(row.n_words, row.kept) for row in result("quality_rules")}
    assert {(0, False), (3, False), (70, True), (LONG_TEXT_WORDS, True)} <= outcomes


def test_mixing(result):
    mixed = result("source_mix")
    assert column(mixed, "size") == WORD_COUNTS
    sizes = {row.source: row.source_size for row in mixed}
    assert sizes == {"": 3, "books": LONG_TEXT_WORDS, "web": 250, None: 150}
    copies = column(mixed, "copies")
    assert [copies[doc_id] for doc_id in (1, 2, 3, 4, 5, LAST)] == [0, 0, 0, 2, 2, 2]


def test_quality_classifier(result):
    is_retained = column(result("quality_classifier"), "kept")
    assert is_retained == {
        doc_id: n_words > 0 for doc_id, n_words in WORD_COUNTS.items()
    }


def test_substring_and_line_dedup(result):
    assert column(result("substring_dedup"), "n_words") == WORD_COUNTS
    assert column(result("substring_dedup"), "n_removed") == dict.fromkeys(
        WORD_COUNTS, 0
    ) | {4: 80}
    texts = column(result("line_dedup"), "text")
    assert texts == {
        row[0]: row[1] for row in make_edge_case_corpus()["documents"] if row[0]
    } | {4: ""}


def test_near_duplicates(result):
    clusters = result("simhash_near_dedup")
    assert column(clusters, "component_id") == {
        doc_id: doc_id for doc_id in WORD_COUNTS
    } | {2: 1, 3: 1, 4: FIRST}
    assert column(clusters, "fingerprint")[3] == "0" * 16


def test_decontamination(result):
    matches = sorted(map(tuple, result("benchmark_decontamination")))
    assert matches == [
        (FIRST, None, 76, 76, 1.0),
        (4, None, 76, 76, 1.0),
        (8, 3, 16, 16, 1.0),
    ]


def test_language_model(result):
    scored = result("language_model_scores")
    assert column(scored, "n_tokens") == {
        doc_id: n_words + 1 for doc_id, n_words in WORD_COUNTS.items()
    }
    scores = column(scored, "score")
    assert scores[1] == scores[2] == scores[3] < 0 and scores[4] == scores[FIRST]


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("keep_good_documents", {1, 2, 3}),
        ("delete_repeated_lines", {1, 2, 3, 4}),
        ("drop_near_duplicates", {2, 3, 4}),
        ("drop_benchmark_leaks", {FIRST, 4, 8}),
        ("mix_sources", {1, 2, 3}),
    ],
)
def test_stages_preserve_extra_columns(result, name, dropped):
    output_rows = [row.asDict() for row in result(name)]
    first_copies = [row for row in output_rows if row.pop("copy_no", 1) == 1]
    assert sorted(row["doc_id"] for row in first_copies) == sorted(
        WORD_COUNTS.keys() - dropped
    )
    for row in output_rows:
        assert list(row) == [*SCHEMAS["documents"].names, *CONFLICTING_COLUMN_NAMES]
        assert all(
            row[extra_col] == extra_col for extra_col in CONFLICTING_COLUMN_NAMES
        )
        assert len((row["text"] or "").encode().split()) == WORD_COUNTS[row["doc_id"]]
