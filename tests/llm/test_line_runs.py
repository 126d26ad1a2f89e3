"""Tests for the suffix array and line deduplication against brute-force implementations."""

import random
from itertools import pairwise
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, lit, struct

from tallyhouse.llm.line_runs import remove_line_runs, repeated_runs
from tallyhouse.llm.suffix_array import SuffixIndex
from tallyhouse.operators.combine import create_literal_df
from tests.llm.made_up_corpus import make_documents_df
from tests.support import rows


def brute_force_line_runs(
    texts: list[str], min_lines: int, min_chars: int
) -> list[tuple]:
    """Find duplicate runs by comparing each suffix with all earlier ones. Ties go to the earliest."""
    seen_suffixes, runs = {}, []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        covered_end = 0
        for start in range(len(lines)):
            matches = [
                (commonprefix([lines[start:], suffix]), location)
                for location, suffix in seen_suffixes.items()
            ]
            run, source = max(
                matches, key=lambda match: len(match[0]), default=([], None)
            )
            long_enough = len(run) >= min_lines and len("\n".join(run)) + 1 >= min_chars
            if long_enough and "".join(run).strip() and start + len(run) > covered_end:
                covered_end = start + len(run)
                runs.append((doc_id, start, covered_end, *source))
            seen_suffixes[doc_id, start] = lines[start:]
    return runs


def remove_duplicate_runs(texts: list[str], runs: list[tuple]) -> list[str]:
    removed_lines = {
        (doc_id, i) for doc_id, start, end, *_ in runs for i in range(start, end)
    }
    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in removed_lines
        )
        for doc_id, text in enumerate(texts)
    ]


def test_suffix_array_and_lcp_match_brute_force(spark, many_tasks):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(30)]
    sequences += [[1] * 37, [1] * 32 + [2], [0, 1] * 17, [2, 2, 0, 1], [0, 2, 2, 0, 1]]
    data = [
        (doc_id, position, len(seq), symbol)
        for doc_id, seq in enumerate(sequences)
        for position, symbol in enumerate(seq)
    ]
    schema = "doc_id bigint, position int, end int, symbol bigint"
    symbols_df = create_literal_df(spark, data, schema).select(
        struct("doc_id", "position", "end").alias("place"),
        "symbol",
        col("end").alias("length"),
    )
    suffix_array = SuffixIndex(symbols_df).array(lit(True)).orderBy("index").collect()

    expected = sorted({tuple(seq[i:]) for seq in sequences for i in range(len(seq))})
    assert [
        tuple(sequences[row.place.doc_id][row.place.position :]) for row in suffix_array
    ] == expected
    assert [row.lcp for row in suffix_array] == [
        0,
        *map(len, map(commonprefix, pairwise(expected))),
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(1, 9), (3, 1), (1, 1)])
def test_line_dedup_matches_brute_force_on_random_texts(spark, min_lines, min_chars):
    rng = random.Random(min_lines)

    def random_line() -> str:
        return rng.choice(
            ["", "}", "}", "é", "end", "a longer line", f"only {rng.random()}"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 14))) for _ in range(80)
    ]
    texts += [*rng.choices(texts, k=15), "}\n" * 15]
    docs_df = make_documents_df(spark, texts)
    runs_df = repeated_runs(docs_df, min_lines, min_chars)
    expected = brute_force_line_runs(texts, min_lines, min_chars)
    assert rows(runs_df) == expected
    assert rows(remove_line_runs(docs_df, runs_df)) == list(
        enumerate(remove_duplicate_runs(texts, expected))
    )


def test_runs_are_maximal_and_reference_first_occurrence(spark):
    notice = "This line is long enough to count.\nok\n}"
    texts = [f"first\n{notice}", f"}}\nsecond\n{notice}\nlast\n{notice}", "ok\n}"]
    docs_df = make_documents_df(spark, texts)
    notice_runs = [(1, 2, 5, 0, 1), (1, 6, 9, 0, 1)]
    assert rows(repeated_runs(docs_df)) == [
        (1, 0, 1, 0, 3),
        *notice_runs,
        (2, 0, 2, 0, 2),
    ]
    assert rows(repeated_runs(docs_df, min_chars=20)) == notice_runs


def test_removes_short_duplicates_and_preserves_blank_lines_between_unique_lines(spark):
    texts = [f"a{i}\nRead more\nb{i}\n\n{' ' * 30}\nc{i}\nx\nd{i}" for i in range(3)]
    deduplicated = [
        text.replace("Read more\n", "").replace("x\n", "") for text in texts[1:]
    ]
    docs_df = make_documents_df(spark, texts)
    assert rows(remove_line_runs(docs_df, repeated_runs(docs_df))) == list(
        enumerate([texts[0], *deduplicated])
    )


def test_duplicate_run_extends_to_longest_earlier_match(spark):
    first_line = "This line is long enough to count."
    texts = [f"{first_line}\nx", *[f"{first_line}\nok\nend"] * 2]
    texts += [first_line + "\n" * n_blanks for n_blanks in (3, 12, 7, 13)]
    assert rows(repeated_runs(make_documents_df(spark, texts))) == [
        *((1, 0, 1, 0, 0), (2, 0, 3, 1, 0), (3, 0, 1, 0, 0)),
        *((4, 0, 4, 3, 0), (5, 0, 8, 4, 0), (6, 0, 13, 4, 0)),
    ]
