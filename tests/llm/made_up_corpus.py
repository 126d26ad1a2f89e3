"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.combine import create_literal_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "key",
        "size",
        "copies",
        "weight",
        "target",
        "toxic",
        "kept",
        "_rank",
    ),
    *(
        "start",
        "end",
        "position",
        "line",
        "lines",
        "runs",
        "ranges",
        "words",
        "spans",
        "score",
    ),
    *(
        "fingerprint",
        "component_id",
        "item_id",
        "sentences",
        "n_words",
        "part",
        "a.b",
        "two words",
    ),
)

LONG_TEXT_WORDS = 120_000

_VOCABULARY = [
    start + end for start in ("ba", "ke", "li", "mo", "nu") for end in "bdfgklmnps"
]
_VOCABULARY += [
    word + suffix for word in _VOCABULARY for suffix in ("en", "ion", "é", "ur", "ast")
]


def generate_text(n_words: int, seed: int, line_words: int = 0) -> str:
    """Generate random ten-word sentences, with a newline every ``line_words`` words if nonzero."""
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    punctuated = (
        word + "." * (i % 10 == 0 or i == n_words) for i, word in enumerate(words, 1)
    )
    separators = (
        " \n"[bool(line_words) and i % line_words == 0] for i in range(1, n_words + 1)
    )
    return "".join(word + sep for word, sep in zip(punctuated, separators)).rstrip()


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Create a three-partition ``(doc_id, text)`` DataFrame. Texts without IDs are numbered from 0."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_literal_df(
        spark, list(pairs), "doc_id bigint, text string"
    ).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def write(
    corpus_dir: Path, extra_columns: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    """Write the corpus tables as Parquet files and return the directory path.

    Omitted tables are written empty. Each extra column is filled with its own name.
    """
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, schema)
        for column in extra_columns:
            if column not in schema.names:
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and long texts, and duplicate texts, rows and IDs."""
    duplicate_text = generate_text(80, 1, line_words=40)
    benchmark_text = generate_text(20, 2)
    return {
        "documents": [
            (None, generate_text(60, 3), "en", "web", 1),
            (None, None, None, None, None),
            (-(2**63), duplicate_text, "en", "web", None),
            (1, None, "en", "web", 0),
            (2, "", "en", "books", 0),
            (3, " \t\n\r\x0b\x0c\n", None, "books", 7),
            (4, duplicate_text, "en", None, 1),
            *[(5, generate_text(70, 4), "de", None, 1)] * 3,
            (6, "a shorter text under the same id", "en", "books", 1),
            (6, generate_text(90, 5), "en", "web", 1),
            (7, generate_text(LONG_TEXT_WORDS, 6, line_words=50), "en", "books", 1),
            (8, f"{generate_text(60, 7)} {benchmark_text}", "en", "web", 1),
            (2**63 - 1, "\U0001f600 ÉTÉ été \x00", "", "", 1),
        ],
        "labels": [
            (None, 1, 0),
            (5, 1, None),
            (5, 1, 0),
            (6, None, None),
            (7, 1, 0),
            (99, 0, 1),
        ],
        "benchmark": [
            (None, duplicate_text),
            (1, None),
            (2, ""),
            (3, benchmark_text),
            (3, benchmark_text),
            (4, "too short"),
        ],
    }
