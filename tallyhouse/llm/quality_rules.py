"""Rule-based quality filtering: drop non-prose lines, then reject documents that lost too much text.

Uses only row-wise built-in Spark SQL, with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    array_sum,
    word_count,
    split_words,
)

# Line-level rules. A line is counted only under the first rule that it fails.
LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Phrases from notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "powered by",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Link and button labels, which count as navigation if they make up a whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|·•›]| [>»/] "
_SENTENCE_END_PATTERN = r"""[.!?…:。！？؟।]["')\]”’»]*+"""

# Longer lines are paragraphs, which may contain a boilerplate phrase or end mid-sentence.
_SHORT_LINE_WORDS = 25
# Maximum words per menu entry, including its separator.
_MENU_ENTRY_WORDS = 4
# Prose has less than one punctuation mark per word; a line may exceed its word count by this many.
_PUNCTUATION_ALLOWANCE = 8
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for keeping a document. Percentages are of its word count before cleaning."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_lost_pct: int = 30


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Clean each text line by line and check it against the thresholds. Returns ``doc_id`` and:

    - metrics of the original text: ``n_words``, ``word_chars`` (code points in words),
      ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), and
      ``n_repeat_words`` (words covered by a trigram that occurs more than once);
    - ``base_failed``: whether the text has too few words, or too many repeated ones;
    - the cleaned ``text``, the number of lines removed by each rule, and their ``n_lost_words``;
    - ``kept``: whether the document passed the base checks and did not lose too many words.

    Blank lines are preserved, and a document exactly at a threshold is kept. Rows are processed
    independently, even with null or duplicate ids. Null texts are treated as empty and rejected,
    long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    text = col("text")
    lines = col("lines")
    n_words = col("n_words")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": split_words(text),
            "lines": transform(split(text, "\n"), _evaluate_line),
        }
    )

    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda failed_rule: failed_rule == rule))

    removed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(
            F.filter(lines, lambda line: line["words"] > 0)["text"]
        ),
        "n_repeat_words": bind_once(col("words"), _count_repeated_ngram_words),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        "n_lost_words": array_sum(removed_lines["words"]),
    }
    cleaned_text = array_join(
        F.filter(lines, lambda line: line["failed"].isNull())["text"], "\n"
    )
    metrics = tokenized.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        cleaned_text.alias("text"),
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_pct * n_words
    within_loss_limit = 100 * col("n_lost_words") <= thresholds.max_lost_pct * n_words
    flagged = metrics.withColumn(
        "base_failed", (n_words < thresholds.min_words) | is_repetitive
    )
    return flagged.withColumn("kept", ~col("base_failed") & within_loss_limit)


def _evaluate_line(line: Column) -> Column:
    """Return a struct of the line's ``text``, its count of ``words`` and any rule it ``failed``."""

    def apply_rules(n_words: Column) -> Column:
        failed_rule = (
            when(n_words == 0, lit(None))
            .when(_is_boilerplate(line, n_words), "boilerplate")
            .when(_is_navigation(line, n_words), "navigation")
            .when(_is_badly_punctuated(line, n_words), "punctuation")
        )
        return struct(
            line.alias("text"), n_words.alias("words"), failed_rule.alias("failed")
        )

    return bind_once(word_count(line), apply_rules)


def _is_boilerplate(line: Column, n_words: Column) -> Column:
    return (n_words <= _SHORT_LINE_WORDS) & line.rlike(
        rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )


def _is_navigation(line: Column, n_words: Column) -> Column:
    n_entries = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = n_entries >= greatest(lit(3), n_words / _MENU_ENTRY_WORDS)
    return is_menu | line.rlike(
        rf"(?i)\A\P{{L}}*+(?:{'|'.join(MENU_LABELS)})\P{{L}}*+\z"
    )


def _is_badly_punctuated(line: Column, n_words: Column) -> Column:
    has_terminal_punctuation = line.rlike(rf"{_SENTENCE_END_PATTERN}\s*+\z")
    is_paragraph = (n_words > _SHORT_LINE_WORDS) & line.rlike(
        rf"{_SENTENCE_END_PATTERN} {WORD_PATTERN}"
    )
    has_excess_punctuation = (
        regexp_count(line, lit(r"\p{Punct}")) > n_words + _PUNCTUATION_ALLOWANCE
    )
    return ~(is_paragraph | has_terminal_punctuation) | has_excess_punctuation


def _count_duplicates(values: Column) -> Column:
    return bind_once(values, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by a repeated n-gram, sorting n-grams to make duplicates adjacent.

    Integers sort much faster than strings, so only n-grams that share a hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            tokens[start],
            *(tokens[start + offset] for offset in range(1, _REPEAT_NGRAM_SIZE)),
        ]

    def pack_hash_and_index(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("at")
        )

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (_REPEAT_NGRAM_SIZE - 1), lit(0))
    )
    candidates = _filter_duplicate_keys(
        transform(start_tokens, pack_hash_and_index),
        lambda packed: shiftright(packed, 32),
    )
    repeat_starts = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )["at"]
    covered_indexes = transform(
        repeat_starts, lambda start: sequence(start, start + (_REPEAT_NGRAM_SIZE - 1))
    )
    return size(array_distinct(flatten(covered_indexes)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the values whose key occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return bind_once(sort_array(values), keep_duplicates)
