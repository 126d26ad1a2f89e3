"""Detect PII using regex matching, checksum validation and context-based scoring.

Uses only row-wise built-in Spark SQL, with no shuffle. The patterns are possessive and never
restart inside a failed match, which avoids quadratic time and deep recursion on long runs of
digits or letters.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tallyhouse.llm.expressions import prefix_scan, bind_once, text_or_empty, array_sum

MIN_SCORE = 0.5

# Size of the context window on each side of a match. It stops at adjacent matches of the pattern.
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.25


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    A match of ``pattern`` that passes ``valid`` gets the base ``score``, which is raised by a nearby
    ``supporting`` word and lowered by a ``doubting`` one. If ``certain`` is set, matches are reported
    regardless of score. ``clue`` is a cheaper prefilter regex: ``pattern`` runs only on texts that
    match it, so it must match whenever ``pattern`` does.
    """

    kind: str
    pattern: str
    score: float
    supporting: Sequence[str]
    doubting: Sequence[str] = ()
    valid: Callable[[Column], Column] = lambda match: lit(True)
    clue: str = "[0-9]"
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_ip(match: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("int") <= 255, lit(False))

    return forall(split(match, r"\."), is_valid_octet)


def _is_valid_card(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit * (i % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = split(reverse(_extract_digits(match)), "").cast("array<int>")
    passes_luhn = array_sum(transform(reversed_digits, luhn_term)) % 10 == 0
    return when(length(_extract_digits(match)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _is_valid_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_valid_iban(match: Column) -> Column:
    """Validate the minimum length and mod-97 checksum of an IBAN.

    With the first four characters moved to the end and letters mapped to 10-35, the number must
    equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(....)(.*)", "$2$1")
    return (length(rotated) >= 15) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _is_valid_ssn(match: Column) -> Column:
    """Reject SSNs with an all-zero part or an unissued area number (666 or 900 to 999)."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("contact", "email", "mail", "mailto", "write"),
        clue="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("build", "release", "section", "version"),
        valid=_is_valid_ip,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.65,
        supporting=("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
        doubting=("imei", *_NEGATIVE_CONTEXT_WORDS),
        valid=_is_valid_card,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        _PHONE_CONTEXT_WORDS,
        valid=_is_valid_phone,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        supporting=("account", "bank", "iban", "transfer"),
        valid=_is_valid_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.5,
        supporting=("social security", "ssn", "taxpayer"),
        doubting=_NEGATIVE_CONTEXT_WORDS,
        valid=_is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "access_key",
        r"\bAKIA[A-Z0-9]{16}\b",
        0.85,
        supporting=("access", "credential", "key"),
        clue="AKIA",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{24,}+",
        0.2,
        supporting=(
            "api key",
            "api_key",
            "apikey",
            "bearer",
            "password",
            "secret",
            "token",
        ),
        doubting=("checksum", "commit", "digest"),
    ),
)


def detect_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` found in the text, and the ``redacted`` text.

    Each span has a ``kind``, a ``score`` from 0 to 1, and zero-based ``start`` and ``end`` offsets
    in code points (``end`` exclusive). Spans are sorted by start, then by recognizer order. Matches
    of one kind are leftmost and non-overlapping, and substrings of an invalid match are not retried.
    Overlapping spans of different kinds are redacted together, using the first span's kind.

    Rows are processed independently, even with null or duplicate ids. Null texts are treated as
    empty, long texts are not truncated, other columns are ignored, and empty input gives empty
    output.
    """
    text = col("text")
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def collect_spans(prefilter_hits: Column) -> Column:
        spans_by_kind = [
            when(
                prefilter_hits[prefilters.index(recognizer.clue)],
                _find_spans(text, recognizer, rank, min_score),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        sorted_spans = sort_array(flatten(array_compact(array(*spans_by_kind))))
        return transform(sorted_spans, lambda span: span.dropFields("rank"))

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    detections = texts.withColumn(
        "spans", bind_once(array(*map(text.rlike, prefilters)), collect_spans)
    )
    return detections.select(
        "doc_id", "spans", _redact(text, col("spans")).alias("redacted")
    )


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return the spans for one recognizer, or null if its pattern does not match.

    Spark does not return match offsets, so they are derived from the lengths of the matches and of
    the gaps between them.
    """

    def build_valid_spans(matches: Column, gaps: Column, end_offsets: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            fields = struct(
                (end_offsets[i] - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end_offsets[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.valid(match), fields)

        threshold = 0.0 if recognizer.certain else min_score
        return F.filter(
            transform(matches, build_span), lambda span: span["score"] >= threshold
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return bind_once(
            prefix_scan(segment_lengths, operator.add),
            lambda end_offsets: build_valid_spans(matches, gaps, end_offsets),
        )

    def locate_spans_if_matched(matches: Column) -> Column:
        split_text = split(text, recognizer.pattern)
        return when(
            size(matches) > 0,
            bind_once(split_text, lambda gaps: locate_spans(matches, gaps)),
        )

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_spans_if_matched
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    window_size = _CONTEXT_CHARS
    context = concat_ws(
        " ",
        substring(text_before, -window_size, window_size),
        substring(text_after, 1, window_size),
    )
    score = lit(recognizer.score)
    for context_words, adjustment in (
        (recognizer.supporting, _SUPPORT),
        (recognizer.doubting, -_DOUBT),
    ):
        if context_words:
            has_context_word = context.rlike(
                rf"(?i)(?<![a-z])(?:{'|'.join(context_words)})(?![a-z])"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)


def _redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``<email>``."""

    def rebuild_text(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end, start = max_ends[i], span["start"]
            gap_chars = transform(
                sequence(previous_end, start - 1), lambda index: characters[index]
            )
            tag = concat(lit("<"), span["kind"], lit(">"))
            return concat_ws(
                "",
                when(previous_end < start, gap_chars),
                when(previous_end <= start, tag),
            )

        trailing_text = substr(text, element_at(max_ends, -1) + 1)
        return concat_ws("", transform(spans, build_segment), trailing_text)

    running_max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    # Use a character array: indexing is O(1), whereas substring scans from the start of the text.
    redacted = bind_once(
        split(text, ""),
        lambda characters: bind_once(
            running_max_ends, lambda max_ends: rebuild_text(characters, max_ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
