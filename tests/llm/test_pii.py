"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.pii import detect_pii
from tests.llm import made_up_corpus
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_spans_match_reference_patterns_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"  .-+@_()\n07",
        "a@b.c",
        "x.y",
        "\U0001f600",
        "é",
        "10.0.0.255",
        "1.2.3.256",
    ]
    fragments += [
        "0000000000001.2.3.4",
        "9" * 25,
        CARD,
        "30569309025904",
        "+1 (555) 010-0199",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += ["a@b.c_d@e.f+g@h.i", "+30569309025904", "30569309025904@1.2.3.4.5.6.7.8"]
    data_dir = made_up_corpus.write(tmp_path, documents=list(enumerate(texts)))
    for doc_id, row in collect_by_doc_id(
        queries.personal_data(spark, data_dir)
    ).items():
        expected = reference_spans(texts[doc_id])
        actual = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ]
        assert actual == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_detection_and_scores_depend_on_checksums_and_context(spark):
    key = "0123456789abcdef" * 2
    cases = {
        f"Pay to {IBAN}.": [("iban", 0.8)],
        f"Pay to {IBAN.replace('32', '33')}.": [],
        f"My Visa: {CARD}": [("card", 1.0)],
        f"{CARD}, it said": [("card", 0.65)],
        f"Tracking no. {CARD}": [("card", 0.4)],
        f"Visa {'and so on ' * 5}{CARD}": [("card", 0.65)],
        "Call (555) 010-0199 today": [("local_phone", 0.65)],
        "Sizes 555 010 0199": [],
        "Call +1 (555) 010-0199": [("phone", 1.0)],
        "SSN 123-45-6789 or 666-45-6789": [("ssn", 0.85)],
        "Part 123-45-6789": [],
        f'token = "{key}"': [("secret", 0.55)],
        f"commit {key}": [],
        f"use AKIA{'X' * 16} here": [("access_key", 0.85)],
    }
    results = collect_by_doc_id(detect_pii(make_documents_df(spark, list(cases))))
    scored_spans = [
        [(span.kind, span.score) for span in results[i].spans]
        for i in range(len(cases))
    ]
    assert dict(zip(cases, scored_spans)) == cases


def test_redaction_masks_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "a@b.example": "<email>",
        "\U0001f600 me@1.2.3.4.example,10.0.0.1 é": "\U0001f600 <email>,<ip> é",
        "+30569309025904!": "<phone>!",
        "nothing": "nothing",
    }
    results = collect_by_doc_id(detect_pii(make_documents_df(spark, list(cases))))
    assert [results[i].redacted for i in range(len(cases))] == list(cases.values())


def test_handles_long_repetitive_text_and_many_spans(spark):
    texts = [
        "1 " * 200_000,
        "7" * 300_000 + "@",
        "a@" + "b." * 100_000,
        "é a@b.example " * 20_000,
    ]
    results = collect_by_doc_id(detect_pii(make_documents_df(spark, texts)))
    assert [len(results[i].spans) for i in range(4)] == [0, 0, 1, 20_000]
    assert results[3].redacted == "é <email> " * 20_000
