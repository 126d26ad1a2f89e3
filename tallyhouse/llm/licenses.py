"""License detection using sentence matching.

Each text is split into sentences. Sentences containing a legal keyword are normalized and mapped to
the identifiers of the patterns they match. Ordered rules then map the sequence of identifiers to
licenses. See German et al., "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010).

A passing mention of a license matches no pattern, and an unrecognized clause in the middle of a
license prevents its rule from matching. Both are counted as unknown sentences rather than assigned
a license. The scan requires no shuffle.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from tallyhouse.functions.labels import decode_label
from tallyhouse.llm.expressions import bind_once, text_or_empty
from tallyhouse.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)

# Sentence-ending punctuation (except in "v. 2.0"), or a line that is blank or only comment markers.
_SENTENCE_BREAK_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/;-]*+\n"

# (pattern, replacement) pairs, applied in order to a lowercased sentence.
_NORMALIZATION_RULES = (
    (r"(?<=[0-9])\+", " or later"),
    (r"[^\p{L}0-9]+", " "),
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v ?(?=[0-9])", " version "),
    (" +", " "),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared in each text. Returns ``doc_id`` and:

    - ``licenses``: distinct license names (SPDX identifiers where available) in text order;
    - ``category``: the category of the most restrictive license, ``unknown`` if there are legal
      sentences but no rule matches, and ``none`` otherwise;
    - ``sentences``: the sequence of sentence identifiers;
    - ``n_unknown``: the number of legal sentences that match no pattern.

    Rows are processed independently, including those with null or duplicate ids. A null text is
    treated as empty, and long texts are not truncated. Other columns are ignored, and empty input
    gives an empty result.
    """
    sentences = col("sentences")
    licenses = col("licenses")
    classified = docs.select(
        "doc_id",
        bind_once(lower(text_or_empty()), _classify_legal_sentences).alias("sentences"),
    )
    matched = classified.withColumns(
        {
            "licenses": when(size(sentences) > 0, _apply_rules(sentences)).otherwise(
                array()
            ),
            "n_unknown": size(F.filter(sentences, lambda name: name == UNKNOWN)).cast(
                "bigint"
            ),
        }
    )
    category_ranks = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    max_rank = array_max(
        transform(licenses, lambda name: decode_label(name, category_ranks))
    )
    category = (
        when(size(licenses) > 0, lit(list(CATEGORIES))[max_rank])
        .when(size(sentences) > 0, "unknown")
        .otherwise("none")
    )
    return matched.select(
        "doc_id", licenses, category.alias("category"), sentences, "n_unknown"
    )


def _classify_legal_sentences(text: Column) -> Column:
    """Return the identifiers of the legal sentences in a lowercased text, in order."""
    legal_sentences = F.filter(split(text, _SENTENCE_BREAK_PATTERN), _has_legal_stem)
    sentence_ids = flatten(
        transform(transform(legal_sentences, _normalize_sentence), _match_sentence_ids)
    )
    return when(_has_legal_stem(text), sentence_ids).otherwise(array())


def _has_legal_stem(text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, LEGAL_STEMS))


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _match_sentence_ids(sentence: Column) -> Column:
    match_exprs = (
        when(sentence.rlike(pattern), name)
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    return bind_once(
        array_compact(array(*match_exprs)),
        lambda ids: when(size(ids) > 0, ids).otherwise(lit([UNKNOWN])),
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Extract licenses by rewriting ``<identifier>`` sequences to ``[license]``, rule by rule."""
    rules = array(
        *(
            array(lit(_build_rule_pattern(rule)), lit(f"[{rule.license}]"))
            for rule in RULES
        )
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(
        rules, sequence, lambda acc, rule: regexp_replace(acc, rule[0], rule[1])
    )
    return bind_once(
        array_distinct(regexp_extract_all(rewritten, lit(r"\[(.+?)\]"))),
        lambda licenses: when(
            size(licenses) > 1, array_remove(licenses, ALL_RIGHTS_RESERVED)
        ).otherwise(licenses),
    )


def _build_rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{re.escape(name)}>){quantifier}"
        for name, quantifier in re.findall(r"([^ ?]+)(\??)", rule.sentences)
    )
