"""Sentence patterns for license detection, and rules that map sentence sequences to licenses.

Patterns are matched against normalized sentences: lowercase letters and digits separated by single
spaces, with "licence" rewritten to "license" and "v2" to "version 2".
"""

from typing import NamedTuple

# Sentences that contain none of these stems are considered unrelated to licensing and skipped.
LEGAL_STEMS = (
    "available under",
    "copyright",
    "creative commons",
    "damages",
    "distribut",
    "endorse",
    "licen",
    "mentioning",
    "permission",
    "public domain",
    "published under",
    "released under",
    "rights reserved",
    "warrant",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Identifier for a legal sentence that matches no pattern.
UNKNOWN = "Unknown"


class LicenseRule(NamedTuple):
    """A license identified by consecutive ``sentences``. A trailing ``?`` marks one as optional."""

    license: str
    category: str
    sentences: str


# Matches a grant phrase such as "licensed under". The license name follows within a few words.
_GRANT_PATTERN = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"\b(?:(?:available|distributed|licensed|provided|published|released) under"
    r"|modify it under the terms of|subject to the terms of|governed by|spdx license identifier)"
)
_GNU_FAMILIES = {
    "AGPL": ("agpl|affero general public license", "copyleft", ("3.0",)),
    "LGPL": (
        "lgpl|(?:lesser|library) general public license",
        "weak_copyleft",
        ("2.1", "3.0"),
    ),
    "GPL": (
        "(?<!affero )(?<!lesser )(?<!library )(?:gpl|general public license)",
        "copyleft",
        ("2.0", "3.0"),
    ),
}
_GNU_VERSION_PREFIX = "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?(?: version)? "
_CREATIVE_COMMONS_TERMS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": r"nd|no ?deriv\w*",
}
_CREATIVE_COMMONS_VARIANTS = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}


def _build_grant_pattern(name_pattern: str) -> str:
    return rf"(?:{_GRANT_PATTERN}(?: \w+){{0,12}}?|^license) (?:{name_pattern})\b"


def _build_version_pattern(number: str) -> str:
    major, minor = number.split(".")
    return f"{major}(?: 0|(?! [0-9]))" if minor == "0" else f"{major} {minor}"


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map SPDX ids to (category, name pattern) for licenses that a single sentence can grant."""
    licenses = {
        "Apache-2.0": (
            "permissive",
            "apache(?: software)?(?: license)?(?: version)? 2",
        ),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD-3-Clause": (
            "permissive",
            "bsd 3 clause|(?:3 clause|modified|new|revised) bsd",
        ),
        "BSL-1.0": ("permissive", "bsl 1 0|boost software license"),
        "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
        "EPL-1.0": ("weak_copyleft", "(?:epl|eclipse public license)(?: version)? 1"),
        "EPL-2.0": ("weak_copyleft", "(?:epl|eclipse public license)(?: version)? 2"),
        "GFDL": ("copyleft", "gfdl|free documentation license"),
        "ISC": ("permissive", "isc"),
        "MIT": ("permissive", "mit"),
        "MPL-2.0": ("weak_copyleft", "(?:mpl|mozilla public license)(?: version)? 2"),
        "Unlicense": ("public_domain", "unlicense"),
        "Zlib": ("permissive", "zlib"),
    }
    for family, (name_pattern, category, versions) in _GNU_FAMILIES.items():
        for version in versions:
            pattern = f"(?:{name_pattern}){_GNU_VERSION_PREFIX}{_build_version_pattern(version)}"
            licenses[f"{family}-{version}"] = category, pattern
        known_versions = "|".join(map(_build_version_pattern, versions))
        licenses[family] = (
            category,
            f"(?:{name_pattern})(?!{_GNU_VERSION_PREFIX}(?:{known_versions}))",
        )
    for terms, category in _CREATIVE_COMMONS_VARIANTS.items():
        family = "-".join(["CC-BY", *terms])
        name_pattern = "(?:cc by|creative commons (?:attribution|by))"
        name_pattern += "".join(
            f" (?:{_CREATIVE_COMMONS_TERMS[term]})" for term in terms
        )
        for version in ("3.0", "4.0"):
            licenses[f"{family}-{version}"] = (
                category,
                f"{name_pattern} {_build_version_pattern(version)}",
            )
        licenses[family] = (
            category,
            rf"{name_pattern}\b(?! (?:[34]|{'|'.join(_CREATIVE_COMMONS_TERMS.values())})\b)",
        )
    return licenses


_NAMED_LICENSES = _build_named_licenses()

# A sentence is tagged with the identifier of every pattern it matches, in this order.
SENTENCE_PATTERNS = {
    **{
        f"Under-{name}": _build_grant_pattern(pattern)
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "OrLater": r"(?:gpl|general public license)\b.{0,120}\bor (?:at your option )?(?:any )?later\b",
    "ApacheTitle": "^apache license version 2 0 january 2004",
    "GplTitle2": "^gnu general public license version 2 june 1991",
    "GplTitle3": "^gnu general public license version 3 29 june 2007",
    "Copyright": r"\bcopyright (?:c )?[0-9]{4}\b",
    "RightsReserved": r"\ball rights reserved\b",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose"
    " with or without fee is hereby granted provided",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdverts": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "UnlicenseGrant": "free and unencumbered software released into the public domain",
    "Dedication": r"\bthis \w+ (?:is|has been) (?:dedicated to|in|placed in) the public domain",
    "AsIs": r"\b(?:provided|distributed)\b.{0,80}\bas is\b",
    "NoWarranty": "distributed in the hope that it will be useful",
    "NoLiability": r"in no event shall\b.{0,120}\bbe liable",
}

# Reported only if no other license is found, since many open licenses start with this phrase.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# In order of precedence: each rule consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdverts BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs"),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs NoLiability?"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs NoLiability?"),
    LicenseRule("ISC", "permissive", "IscGrant AsIs NoLiability?"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
    LicenseRule("Apache-2.0", "permissive", "ApacheTitle"),
    LicenseRule("GPL-2.0", "copyleft", "GplTitle2"),
    LicenseRule("GPL-3.0", "copyleft", "GplTitle3"),
    *(
        LicenseRule(
            f"{family}-{version}-or-later",
            category,
            f"Under-{family}-{version} OrLater",
        )
        for family, (_, category, versions) in _GNU_FAMILIES.items()
        for version in versions
    ),
    *(
        LicenseRule(name, category, f"Under-{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "Dedication"),
    LicenseRule(ALL_RIGHTS_RESERVED, "proprietary", "Copyright? RightsReserved"),
)
