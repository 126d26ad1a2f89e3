"""Tests for license detection on common notices. The copyright holders are fictional."""

from tallyhouse.llm.license_rules import RULES, SENTENCE_PATTERNS
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.made_up_corpus import collect_by_doc_id, make_documents_df, generate_text

BSD = [
    "Copyright (c) 2020 Nobody Example. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n *    copyright notice.",
    "3. The names of its contributors may not be used to endorse or promote products derived from"
    " this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = (
    "This is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
    "General Public License as published by the Free Software Foundation; either version {} of the"
    " License, or (at your option) any later version."
)


def scan(spark, texts) -> list:
    results = collect_by_doc_id(scan_licenses(make_documents_df(spark, list(texts))))
    return [results[i] for i in range(len(results))]


def test_detects_licenses_in_notices(spark):
    cases = {
        MIT: ["MIT"],
        f"{generate_text(5_000, 1)}\nReleased under the MIT Licence.\n{generate_text(20, 2)}": [
            "MIT"
        ],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "// SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "License: GPLv2+": ["GPL-2.0-or-later"],
        "Distributed under the GPL.": ["GPL"],
        GNU.format("", 3): ["GPL-3.0-or-later"],
        GNU.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Enjoy!": [
            "MPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Available under Creative Commons Attribution-NonCommercial-ShareAlike.": [
            "CC-BY-NC-SA"
        ],
        "All rights reserved.": ["All-Rights-Reserved"],
        "This file is not licensed under the MIT License.": [],
        "We compared the MIT License with the GPL.": [],
    }
    assert dict(zip(cases, (row.licenses for row in scan(spark, cases)))) == cases


def test_sentence_sequence_determines_license(spark):
    extra_clause = "4. Redistribution for military use is not permitted."
    variants = [BSD, BSD[:4] + BSD[5:], [*BSD[1:5], extra_clause, BSD[5]], BSD[:0:-1]]
    results = scan(spark, ("\n * ".join(variant) for variant in variants))
    assert [(row.licenses, row.category, row.n_unknown) for row in results] == [
        (["BSD-3-Clause"], "permissive", 0),
        (["BSD-2-Clause"], "permissive", 0),
        ([], "unknown", 1),
        ([], "unknown", 0),
    ]


def test_most_restrictive_license_determines_category(spark):
    notice = "Code released under the MIT License. Text licensed under CC BY-SA 3.0."
    (result,) = scan(spark, [notice])
    assert (result.licenses, result.category) == (["MIT", "CC-BY-SA-3.0"], "copyleft")


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)
