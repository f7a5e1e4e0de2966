"""Tests for license detection rules, keyword prefiltering and overlap suppression."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.llm import jobs, licenses
from fleetlens.llm.license_rules import LICENSE_RULES, LicenseRule
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id

LICENSE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "Released under the MIT\nLicense.": ["mit"],
    "Er kam mit dem Zug und blieb.": [],
    "GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version": ["gpl-2.0-or-later"],
    "dual: GPLv3 or BSD-3-Clause": ["bsd-3-clause", "gpl-3.0"],
    "CC BY-NC-SA 4.0, photos CC BY": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2021. Tous droits réservés.": ["copyright", "reserved"],
    "acc by, all rights reservedly": [],
}
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_notices_get_most_specific_labels(documents):
    rows = collect_by_doc_id(licenses.scan_licenses(documents(list(LICENSE_NOTICES))))
    assert {row.text: row.licenses for row in rows} == LICENSE_NOTICES
    assert all(0 < row.score <= 1 if row.licenses else row.score == 0 for row in rows)


def test_overlaps_are_resolved_by_priority_then_containment_then_rule_order(documents):
    rules = [
        LicenseRule("inner", ("b",), "b c", 1, 0.5),
        LicenseRule("outer", ("b",), "a b c", 1, 0.6),
        LicenseRule("twin", ("b",), "a b c", 1, 0.6),
        LicenseRule("crossing", ("d",), "c d", 1, 0.7),
        LicenseRule("weak", ("e",), "d e f", 0, 0.9),
        LicenseRule("clear", ("f",), "f", 0, 0.1),
    ]
    row = licenses.scan_licenses(documents(["A b, c d e f"]), rules).first()
    assert (row.licenses, row.score) == (["clear", "crossing", "outer"], 0.7)
    suppressed = [
        (match.label, match.first_word, match.end_word)
        for match in row.detections
        if match.suppressed
    ]
    assert suppressed == [("twin", 0, 3), ("inner", 1, 3), ("weak", 3, 6)]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(LICENSE_RULES) > 200
    for rule in LICENSE_RULES:

        @settings(
            max_examples=12,
            deadline=None,
            derandomize=True,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(rule.keywords) & set(match.split(" ")), rule

        assert_contains_keyword()


def test_license_report_counts_all_base_phrases(spark, documents, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_NOTICES,
        "écc by CC_BY cc by ALL\x00rights\x7freserved cc by cc by",
    ]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts, collect_by_doc_id(jobs.license_report(spark, str(tmp_path))), strict=True
    ):
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowercased)
        ngrams = [
            (pos, " ".join(words[pos : pos + n]))
            for pos in range(len(words))
            for n in (2, 3)
        ]
        label_by_pos = {
            pos: LICENSE_PHRASES[ngram]
            for pos, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        assert (row.n_words, row.n_base) == (len(words), len(label_by_pos))
        assert row.first_word == min(label_by_pos, default=None)
        assert row.last_word == max(label_by_pos, default=None)
        assert row.base_labels == ",".join(sorted({*label_by_pos.values()}))
        assert row.labels == ",".join(
            sorted({*label_by_pos.values(), *LICENSE_NOTICES.get(text, ())})
        )
