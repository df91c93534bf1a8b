"""Test license scanning against a word-by-word reference search, and overlap resolution."""

from __future__ import annotations

import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from scoremill.llm.licenses import (
    RULE_KINDS,
    WORD_PATTERN,
    LicenseRule,
    scan_licenses,
    load_default_rules,
)
from scoremill.llm.queries import license_labels
from tests.building import get_physical_plan
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, read_sample_texts

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def summarize_license_matches(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (pos, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_detection_matches_reference_search(spark, sample_book, tmp_path):
    edge_cases = [
        None,
        "",
        " _-\n",
        "CC_BY_NC,cc by nc\x00CC\x7fBY\nNC",
        "thunder the MIT license, under the MIT licenses, under the MİT license",
        "cc by nc \U0001f600 é Apache License, Version 2.0 and Apache License Version 20",
        "not released under the MIT License",
        "word " * 100_000 + "cc by nc " * 3000,
    ]
    texts = read_sample_texts(sample_book) | {
        -1 - i: text for i, text in enumerate(edge_cases)
    }
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path))

    assert not re.search("Python|Arrow|Pandas|NestedLoop", get_physical_plan(result))
    rows = result.collect()
    assert {r.doc_id: r[1:6] for r in rows} == {
        i: summarize_license_matches(t) for i, t in texts.items()
    }
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_most_specific_rule_determines_label(spark, tmp_path):
    labels_by_text = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "GNU Lesser General Public License v2.1, or the GPL.": "gpl,lgpl-2.1",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Creative Commons Attribution-ShareAlike": "cc-by-sa",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: Homemade": "other-license",
        "It is not licensed under the GPL. All rights reserved.": "all-rights-reserved",
        "An Apache helicopter flew mit uns.": "",
    }
    documents(spark, enumerate(labels_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = license_labels(spark, str(tmp_path))
    assert_rows_equal(
        result.select("doc_id", "labels"), enumerate(labels_by_text.values())
    )


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    rules = [
        LicenseRule("left", "hint", "a", "a b"),
        LicenseRule("outer", "name", "b", "b c d"),
        LicenseRule("twin", "name", "c", "b c d"),
        LicenseRule("inner", "name", "c", "c"),
        LicenseRule("peer", "name", "d", "d e"),
        LicenseRule("right", "family", "f", "e f"),
        LicenseRule("apart", "hint", "g", "g"),
    ]
    docs = documents(spark, [(None, "a b c d e f g")] * 2)
    (row,) = scan_licenses(docs, rules).collect()
    unsuppressed = [
        (d.label, d.first_word, d.end_word) for d in row.detections if not d.suppressed
    ]
    assert (row.doc_id, row.n_words, len(row.detections)) == (None, 7, 7)
    assert unsuppressed == [("outer", 1, 4), ("peer", 3, 5), ("apart", 6, 7)]
    assert scan_licenses(documents(spark, []), rules).collect() == []


def test_every_rule_match_contains_its_keyword():
    rules = load_default_rules()
    assert len(set(rules)) == len(rules) > 200
    for rule in rules:

        @settings(max_examples=8, deadline=None, database=None, phases=[Phase.generate])
        @given(st.from_regex(rule.pattern.replace(r"\S+", "x"), fullmatch=True))
        def assert_contains_keyword(match: str):
            assert rule.keyword in match.split(" ")

        assert rule.kind in RULE_KINDS
        assert_contains_keyword()
