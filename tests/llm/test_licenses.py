"""Test license rules, keyword prefiltering and overlap resolution."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallymill.llm import reports
from tallymill.llm.license_rules import NAME, RULES, parse_rules
from tallymill.llm.licenses import scan_licenses
from tests.llm.samples import ASCII_LOWERCASE_TABLE

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# These statements are synthetic test data and do not grant any license.
STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License version 3": ["agpl-3"],
    "SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only": ["bsd-3-clause", "gpl-2"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Not licensed under the MIT License. All rights reserved.": ["all-rights-reserved"],
    "Copyright (c) 2020. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Permission is hereby granted,\n * free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Er kam mit dem Zug. Submit license plates; GPL-compatible.": [],
    "Not available under the terms of the GPL.": [],
    "No longer distributed under the terms and conditions of the GNU GPL v2.": [],
    "The film took some artistic license.": [],
    "Released under the Artistic License.": ["artistic"],
}


def test_assigns_most_specific_labels(table):
    scanned = scan_licenses(
        table("text string", [(text,) for text in STATEMENTS])
    ).collect()
    assert {row.text: row.labels for row in scanned} == STATEMENTS
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in scanned
    )


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    for rule in RULES:
        pattern = rule.pattern.replace("[^ ]+", "word")
        assert set(rule.keywords) & set(
            data.draw(st.from_regex(pattern, fullmatch=True)).split()
        )


def test_prefiltered_detections_match_full_scan(table, documents):
    texts = [*STATEMENTS, " ".join(STATEMENTS)]
    texts += [
        row["text"] for row in documents.values() if 0 < len(row["text"] or "") < 600
    ]
    for row in scan_licenses(
        table("text string", [(text,) for text in texts])
    ).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            row.text.translate(ASCII_LOWERCASE_TABLE),
        )
        normalized = f" {' '.join(words)} "
        expected = {
            (rule_index, normalized.count(" ", 0, match.start()), match[0].count(" "))
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
        }
        assert {(d.rule, d.first_word, d.n_words) for d in row.detections} == expected


def test_handles_spans_ties_duplicate_rows_and_column_collisions(table):
    rules = parse_rules(NAME, "first b a b\nsecond b a b\ninner b b\noverlapping c b c")
    docs = table("text string, labels int", [("é😀 (A,  b) c", 1)] * 2 + [(None, None)])
    first, duplicate, empty = scan_licenses(docs, rules).collect()
    assert first == duplicate and first.labels == ["first", "overlapping"]
    text, hits = first.text, first.detections
    assert [
        (d.label, d.first_word, text[d.start :][: d.length], d.suppressed) for d in hits
    ] == [
        ("first", 1, "A,  b", False),
        ("second", 1, "A,  b", True),
        ("inner", 2, "b", True),
        ("overlapping", 2, "b) c", False),
    ]
    assert (empty.n_words, empty.detections, empty.labels, empty.score) == (
        0,
        [],
        [],
        0,
    )


def test_report_finds_every_base_phrase(spark, corpus_dir, documents):
    rows = reports.license_labels(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        text = (documents[row.doc_id]["text"] or "").translate(ASCII_LOWERCASE_TABLE)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        hits = {
            start: label
            for label, phrase in zip(PHRASES, map(str.split, PHRASES.values()))
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        bounds = (min(hits, default=None), max(hits, default=None))
        labels = set(hits.values())
        assert row[1:6] == (len(words), len(hits), *bounds, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(","))
