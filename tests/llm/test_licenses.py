"""Test licence rules on well-known notices and the keyword prefilter against a brute-force scan."""

import re

import pytest

from clinicstar.llm.license_rules import RULES
from clinicstar.llm.licenses import Detection, resolve_overlaps, scan_licenses
from clinicstar.llm.queries import BASE_PHRASES, license_report
from tests.llm.corpus import (
    ALPHANUMERIC_WORD,
    make_documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2"],
    "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": ["apache-2", "bsd-3-clause"],
    "SPDX-License-Identifier: Homemade-1": ["unknown-license"],
    "under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public Licence v3": ["agpl-3"],
    "the GNU Lesser General Public License": ["lgpl"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-ShareAlike licence": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Copyright (c) 2021 Somebody. Tous droits réservés.": [
        "copyright",
        "all-rights-reserved",
    ],
    "This code is not licensed under the GPL but under the ISC license.": ["isc"],
    "She lost her driver's license plate at MIT; submit license forms there.": [],
}


def brute_force_detections(text: str) -> list[Detection]:
    normalised = f" {' '.join(tokenize(text, ALPHANUMERIC_WORD))} "
    detections = []
    for rule in RULES:
        for match in re.finditer(f" (?=({rule.pattern}) )", normalised):
            start = normalised.count(" ", 0, match.start())
            end = start + len(match[1].split())
            detections.append(Detection(rule.label, start, end, rule.confidence))
    return resolve_overlaps(detections)


def test_notices_get_their_most_specific_label(spark):
    scanned = scan_licenses(make_documents(spark, enumerate(NOTICES)))
    actual = dict(collect_rows(scanned, "text", "detections"))
    assert {
        text: [d.label for d in detections] for text, detections in actual.items()
    } == NOTICES
    assert all(
        list(map(tuple, detections)) == brute_force_detections(text)
        for text, detections in actual.items()
    )


def test_every_rule_pattern_requires_its_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        required_text = rule.pattern
        while "(" in required_text:
            required_text = re.sub(r"\([^()]*\)(\?|\{.*?\})?", " ", required_text)
        assert rule.keyword in required_text.split(), rule


def test_overlaps_resolve_by_containment_then_priority_then_rule_order():
    outer = Detection("outer", 0, 5, 0.5)
    inner = Detection("inner", 1, 3, 0.9)
    weak = Detection("weak", 10, 14, 0.5)
    strong = Detection("strong", 13, 16, 0.9)
    earlier = Detection("earlier", 22, 26, 0.7)
    later = Detection("later", 20, 23, 0.7)
    exclusion = Detection("", 30, 34, 1.0)
    suppressed = Detection("silenced", 32, 34, 0.9)
    detections = [inner, outer, weak, strong, earlier, later, exclusion, suppressed]
    assert resolve_overlaps(detections) == [outer, strong, earlier]


def test_license_scan_handles_edge_cases(spark):
    long_text = f"{random_text(1, 100_000)} cc by nc sa, CC-BY-NC; acc by nc, cc by ncx"
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (None, "cc by"),
        (3, "nc"),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "detections"
    )
    scanned = scan_licenses(docs, {"CC BY-NC": "base"})
    actual = collect_rows(
        scanned, "doc_id", "n_words", "phrase_hits.start", "detections.label"
    )
    expected = [
        (i, n, [], []) for i, n in [(1, 0), (2, 0), (None, 2), (None, 2), (3, 1)]
    ]
    expected_long_row = (
        4,
        100_013,
        [100_000, 100_004],
        [d.label for d in brute_force_detections(long_text)],
    )
    assert_same_rows(actual, [*expected, expected_long_row])
    assert scan_licenses(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(docs, {"--": "base"})


def test_license_report_lists_every_base_phrase_in_sample_corpus(spark, medium_dir):
    reports = {row.doc_id: row for row in license_report(spark, medium_dir).collect()}
    for doc in read_parquet_rows(medium_dir, "documents"):
        words, report = tokenize(doc["text"], ALPHANUMERIC_WORD), reports[doc["doc_id"]]
        hits = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        hit_bounds = min(hits, default=None), max(hits, default=None)
        assert report[1:6] == (
            len(words),
            len(hits),
            *hit_bounds,
            ",".join(sorted({*hits.values()})),
        )
        assert set(hits.values()) <= set(report.labels.split(","))
        assert 0 <= report.score <= 1 and (report.score > 0) == bool(report.labels)
