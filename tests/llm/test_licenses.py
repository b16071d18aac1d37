"""Test license detection against a reference that runs every rule without prefiltering and compares detections pairwise."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tablework.llm.license_rules import RULES, Rule
from tablework.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import executed_plan, table
from tests.support.tables import assert_rows

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "GPL-2.0-or-later WITH Classpath-exception": [
        "classpath-exception-2.0",
        "gpl-2.0-or-later",
    ],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU AFFERO GENERAL PUBLIC LICENSE": ["agpl"],
    "the GNU General Public License as published by\n# the Free Software Foundation; either version 3 of the License, "
    "or\n# (at your option) any later version. You should have received a copy of the GNU General Public License": [
        "gpl-3.0-or-later"
    ],
    "This is not licensed under the GNU General Public License v3, but the ISC license.": [
        "isc"
    ],
    "A GPL-compatible BSD 3-Clause License": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike 4.0, or CC BY": ["cc-by", "cc-by-sa-4.0"],
    "© 2020. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "Submit license forms, take some artistic license, run Apache 2.0 and say MIT Licenseé": [],
    "The photo is not in the public domain.": [],
}


def to_python_pattern(rule):
    """Split lookbehind alternatives into separate lookbehinds, since Python requires each to be fixed-width."""

    def split_lookbehind(match):
        return (
            "(?:"
            + "|".join(f"(?<={alternative})" for alternative in match[1].split("|"))
            + ")"
        )

    return re.sub(r"\(\?<=([^()]*)\)", split_lookbehind, rule.pattern)


def reference_scan(text, rules):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    normalized = f" {' '.join(words)} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{to_python_pattern(rule)})(?= )", normalized)
    ]

    def subsumes(outer, inner):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        detection
        for detection in detections
        if not any(subsumes(other, detection) for other in detections)
    ]
    retained = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] < a[1] and a[0] < b[1] for b in outermost)
    ]
    labelled_rules = [
        rules[rule_index] for *_, rule_index in retained if rules[rule_index].label
    ]
    return (
        len(words),
        [
            (*detection, detection in retained)
            for detection in sorted(detections, key=lambda d: (d[0], -d[1], d[2]))
        ],
        sorted({rule.label for rule in labelled_rules}),
        max((rule.confidence for rule in labelled_rules), default=0.0),
    )


def assert_matches_reference_scan(spark, texts, rules):
    rows = scan_licenses(table(spark, list(enumerate(texts))), rules).collect()
    assert len(rows) == len(texts)
    for row in rows:
        detections = [(d.start, d.end, d.rule, d.is_kept) for d in row.detections]
        assert (row.n_words, detections, row.labels, row.score) == reference_scan(
            texts[row.doc_id], rules
        )
    return rows


def test_assigns_expected_labels_to_notices(spark):
    rows = assert_matches_reference_scan(spark, list(NOTICES), RULES)
    assert {list(NOTICES)[row.doc_id]: row.labels for row in rows} == NOTICES


def test_every_rule_matches_and_prefilters_drop_no_matches(spark):
    samples = []
    for rule in RULES:
        sample_pattern = re.sub(r"\(\?<?=", "(?:", rule.pattern).replace(
            "[^ ]", "[a-z]"
        )

        @settings(
            max_examples=6,
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(re.sub(r"\(\?![^()]*\)", "", sample_pattern), fullmatch=True)
        )
        def collect_samples(sample):
            samples.append(sample)

        collect_samples()
    rows = assert_matches_reference_scan(spark, samples, RULES)
    assert {d.rule for row in rows for d in row.detections} == set(range(len(RULES)))


def test_resolves_containment_ties_and_priority(spark):
    patterns = [
        "b c",
        "a b",
        "a b",
        "c (?:a )+b",
        "a",
        "c a",
        "b b b",
        "d a b c",
        "c d(?: d)*",
    ]
    rules = [
        Rule(None if n == 7 else f"r{n}", (pattern[0],), pattern, n / 10)
        for n, pattern in enumerate(patterns)
    ]
    rng = random.Random(0)
    assert_matches_reference_scan(
        spark,
        [" ".join(rng.choices("aAbbcd", k=rng.randrange(60))) for _ in range(300)],
        rules,
    )


def test_handles_long_text_with_many_detections(spark):
    row = scan_licenses(
        table(spark, [(1, "é GNU General Public License; " * 30_000)])
    ).first()
    assert (row.n_words, len(row.detections), row.labels) == (150_000, 60_000, ["gpl"])
    assert [(d.start, d.is_kept) for d in row.detections[-2:]] == [
        (149_996, True),
        (149_997, False),
    ]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "MIT license"),
        (None, "MIT license"),
        (4, "MİT license"),
    ]
    expected = [
        *((n, 0, [], 0.0) for n in (1, 2, 3)),
        *[(None, 2, ["mit"], 0.7)] * 2,
        (4, 2, [], 0.0),
    ]
    result_df = scan_licenses(table(spark, rows))
    assert_rows(result_df.drop("detections"), expected)
    assert not re.search("Exchange|Python|Arrow", executed_plan(result_df))
    assert scan_licenses(table(spark, [])).collect() == []
