import random
import re

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tallyframe.llm.licenses.rules import RULES, Rule
from tallyframe.llm.licenses.scan import scan_licenses
from tests.compare import get_physical_plan
from tests.llm import plain
from tests.llm.samples import DOCS_SCHEMA, random_texts


@pytest.fixture(scope="module")
def examples() -> list[tuple[Rule, str]]:
    """Generate a few matching phrases for each rule."""
    samples = []
    for rule in RULES:

        @settings(
            max_examples=5, derandomize=True, phases=[Phase.generate], deadline=None
        )
        @given(st.just(rule), st.from_regex(rule.pattern, fullmatch=True))
        def collect_sample(drawn_rule, phrase):
            samples.append((drawn_rule, phrase))

        collect_sample()
    return samples


def reference_scan(text: str, rules) -> list[tuple[int, int, str]]:
    """Apply every rule to the text and resolve overlaps by comparing all pairs of detections."""
    normalized = " ".join(plain.tokenize_normalized(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]

    def contains(a, b):
        if a[:2] == b[:2]:
            return (-a[2].priority, a[3]) < (-b[2].priority, b[3])
        return a[0] <= b[0] and b[1] <= a[1]

    def overlaps_with_higher_priority(a, b):
        return a[0] < b[1] and b[0] < a[1] and a[2].priority > b[2].priority

    for suppresses in (contains, overlaps_with_higher_priority):
        detections = [
            b for b in detections if not any(suppresses(a, b) for a in detections)
        ]
    return sorted((start, end, rule.label) for start, end, rule, _ in detections)


def assert_scan_matches_reference(table, texts, rules):
    for row in scan_licenses(table("text string", texts), rules=rules).collect():
        assert [match[:3] for match in row.licenses] == reference_scan(
            row.text, rules
        ), row.text


def test_every_match_is_normalized_and_contains_rule_keyword(examples):
    assert len(set(RULES)) == len(RULES) > 250
    for rule, phrase in examples:
        assert (
            " ".join(plain.tokenize_normalized(phrase)) == phrase
            and rule.keyword in phrase.split()
        )


def test_prefilter_has_no_false_negatives(table, examples):
    phrases = [f"{phrase}. " for _, phrase in examples]
    random.Random(1).shuffle(phrases)
    texts = ["".join(phrases[i : i + 6]) for i in range(0, len(phrases), 6)]
    assert_scan_matches_reference(table, texts, RULES)


def test_overlaps_are_resolved_by_containment_then_priority(table):
    patterns = ["a b", "b c", "a b c", "c a", "c", "b c", "(?:b )+a", "c c a a"]
    rules = [
        Rule(f"r{i}", pattern[-1], pattern, i % 3, 0.5)
        for i, pattern in enumerate(patterns)
    ]
    assert_scan_matches_reference(
        table, random_texts(["a ", "B-", "c\n", "é "], 300, 25), rules
    )


def test_detects_common_license_notices(table):
    cases = {
        "GNU General Public License, version 3.": (["gpl-3.0"], ["gpl"]),
        "the GNU Lesser General Public License v2.1 or later": (
            ["lgpl-2.1-or-later"],
            [],
        ),
        "SPDX-License-Identifier: MIT-0": (["mit-0"], []),
        "CC BY-NC 4.0. All rights reserved.": (
            ["cc-by-nc-4.0", "all-rights-reserved"],
            ["cc-by"],
        ),
        "https://creativecommons.org/licenses/by-sa/4.0/": (["cc-by-sa-4.0"], []),
        "MIT\nLicense": (["mit"], ["mit"]),
        "submit license, mit licenseé, acc by": ([], []),
    }
    for row in scan_licenses(table("text string", cases)).collect():
        labels = tuple(
            [match.label for match in matches]
            for matches in (row.licenses, row.base_matches)
        )
        assert labels == cases[row.text]
        assert row.score == max((match.score for match in row.licenses), default=0)


def test_edge_case_rows_and_column_name_collisions(spark, table):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (1, "", "x"),
        (2, "the MIT license " * 20_000, "x"),
    ]
    result = scan_licenses(table(f"{DOCS_SCHEMA}, score string", rows)).collect()
    summary = [(row.n_words, len(row.licenses), row.score) for row in result]
    assert summary == [(0, 0, 0)] * 3 + [(60_000, 20_000, 0.7)]
    empty_df = scan_licenses(spark.range(0).selectExpr("string(id) AS text"))
    assert empty_df.collect() == [] and not re.search(
        "Python|Exchange", get_physical_plan(empty_df)
    )
