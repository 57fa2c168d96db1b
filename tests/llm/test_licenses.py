import random
import re

from starmill.llm import queries
from starmill.llm.license_rules import RULES, Priority, Rule
from starmill.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    alphanumeric_words,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

# Synthetic test data; these statements do not license anything in this repository.
LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "the GNU General Public License as published by the Free Software Foundation; either\n"
    " * version 2 of the License, or (at your option) any later version": [
        "gpl-2.0-or-later"
    ],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Either GPLv3 or MPL 2.0": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "for any purpose with or without fee is hereby granted, provided that": ["isc"],
    "for any purpose with or without fee is hereby granted.": ["0bsd"],
    "Copyright (c) 2024 Nobody. All rights reserved.": ["copyright", "proprietary"],
    "TOUS DROITS RÉSERVÉS": ["proprietary"],
    "It is licensed under terms of our own.": ["unknown"],
    "Er kam mit dem Zug, to submit licenses to the general public.": [],
}


def brute_force(text: str) -> list[tuple]:
    """Apply every rule without the keyword prefilter and resolve overlaps pairwise."""
    normalized = " ".join(alphanumeric_words(text))
    detections = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            i,
            *rule[:2],
        )
        for i, rule in enumerate(RULES)
        for match in PATTERNS[i].finditer(normalized)
    )

    def suppresses(a, b) -> bool:
        span_a = set(range(a[0], a[1] + 1))
        span_b = set(range(b[0], b[1] + 1))
        wins_tie = span_a > span_b or (span_a == span_b and a[2] < b[2])
        return bool(span_a & span_b) and (a[3] > b[3] or (a[3] == b[3] and wins_tie))

    return [
        (*hit, any(suppresses(other, hit) for other in detections))
        for hit in detections
    ]


PATTERNS = [re.compile(rule.regex) for rule in RULES]


def generate_matching_text(rule: Rule, rng: random.Random) -> str:
    """Generate text matching a rule by randomly expanding its regex groups, innermost first."""
    text = (
        rule.pattern.replace(" ~", "")
        .replace("(?! [1-9](?![^ ]))", "")
        .replace("[^ ]+", "any")
    )
    text = re.sub(r"\{1,\d\}", "", text.replace("[0-9]{2}", "24"))
    text = re.sub(r"\[(\w+)\]", lambda match: rng.choice(match[1]), text)
    while group := re.search(r"\(\?:([^()]*)\)(\??)", text):
        choice = rng.choice(group[1].split("|") + [""] * len(group[2]))
        text = text[: group.start()] + choice + text[group.end() :]
    return re.sub(
        r"(.)\?", lambda match: rng.choice(["", match[1]]), rng.choice(text.split("|"))
    )


def test_rule_matches_contain_rule_keyword():
    rng = random.Random(0)
    for rule, pattern in zip(RULES, PATTERNS):
        for text in {generate_matching_text(rule, rng) for _ in range(20)}:
            assert pattern.search(text) and rule.keyword in text.split(), (rule, text)


def test_assigns_most_specific_license_labels(spark):
    result_df = scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS))).select(
        "text", "licenses"
    )
    assert dict(result_df.collect()) == LICENSE_STATEMENTS


def test_detections_match_brute_force_for_all_rules(spark):
    rng = random.Random(1)
    phrases = [generate_matching_text(rule, rng) for rule in RULES] + list(
        LICENSE_STATEMENTS
    )
    texts = [f"{phrase.upper()}, {rng.choice(phrases)}\n{phrase}" for phrase in phrases]
    result = scan_licenses(documents(spark, enumerate(texts))).sort("doc_id").collect()
    assert [row.detections for row in result] == list(map(brute_force, texts))


def test_priority_takes_precedence_over_containment(spark):
    rules = [
        Rule(Priority.TEXT, "telling", "b", "b"),
        Rule(Priority.NAME, "around", "a", "a b c"),
        Rule(Priority.NAME, "left", "x", "x y"),
        Rule(Priority.NAME, "same", "x", "x ~ y"),
        Rule(Priority.NAME, "right", "z", "y z"),
        Rule(Priority.NAME, "inside", "z", "z"),
    ]
    (row,) = scan_licenses(documents(spark, [(1, "a b c x y z")]), rules).collect()
    assert (row.licenses, row.score) == (["left", "right", "telling"], 0.95)


def test_report_handles_edge_cases_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "mit licenses, MİT license, Éapache license")]
    rows += [(None, "The GNU Lesser General-Public\nLicense, MIT_license")] * 2
    rows += [(4, prose(1, 200_000, letters="hkou") + " apache license" * 20_000)]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.license_findings(spark, str(tmp_path))
    assert_same_rows(
        report_df,
        [
            (1, 0, 0, None, None, "", "", 0.0),
            (2, 0, 0, None, None, "", "", 0.0),
            (3, 6, 0, None, None, "", "", 0.0),
            *[(None, 8, 2, 3, 6, "gpl,mit", "gpl,lgpl,mit", 0.6)] * 2,
            (4, 240_000, 20_000, 200_000, 239_998, "apache", "apache", 0.6),
        ],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report_df))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    corpus_df = with_clashing_columns(
        documents(spark, [(1, "mit license")]), "score", "rule"
    )
    result = scan_licenses(corpus_df).collect()
    assert (result[0].score, result[0].rule) == (0.6, "mine")
    assert_clashing_columns_preserved(result)
    assert scan_licenses(corpus_df.limit(0)).collect() == []
