"""Detect license statements with prioritized signature rules, using only Spark SQL.

Each text is tokenized once, and only rules whose keyword appears in it are evaluated. For most
documents, the tokenizer is therefore the only regex that runs. All processing is row-local, with
no shuffles or Python UDFs.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    lower,
    map_keys,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from starmill.llm.documents import with_struct_fields
from starmill.llm.license_rules import RULES, Rule

# Matches ASCII characters other than digits and lowercase letters.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = (
    "map<string, array<struct<rule: int, priority: int, label: string, regex: string>>>"
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses in ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Words are runs of digits, letters and non-ASCII characters. Each detection holds the zero-based
    ``first`` and ``last`` word index of a match, the ``rule`` index in ``rules``, the rule's
    ``priority`` and ``label``, and a ``suppressed`` flag. A detection is suppressed by any
    overlapping detection of higher priority, or by one of equal priority that contains it. For
    identical spans of equal priority, the earlier rule wins. ``licenses`` holds the sorted distinct
    labels of the unsuppressed detections, and ``score`` is their highest priority divided by 100.

    Null or empty text yields no words, no detections and a score of 0. Each row is scanned
    independently and without truncation, in time linear in its length. Existing columns with the
    same names as the outputs are overwritten.
    """
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        entry = {"rule": rule_index, "priority": rule.priority, "label": rule.label}
        rules_by_keyword[rule.keyword].append({**entry, "regex": rule.regex})
    rule_map = from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA)
    text = coalesce("text", lit(""))

    def build_summary(words: Column) -> Column:
        keywords = array_intersect(words, map_keys(rule_map))
        candidate_rules = flatten(
            transform(keywords, lambda keyword: rule_map[keyword])
        )
        detections = _let(
            _let(
                candidate_rules, lambda candidates: _match_all_rules(text, candidates)
            ),
            _resolve_overlaps,
        )
        return _let(detections, lambda resolved: _summarize_detections(words, resolved))

    # Unicode lowercasing is much faster than translating A-Z. It preserves the word count and all
    # keywords, so only texts that pass the keyword prefilter need exact normalization.
    return with_struct_fields(documents, _let(_words(lower(text)), build_summary))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once; a plain column would be inlined into each lambda that references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    """Split on ASCII separators, which in Java is several times faster than matching word characters."""
    return array_remove(split(text, _WORD_SEPARATOR_PATTERN), "")


def _match_all_rules(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules`` in ``text``, sorted by first word index."""

    def find_matches(normalized_text: Column) -> Column:
        matching_rules = F.filter(
            rules, lambda rule: regexp_like(normalized_text, rule["regex"])
        )
        return sort_array(
            flatten(
                transform(
                    matching_rules, lambda rule: _match_rule(normalized_text, rule)
                )
            )
        )

    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized_text = when(
        size(rules) > 0, array_join(_words(lowercased), " ")
    ).otherwise("")
    return _let(normalized_text, find_matches)


def _match_rule(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches as word spans, by bracketing each match and locating the brackets."""

    def extract_spans(words: Column) -> Column:
        def find_bracket_indices(bracket: str) -> Column:
            indices = transform(
                words, lambda word, index: when(word.contains(bracket), index)
            )
            return array_compact(indices)

        rule_fields = [rule[name].alias(name) for name in ("rule", "priority", "label")]
        return zip_with(
            find_bracket_indices("<"),
            find_bracket_indices(">"),
            lambda first, last: struct(
                first.alias("first"), last.alias("last"), *rule_fields
            ),
        )

    return _let(
        split(regexp_replace(normalized_text, rule["regex"], lit("<$0>")), " "),
        extract_spans,
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Flag suppressed detections, comparing each only with its neighbors in the sorted array.

    Each rule has at most one match starting at any word, so the index distance between overlapping
    detections is bounded by the number of matching rules times the longest match length.
    """
    max_length = array_max(
        transform(
            detections, lambda detection: detection["last"] - detection["first"] + 1
        )
    )

    def flag_within_radius(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                detections, greatest(index + 1 - radius, lit(1)), 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                exists(neighbors, lambda other: _suppresses(other, detection)),
            )

        return transform(detections, flag_detection)

    return _let(
        size(array_distinct(detections["rule"])) * max_length, flag_within_radius
    )


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["first"] <= detection["last"]) & (
        other["last"] >= detection["first"]
    )
    contains = (other["first"] <= detection["first"]) & (
        other["last"] >= detection["last"]
    )
    is_longer = other["last"] - other["first"] > detection["last"] - detection["first"]
    wins_tie = contains & (is_longer | (other["rule"] < detection["rule"]))
    priority_diff = other["priority"] - detection["priority"]
    return overlaps & ((priority_diff > 0) | ((priority_diff == 0) & wins_tie))


def _summarize_detections(words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    return struct(
        size(words).cast("bigint").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
        coalesce(array_max(unsuppressed["priority"]) / 100, lit(0.0)).alias("score"),
    )
