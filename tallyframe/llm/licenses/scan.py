"""Scanning texts with ordered licence signatures, with SQL functions only and without a shuffle.

A rule's pattern runs only on texts that hold its keyword, so hundreds of rules cost little more
than splitting the text into words.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyframe.functions.columns import alias_columns, unique_column_name
from tallyframe.llm.licenses.rules import BASE_RULES, RULES, Rule
from tallyframe.llm.support.arrays import let, prefix_scan
from tallyframe.llm.support.text import find_matches, normalized_words, text_or_empty

_RULES_SCHEMA = (
    "array<struct<label string, keyword string, pattern string, priority int, score double, "
    "rule int, is_base boolean>>"
)
_RULE_FIELDS = ("label", "priority", "score", "rule", "is_base")


def scan_licenses(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `n_words`, the `licenses` that each text states, its `base_matches` and its best `score`.

    A detection has its `start` and `end` in words, its `label`, `priority`, `score` and the number
    of its `rule`. One that lies inside another is suppressed; of two with the same bounds, the
    higher priority and then the earlier rule stays. Of the rest, one that overlaps another of
    higher priority is suppressed. `base_matches` has every match of `BASE_RULES` regardless.

    A null or empty text has no words, no detections and score 0. Every row stands alone, so ids
    and repeats do not matter.

    Texts of any length are scanned whole, and an empty table gives an empty one. Other columns pass
    through, except those named like a result.
    """

    def report(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            return struct(
                size(words).cast("bigint").alias("n_words"),
                _resolve_overlaps(_drop_contained(detections)).alias("licenses"),
                F.filter(detections, lambda found: found.is_base).alias("base_matches"),
            )

        return let(_find_rule_matches(words, rules), summarize)

    result = unique_column_name("result", docs.columns)
    fields = {
        name: col(result)[name] for name in ("n_words", "licenses", "base_matches")
    }
    score = coalesce(array_max(col(result).licenses.score), lit(0.0))
    scanned = docs.withColumn(
        result, let(normalized_words(text_or_empty(text_column)), report)
    )
    return scanned.withColumns({**fields, "score": score}).drop(result)


def _find_rule_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """All matches: by start, then the longest, the highest priority and the earliest rule."""
    records = [
        {
            **rule._asdict(),
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "rule": number,
            "is_base": rule in BASE_RULES,
        }
        for number, rule in enumerate(rules)
    ]
    # As texts, the tables reach the JVM in one call each and are folded into constants there.
    table = from_json(lit(json.dumps(records)), _RULES_SCHEMA)
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def matches(rule: Column, line: Column) -> Column:
        def describe(match: Column) -> Column:
            bounds = {"start": match.start, "end": match.end + 1}
            details = {name: rule[name] for name in _RULE_FIELDS}
            order = array(match.start, -match.end, -rule.priority, rule.rule)
            return struct(
                order.alias("order"),
                struct(*alias_columns(bounds | details)).alias("found"),
            )

        return transform(find_matches(line, rule.pattern, _count_spaces), describe)

    def run_rules(present: Column) -> Column:
        active = F.filter(table, lambda rule: array_contains(present, rule.keyword))
        per_rule = let(
            array_join(words, " "),
            lambda line: transform(active, lambda rule: matches(rule, line)),
        )
        ordered = sort_array(flatten(per_rule)).found
        return when(size(present) > 0, ordered).otherwise(array())

    return let(array_intersect(words, keywords), run_rules)


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _drop_contained(ordered: Column) -> Column:
    """In this order, a detection lies inside another just if an earlier one reaches as far."""

    def beyond(reach: Column) -> Column:
        return F.filter(
            ordered, lambda found, i: (i == 0) | (found.end > get(reach, i - 1))
        )

    return let(prefix_scan(ordered.end, greatest), beyond)


def _resolve_overlaps(detections: Column) -> Column:
    """Starts and ends both ascend here, so one of n words overlaps under n neighbours each way."""

    def stands(ordered: Column, found: Column, i: Column) -> Column:
        def outranks(other: Column) -> Column:
            overlaps = (other.start < found.end) & (found.start < other.end)
            return overlaps & (other.priority > found.priority)

        length = found.end - found.start
        near = F.slice(ordered, greatest(i - length, lit(0)) + 1, 2 * length + 1)
        return ~exists(near, outranks)

    return let(
        detections,
        lambda ordered: F.filter(ordered, lambda found, i: stands(ordered, found, i)),
    )
