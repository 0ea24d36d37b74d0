"""Detect license statements with ordered regex rules, using only built-in functions and no shuffle.

A rule's pattern is evaluated only on texts that contain its keywords. When detections overlap, the
strongest suppresses the others. Detections are ranked by higher priority, then greater length (so
an enclosing match beats one nested inside it), then earlier rule. Runtime is linear in the length
of the text.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_repeat,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from pixelmill.functions.arrays import bind
from pixelmill.llm.corpus import text_or_empty
from pixelmill.llm.license_rules import RULES, Rule

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_RULES = 2**16

_RULES_TYPE = (
    "array<struct<rule_no: int, label: string, priority: int, "
    "keywords: array<string>, pattern: string>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `license` struct column with n_words, detections, labels and score for each text.

    Each detection has first_word (a zero-based word index), n_words, rule_no, label, priority and
    a suppressed flag. `labels` holds the sorted, distinct labels of unsuppressed detections, and
    `score` is their highest priority divided by 100. Texts with no detections, including null and
    empty texts, get empty arrays and a score of 0. Each row is scanned independently.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )

    def scan(text: Column) -> Column:
        words = when(text == "", array().cast("array<string>")).otherwise(
            split(text, " ")
        )
        return bind(summarize, concat(lit(" "), text, lit(" ")), words)

    def summarize(text: Column, words: Column) -> Column:
        matched_rules = F.filter(
            _prefilter_rules(rules, words), lambda rule: rlike(text, rule["pattern"])
        )
        by_rule = transform(matched_rules, lambda rule: _match_rule(text, rule))
        detections = bind(_resolve_overlaps, by_rule, size(words))
        return bind(_summarize_detections, detections, size(words))

    # Outside A-Z, `lower` only maps word characters to other word characters, so rules can match
    # accented text.
    text = trim(regexp_replace(lower(text_or_empty()), SEPARATORS, " "))
    return docs.withColumn("license", bind(scan, text))


def _prefilter_rules(rules: Sequence[Rule], words: Column) -> Column:
    """Return the rules whose keywords all appear in `words`, looked up by first keyword."""
    by_keyword = {}
    for rule_no, rule in enumerate(rules):
        fields = vars(rule) | {"rule_no": rule_no, "pattern": f" ({rule.pattern})(?= )"}
        by_keyword.setdefault(rule.keywords[0], []).append(fields)
    rule_map = from_json(lit(json.dumps(by_keyword)), f"map<string, {_RULES_TYPE}>")
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def select_rules(present: Column) -> Column:
        candidates = flatten(array_compact(transform(present, lambda kw: rule_map[kw])))
        return F.filter(
            candidates, lambda rule: size(array_except(rule["keywords"], present)) == 0
        )

    return bind(
        select_rules, array_intersect(words, split(lit(" ".join(keywords)), " "))
    )


def _match_rule(text: Column, rule: Column) -> Column:
    """Return a rule's matches in text order.

    Match boundaries are marked with angle brackets, which never occur in normalized words.
    """

    def find_positions(words: Column, marker: str) -> Column:
        positions = transform(words, lambda word, pos: when(word.contains(marker), pos))
        return array_compact(positions)

    def build_detection(first: Column, last: Column) -> Column:
        n_words = last - first + 1
        length_and_priority = rule["priority"].cast("bigint") * 2**31 + n_words
        return struct(
            first.alias("first_word"),
            n_words.alias("n_words"),
            *(rule[name].alias(name) for name in ("rule_no", "label", "priority")),
            (length_and_priority * MAX_RULES - rule["rule_no"]).alias("strength"),
        )

    marked = split(trim(regexp_replace(text, rule["pattern"], lit(" <$1>"))), " ")
    return bind(
        lambda words: zip_with(
            find_positions(words, "<"), find_positions(words, ">"), build_detection
        ),
        marked,
    )


def _strength_by_word(detections: Column) -> Column:
    """Return one rule's strength per word (0 if unmatched), through the end of its last match."""

    def build_segment(detection: Column, index: Column) -> Column:
        prev = get(detections, index - 1)
        gap = detection["first_word"] - coalesce(
            prev["first_word"] + prev["n_words"], lit(0)
        )
        padding = array_repeat(lit(0).cast("bigint"), gap)
        return concat(
            padding, array_repeat(detection["strength"], detection["n_words"])
        )

    return flatten(transform(detections, build_segment))


def _resolve_overlaps(by_rule: Column, n_words: Column) -> Column:
    """Return all detections in text order, marked as suppressed if they overlap a stronger one."""
    max_strengths = aggregate(
        by_rule,
        array_repeat(
            lit(0).cast("bigint"), when(size(by_rule) > 0, n_words).otherwise(0)
        ),
        lambda acc, detections: zip_with(
            acc,
            _strength_by_word(detections),
            lambda left, right: greatest(left, right),
        ),
    )

    def flag_detections(strengths: Column) -> Column:
        def flag_suppressed(det: Column) -> Column:
            strongest = array_max(
                F.slice(strengths, det["first_word"] + 1, det["n_words"])
            )
            return det.withField("suppressed", strongest > det["strength"]).dropFields(
                "strength"
            )

        return sort_array(transform(flatten(by_rule), flag_suppressed))

    return bind(flag_detections, max_strengths)


def _summarize_detections(detections: Column, n_words: Column) -> Column:
    accepted = F.filter(
        detections, lambda det: ~det["suppressed"] & det["label"].isNotNull()
    )
    return struct(
        n_words.alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(accepted["label"])).alias("labels"),
        coalesce(array_max(accepted["priority"]) / 100, lit(0.0)).alias("score"),
    )
