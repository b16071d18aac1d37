"""Detect license names and license text using ordered signature rules, implemented as Spark SQL expressions.

Each document's words are first intersected with the keywords of all rules, so that only rules with a keyword hit are
evaluated. Detections can overlap: "GNU Lesser General Public License" contains "General Public License". A detection
contained in another is suppressed, and any remaining overlap is resolved in favor of the earlier rule.

All processing is row-local, so there is no shuffle and no key skew.
"""

from __future__ import annotations

import json
import operator
import string
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.arrays import let, prefix_scan
from tablework.llm.license_rules import RULES, Rule
from tablework.operators.columns import with_computed_columns

# Matches digits, the letters a-z, and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TABLE_TYPE = "array<struct<rule: int, label: string, confidence: double, keywords: array<string>, pattern: string>>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id"
) -> DataFrame:
    """Scan each row for licenses and return its ``key``, ``n_words``, ``detections``, ``labels`` and ``score``.

    A detection has ``start`` and ``end`` (0-based word offsets, end exclusive), the ``rule`` index, that rule's
    ``label`` and ``confidence``, and ``is_kept``, which is false if another detection suppresses it. Detections are
    sorted by start, length descending, then rule, so the first rule wins for identical spans. ``labels`` holds the
    sorted, distinct labels of the kept detections, and ``score`` is their maximum confidence, or 0 if there are none.

    Texts are never truncated. Null and empty texts have no words or detections. Rows are processed independently, so
    duplicate rows and null keys pass through. Other columns are ignored, and empty input returns an empty result.
    """
    keywords = F.lit(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    ).cast("array<string>")
    df = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    df = with_computed_columns(
        df,
        words=F.regexp_extract_all(_ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0),
    )
    df = with_computed_columns(
        df.drop("text"), present=F.array_intersect("words", keywords)
    )
    detections = F.when(
        F.size("present") > 0, _resolve_detections(_detect_licenses(rules))
    ).otherwise(F.array())
    df = with_computed_columns(
        df, n_words=F.size("words").cast("bigint"), detections=detections
    )

    kept_detections = F.filter(
        "detections", lambda d: d["is_kept"] & F.isnotnull(d["label"])
    )
    return df.select(
        F.col("key").alias(key),
        "n_words",
        "detections",
        F.sort_array(F.array_distinct(kept_detections["label"])).alias("labels"),
        F.coalesce(F.array_max(kept_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster built-in ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Encode the rules as a single literal so that the query plan does not grow with the number of rules."""
    rows = [
        asdict(rule) | {"rule": i, "pattern": f" (?:{rule.pattern})(?= )"}
        for i, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(rows)), _RULE_TABLE_TYPE)


def _detect_licenses(rules: Sequence[Rule]) -> Column:
    """Match the rules that have a keyword in ``present`` against ``words``, joined and padded with spaces."""
    candidate_rules = F.filter(
        _rule_table(rules), lambda rule: F.arrays_overlap(rule["keywords"], "present")
    )
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    return let(
        padded_text,
        lambda text: F.flatten(
            F.transform(candidate_rules, lambda rule: _locate_matches(text, rule))
        ),
    )


def _locate_matches(text: Column, rule: Column) -> Column:
    """Compute each match's word offsets from a cumulative word count over the matches and the gaps between them."""

    def word_count(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def to_detections(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule["pattern"]), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: word_count(gap) + word_count(match)
            ),
            operator.add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_detection)
        ).otherwise(F.array())

    def build_detection(match: Column, end: Column) -> Column:
        span_fields = [
            (end - word_count(match)).alias("start"),
            (-end).alias("longest_first"),
            end.alias("end"),
        ]
        return F.struct(
            *span_fields,
            *(rule[name].alias(name) for name in ("rule", "label", "confidence")),
        )

    return let(F.regexp_extract_all(text, rule["pattern"], 0), to_detections)


def _resolve_detections(detections: Column) -> Column:
    """Sort detections and set ``is_kept``, resolving overlaps by containment and then by rule priority."""

    def suppress_contained(ordered: Column) -> Column:
        """Suppress nested detections. In sort order, these are the ones that end no later than a preceding one."""
        prev_max_ends = F.slice(
            F.array_prepend(prefix_scan(ordered["end"], F.greatest), 0),
            1,
            F.size(ordered),
        )
        return F.zip_with(
            ordered,
            prev_max_ends,
            lambda d, max_end: d.withField("is_kept", d["end"] > max_end),
        )

    def suppress_by_priority(outermost: Column) -> Column:
        """Suppress detections that overlap one from an earlier rule.

        Matches of the same rule never overlap, so overlapping detections are fewer than ``n_rules`` positions apart.
        """
        n_rules = F.size(F.array_distinct(outermost["rule"]))

        def mark_detection(offsets: Column, current: Column, index: Column) -> Column:
            def suppresses(other: Column) -> Column:
                return (
                    (other["rule"] < current["rule"])
                    & (other["start"] < current["end"])
                    & (current["start"] < other["end"])
                )

            is_suppressed = F.exists(
                offsets, lambda offset: suppresses(F.get(outermost, index + offset))
            )
            return current.withField(
                "is_kept", ~F.coalesce(is_suppressed, F.lit(False))
            )

        return let(
            F.sequence(-n_rules, n_rules),
            lambda offsets: F.transform(outermost, partial(mark_detection, offsets)),
        )

    def resolve_partial_overlaps(marked: Column) -> Column:
        contained = F.filter(marked, lambda d: ~d["is_kept"])
        return F.sort_array(
            F.concat(
                let(F.filter(marked, lambda d: d["is_kept"]), suppress_by_priority),
                contained,
            )
        )

    resolved = let(
        let(F.sort_array(detections), suppress_contained), resolve_partial_overlaps
    )
    return F.transform(resolved, lambda d: d.dropFields("longest_first"))
