"""Detect license statements using ordered signature rules.

A single-pass keyword prefilter selects which rules to run on each text. A detection nested inside a
longer one is suppressed, so "CC BY-NC-SA" is not also reported as "CC BY-NC" and a denial
suppresses the license name it contains. Partial overlaps are resolved by highest priority, then
longest match, then rule order.
"""

import functools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import with_struct_fields
from tillcast.llm.words import ASCII_FOLD
from tillcast.llm.workers import apply_text_udf

# Confidence score for each signature kind, ordered from highest to lowest priority.
CONFIDENCE = {
    "denial": 0.0,
    "spdx": 1.0,
    "text": 0.95,
    "url": 0.9,
    "notice": 0.85,
    "base": 0.8,
    "name": 0.6,
}

# Regex fragments shared by multiple signatures.
REGEX_FRAGMENTS = {
    "license": r"licen[sc]e",
    "granted": r"licen[sc]ed|released|distributed|published|provided|available",
    "under": r"under (?:the terms (?:and conditions )?of )?(?:the|an?)|under",
    "v": r"(?:version |ver |v ?)?",
    "joined": r"(?: version | ver | v ?| |v)?",  # as in "GPL 3", "GPLv3" and "GPL3"
    "few": r"(?:\S+ ){0,16}?",
    "spdx": r"spdx license identifier",
    "fsf": r"as published by the free software foundation(?: either)?",
    "cc": r"cc|creative commons",
    "noncommercial": r"non ?commercial",
    "noderivatives": r"no ?deriv(?:s|atives?)(?: works)?",
}

_RESULT_SCHEMA = (
    "struct<n_words: long, detections: array<struct<"
    "label: string, kind: string, start: int, end: int, suppressed: boolean>>>"
)


@dataclass(frozen=True)
class LicenseRule:
    """A regex over whole normalised words. Every match must contain one of the keywords."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    @functools.cached_property
    def regex(self) -> re.Pattern:
        expanded = re.sub(
            r"\{([a-z]+)\}", lambda m: f"(?:{REGEX_FRAGMENTS[m[1]]})", self.pattern
        )
        return re.compile(f" (?:{expanded})(?= )".encode())


class _Detection(NamedTuple):
    start: int
    end: int
    priority: int  # 0 is the highest
    rule: int


def load_standard_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt``, preserving file order."""
    content = (
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )
    rows = (
        line.split(maxsplit=3)
        for line in content.splitlines()
        if line and line[0] != "#"
    )
    return [
        LicenseRule(label, kind, tuple(keys.split(",")), rx)
        for label, kind, keys, rx in rows
    ]


def with_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` for the full ``text``.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Detections are sorted by position
    and contain ``label``, ``kind``, zero-based word offsets ``start`` and exclusive ``end``, and a
    ``suppressed`` flag. ``licenses`` holds the sorted, distinct labels of unsuppressed detections
    other than denials, plus all base phrases, which are reported even when suppressed.
    ``license_score`` is the highest confidence among these, or 0 if there are none.

    Null or empty text has no words. Runtime is linear in text length. Rows are scanned
    independently, so duplicates, nulls and empty input are supported. Other columns pass through
    unless they share a name with an output column.
    """
    scanner = LicenseScanner(load_standard_rules() if rules is None else rules)
    reported = F.expr(
        "filter(detections, d -> d.kind = 'base' OR d.kind != 'denial' AND NOT d.suppressed)"
    )
    confidence = F.create_map(
        *(F.lit(value) for entry in CONFIDENCE.items() for value in entry)
    )
    max_confidence = F.array_max(
        F.transform(reported["kind"], lambda kind: confidence[kind])
    )
    return with_struct_fields(
        docs, apply_text_udf(scanner.scan, _RESULT_SCHEMA)
    ).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(reported["label"])),
            "license_score": F.coalesce(max_confidence, F.lit(0.0)),
        }
    )


class LicenseScanner:
    """Executor-side license scanner with an inverted index from keywords to rules."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        self._priorities = [list(CONFIDENCE).index(rule.kind) for rule in rules]
        self._unlocks = defaultdict(set)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._unlocks[keyword.encode()].add(rule_idx)
        self._keywords = frozenset(self._unlocks)

    def scan(self, texts: list[bytes]) -> list[tuple]:
        return [self._scan_words(text.translate(ASCII_FOLD).split()) for text in texts]

    def _scan_words(self, words: list[bytes]) -> tuple:
        matches = sorted(
            self._detect(words), key=lambda d: (d.start, -d.end, d.priority, d.rule)
        )
        selected = _resolve_overlaps(_drop_nested_detections(matches), len(words))
        return len(words), [
            (
                self._rules[d.rule].label,
                self._rules[d.rule].kind,
                d.start,
                d.end,
                d not in selected,
            )
            for d in matches
        ]

    def _detect(self, words: list[bytes]) -> Iterator[_Detection]:
        candidate_rules = set().union(
            *map(self._unlocks.get, self._keywords.intersection(words))
        )
        padded_text = b" ".join([b"", *words, b""]) if candidate_rules else b""
        for rule_idx in candidate_rules:
            start = prev_offset = 0
            for match in self._rules[rule_idx].regex.finditer(padded_text):
                start += padded_text.count(b" ", prev_offset, match.start())
                prev_offset = match.start()
                end = start + match[0].count(b" ")
                yield _Detection(start, end, self._priorities[rule_idx], rule_idx)


def _drop_nested_detections(
    sorted_detections: list[_Detection],
) -> Iterator[_Detection]:
    """Drop detections nested in earlier ones. Input must be sorted by start, then longest first."""
    max_end = 0
    for detection in sorted_detections:
        if detection.end > max_end:
            max_end = detection.end
            yield detection


def _resolve_overlaps(
    detections: Iterator[_Detection], n_words: int
) -> set[_Detection]:
    selected, covered = set(), bytearray(n_words)
    for detection in sorted(
        detections, key=lambda d: (d.priority, d.start - d.end, d.rule)
    ):
        if not any(covered[detection.start : detection.end]):
            covered[detection.start : detection.end] = [1] * (
                detection.end - detection.start
            )
            selected.add(detection)
    return selected
