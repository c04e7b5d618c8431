import itertools
import re
from collections import Counter
from re import _parser as syntax

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tillcast.llm import queries
from tillcast.llm.license_scan import (
    LicenseRule,
    LicenseScanner,
    load_standard_rules,
    with_licenses,
)

RULES = load_standard_rules()
BASE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def get_unsuppressed_labels(text, rules=RULES):
    [(_, detections)] = LicenseScanner(rules).scan([text.encode()])
    return [label for label, *_, suppressed in detections if not suppressed]


def generate_regex_matches(parsed_pattern):
    """Generate one matching byte string for each combination of a parsed regex's alternatives."""
    choices = []
    for opcode, argument in parsed_pattern:
        if opcode is syntax.LITERAL:
            choices.append([bytes([argument])])
        elif opcode is syntax.IN:
            kind, value = argument[0]
            code = {syntax.LITERAL: value, syntax.CATEGORY: ord("7")}.get(
                kind
            ) or value[0]
            choices.append([bytes([code])])
        elif opcode is syntax.BRANCH:
            choices.append(
                [
                    text
                    for branch in argument[1]
                    for text in generate_regex_matches(branch)
                ]
            )
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
            choices.append(
                [*generate_regex_matches(argument[2]), *[b""] * (argument[0] == 0)]
            )
    return list(map(b"".join, itertools.product(*choices)))


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 250
    for rule in RULES:
        for text in generate_regex_matches(syntax.parse(rule.regex.pattern)):
            assert rule.regex.match(text + b" "), (rule, text)
            assert set(text.decode().split()) & set(rule.keywords), (rule, text)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        (
            "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
            ["apache-2-llvm"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl-3"],
        ),
        ("See the GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License version 3", ["agpl-3"]),
        (
            "Distributed under GPLv2. All rights reserved.",
            ["gpl-2", "all-rights-reserved"],
        ),
        ("https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("This is not released under the BSD license.", ["-"]),
        ("Er fährt mit dem Bus. Submit license forms; permit licenses vary.", []),
    ],
)
def test_most_specific_match_takes_precedence(text, labels):
    assert get_unsuppressed_labels(text) == labels


@pytest.mark.parametrize(
    "kinds, winner",
    [
        ({"b c d": "name", "a b": "url"}, "a b"),
        ({"a b": "name", "b c d": "name"}, "b c d"),
        ({"b c": "name", "a b": "name"}, "b c"),
        ({"b": "url", "a b c": "name"}, "a b c"),
    ],
    ids=["priority", "length", "order", "containment"],
)
def test_resolves_overlapping_detections(kinds, winner):
    rules = [
        LicenseRule(phrase, kind, ("b",), phrase) for phrase, kind in kinds.items()
    ]
    assert get_unsuppressed_labels("a b c d", rules) == [winner]


def test_handles_edge_case_rows_and_suppressed_base_phrases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "CC BY-NC-SA"),
        *[(7, "écc by nc, cc by ncé")] * 2,
    ]
    rows += [(8, f"{generate_text(1, 200_000)} {'under_the MIT license. ' * 20_000}")]
    result = with_licenses(create_documents_df(spark, rows))
    assert collect_row_counts(
        result, "doc_id", "n_words", "licenses", "license_score"
    ) == {
        **{(i, n_words, (), 0.0): 1 for i, n_words in enumerate([0, 0, 0, 1, 4, 2])},
        (None, 4, ("cc-by-nc", "cc-by-nc-sa"), 0.8): 1,
        (7, 6, (), 0.0): 2,
        (8, 280_000, ("mit",), 0.8): 1,
    }


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert with_licenses(create_documents_df(spark, [])).collect() == []
    assert_preserves_other_columns(
        with_licenses, create_documents_df(spark, [(1, "cc by nc")]), "d", "kind"
    )


def test_matches_reference_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in BASE_PHRASE_LABELS.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        return (
            doc_id,
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = collect_row_counts(queries.license_scan(spark, sample_dir))
    assert Counter(row[:6] for row in result) == Counter(
        build_expected_row(i, t or "") for i, t in rows
    )
    for *_, base_labels, labels, score in result:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (0 < score <= 1) if labels else score == 0
