"""Tests for secret scanning. All credentials are fake, mostly built from repeated characters."""

import hashlib
import random
import re
from collections import Counter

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
from tillcast.llm.secret_scan import RULES, with_secrets
from tillcast.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    TrigramIndex,
    build_trigram_query,
    iter_trigrams,
)

# Fake values matching the format of each secret type.
EXAMPLES = {
    "assign": 'API_Key": "' + "xy" * 4,
    "access": "AKIA" + "XY" * 6,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN MADEUP PRIVATE KEY-----",
    "age_key": "AGE-SECRET-KEY-1" + "XY" * 29,
    "jwt": ".".join(["eyJ" + "xy" * 6] * 3),
    "bearer": "Bearer " + "xy" * 12,
    "basic_auth": "Authorization: Basic " + "xy" * 6,
    "url_password": "postgres://user:" + "xy" * 3 + "@",
    "github": "ghp_" + "xy" * 18,
    "gitlab": "glpat-" + "xy" * 10,
    "slack": "xoxb-" + "xy" * 10,
    "slack_webhook": f"hooks.slack.com/services/T{'X' * 8}/B{'X' * 8}/{'xy' * 12}",
    "google_api": "AIza" + "x" * 35,
    "stripe": "sk_live_" + "xy" * 10,
    "sendgrid": f"SG.{'x' * 22}.{'y' * 43}",
    "npm": "npm_" + "xy" * 18,
    "pypi": "pypi-AgE" + "xy" * 25,
    "hugging_face": "hf_" + "xy" * 17,
    "azure_storage": "AccountKey=" + "xy" * 43 + "==",
}
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_base_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_full_scan(text):
    spans = reference_base_spans(text) + [
        (r.kind, *span) for r in RULES[3:] for span in r.spans(text)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex([text.encode() for text in texts], set(iter_trigrams(query)))
    return set(index.candidates(query).tolist())


def test_trigram_query_matches_regex_structure():
    assert build_trigram_query(re.compile("Abcd")) == AllOf(frozenset({"abc", "bcd"}))
    assert build_trigram_query(re.compile("abc|xyz")) == AnyOf(
        frozenset({"abc", "xyz"})
    )
    assert build_trigram_query(re.compile("ab[cd].*xyz")) == AllOf(
        frozenset({AnyOf(frozenset({"abc", "abd"})), "xyz"})
    )
    for pattern in ("ab", "abc|x", "(abc)*", "[^a]bc", "(?i)ask"):
        assert build_trigram_query(re.compile(pattern)) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.regex) == MATCH_ALL
    ] == ["hex"]


def test_index_has_no_false_negatives_for_random_regexes():
    rng = random.Random(0)

    def generate_regex(depth):
        parts = []
        for _ in range(rng.randint(1, 4)):
            atom = rng.choice(
                ["a", "b", "K", "a", "b", "[ab]", "[a-c]", ".", "é", "(?i:k)"]
            )
            if depth and rng.random() < 0.3:
                atom = f"({generate_regex(depth - 1)}|{generate_regex(depth - 1)})"
            parts.append(
                atom + rng.choice([""] * 8 + ["?", "{2}", "{4}", "{0,2}", "{1,3}?"])
            )
        return "".join(parts)

    texts = ["".join(rng.choices("aaabbbcKkKé", k=12)) for _ in range(300)]
    selective_count = 0
    for pattern in (re.compile(generate_regex(2)) for _ in range(800)):
        candidate_ids = candidates(pattern, texts)
        assert candidate_ids >= {
            i for i, text in enumerate(texts) if pattern.search(text)
        }, pattern
        selective_count += len(candidate_ids) < len(texts)
    assert selective_count > 100


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.kind)
def test_each_rule_matches_its_example_via_index(rule):
    texts = [generate_text(1, 50), f"é {EXAMPLES[rule.kind]} é"]
    assert rule.spans(texts[1]) == [(2, len(texts[1]) - 2)]
    assert candidates(rule.regex, texts) == ({0, 1} if rule.kind == "hex" else {1})


def test_offsets_use_code_points_and_rejected_matches_consume_input(spark):
    rows = [
        (1, "😀 token=" + "ab" * 16),
        (2, "token=secret :longenough"),
        (3, "toKen=abcdefgh"),
    ]
    rows += [(4, "toKen=abcdefgh AKIA" + "X" * 11 + " " + "a" * 31)]
    assert sorted(
        collect_row_counts(
            with_secrets(create_documents_df(spark, rows)), "doc_id", "secrets"
        )
    ) == [
        (1, (("assign", 2, 40), ("hex", 8, 40))),
        (2, ()),
        (3, (("assign", 0, 14),)),
        (4, ()),
    ]


def test_edge_case_rows_match_full_scan(spark):
    all_secrets = "\n".join(EXAMPLES.values())
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, all_secrets),
        (7, all_secrets),
        (7, all_secrets),
    ]
    rows += [
        (8, f"{generate_text(1, 500_000)} {all_secrets}"),
        (9, "eyJ-" * 100_000),
        (10, "f" * 10**6),
    ]
    assert collect_row_counts(
        with_secrets(create_documents_df(spark, rows)), "doc_id", "secrets"
    ) == Counter((doc_id, reference_full_scan(text or "")) for doc_id, text in rows)


def test_handles_empty_input_and_preserves_other_columns(spark):
    assert with_secrets(create_documents_df(spark, [])).collect() == []
    assert_preserves_other_columns(
        with_secrets, create_documents_df(spark, [(1, "a")]), "kind", "spans"
    )


def test_sample_documents_match_reference(spark, sample_dir):
    def make_expected_row(doc_id, text):
        base_spans, all_spans = (
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            for spans in (reference_base_spans(text), reference_full_scan(text))
        )
        counts = map(base_spans.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result_df = queries.secret_scan(spark, sample_dir)
    assert collect_row_counts(result_df) == Counter(
        make_expected_row(doc_id, text or "") for doc_id, text in rows
    )
