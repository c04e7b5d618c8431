"""Secret scanning for credentials in document text.

Each corpus segment builds a local inverted index of the trigrams used by the rules. This avoids
shuffling postings or texts and keeps common trigrams from becoming hot keys. A rule's regex runs
only on texts that match its Boolean trigram query; a rule with no required trigram scans every text.
"""

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.llm.trigrams import (
    Query,
    TrigramIndex,
    build_trigram_query,
    iter_trigrams,
)
from tillcast.llm.workers import apply_text_udf

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret by leftmost, non-overlapping ASCII regex matches.

    Matches whose ``value_group`` is shorter than ``min_length`` characters are then filtered out.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    @property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = self.regex.finditer(text)
        return [
            m.span()
            for m in matches
            if len(m[self.value_group] or "") >= self.min_length
        ]


# Generic secret patterns and cloud access key ids.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        value_group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z0-9]{2,12} ){0,2}PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("age_key", r"AGE-SECRET-KEY-1[0-9A-Z]{58}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}"),
    SecretRule("bearer", r"(?i)\bbearer [a-z0-9._~+/-]{24,}=*"),
    SecretRule("basic_auth", r"(?i)\bauthorization: ?basic [a-z0-9+/]{12,}=*"),
    SecretRule(
        "url_password", r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,64}:[^\s/@]{4,128}@"
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule(
        "slack_webhook", r"hooks\.slack\.com/services/T\w{8,12}/B\w{8,12}/\w{24}"
    ),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("sendgrid", r"\bSG\.[\w-]{22}\.[\w-]{43}"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("hugging_face", r"\bhf_[A-Za-z]{34}"),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]{86}=="),
)

RULES = BASE_RULES + FORMAT_RULES


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each match in ``text``.

    Offsets are zero-based and measured in code points. Spans of different kinds may overlap, and
    are sorted by start offset, then by rule order. Texts are never truncated, and null or empty
    texts produce an empty array. Rows are scanned independently, so duplicates and nulls are
    allowed. Empty input returns an empty DataFrame. An existing ``secrets`` column is overwritten;
    all other columns are preserved.
    """
    scan = functools.partial(
        _scan_texts, rules, [build_trigram_query(rule.regex) for rule in rules]
    )
    return docs.withColumn("secrets", apply_text_udf(scan, SECRETS_SCHEMA))


def _scan_texts(
    rules: Sequence[SecretRule], queries: list[Query], texts: list[bytes]
) -> list[list]:
    index = TrigramIndex(
        texts, {trigram for query in queries for trigram in iter_trigrams(query)}
    )
    decoded = [text.decode(errors="replace") for text in texts]
    matches = [[] for _ in texts]
    for rule, query in zip(rules, queries):
        for text_idx in index.candidates(query):
            matches[text_idx] += [
                (rule.kind, *span) for span in rule.spans(decoded[text_idx])
            ]
    return [sorted(spans, key=lambda span: span[1]) for spans in matches]
