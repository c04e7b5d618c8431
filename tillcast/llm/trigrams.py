"""Regex search prefiltering with a trigram index (Cox, "Regular Expression Matching with a Trigram
Index", 2012). A trigram is three ASCII bytes, with A-Z lowercased."""

import itertools
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# A regex fragment with more expansions than this is not selective enough to filter on.
MAX_EXPANSIONS = 64
# ASCII letters that also match non-ASCII letters under Unicode case-insensitive matching.
_NON_ASCII_CASEFOLD_LETTERS = set("iks")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _compile_sequence(
        syntax.parse(pattern.pattern, pattern.flags), {""}, pattern.flags
    )[0]


def iter_trigrams(query: Query) -> Iterator[str]:
    if isinstance(query, str):
        yield query
    else:
        for part in query.parts:
            yield from iter_trigrams(part)


class TrigramIndex:
    """Inverted index mapping each requested trigram to a sorted posting list of text indices."""

    def __init__(self, texts: list[bytes], vocab: Collection[str]):
        codes = {
            trigram: int.from_bytes(trigram.encode(), "little") for trigram in vocab
        }
        in_vocab = np.zeros(2**24, bool)
        in_vocab[list(codes.values())] = True

        # The separator byte never occurs in a requested trigram.
        data = b"\xff".join([*texts, b"\xff" * 3]).lower()
        trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=1) & 0xFFFFFF
        offsets = np.flatnonzero(in_vocab[trigrams])
        text_idx = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), offsets, "right"
        )
        entries = np.unique(trigrams[offsets].astype(np.int64) << 32 | text_idx)

        self._all_texts = np.arange(len(texts))
        self._postings = {
            trigram: entries[slice(*entries.searchsorted([code << 32, code + 1 << 32]))]
            % 2**32
            for trigram, code in codes.items()
        }

    def candidates(self, query: Query) -> np.ndarray:
        """Return indices of texts that satisfy the query by posting list intersection and union."""
        if isinstance(query, str):
            return self._postings[query]
        if isinstance(query, AnyOf):
            return np.unique(
                np.concatenate([self.candidates(part) for part in query.parts])
            )
        texts = self._all_texts
        for part in query.parts:
            if len(texts):
                texts = np.intersect1d(texts, self.candidates(part), assume_unique=True)
        return texts


def _compile_sequence(items, suffixes: set[str], flags: int) -> tuple[Query, set[str]]:
    """Compile consecutive regex items into a query and return it with the updated suffixes.

    Suffixes are the possible last two characters of the match so far, where known.
    """
    required = []
    for operator, argument in items:
        query, suffixes = _compile_item(operator, argument, suffixes, flags)
        required.append(query)
    return _all_of(required), suffixes


def _compile_item(
    operator, argument, suffixes: set[str], flags: int
) -> tuple[Query, set[str]]:
    if operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return MATCH_ALL, suffixes
    if operator is syntax.SUBPATTERN:
        _, flags_on, flags_off, items = argument
        return _compile_sequence(items, suffixes, (flags | flags_on) & ~flags_off)
    if operator is syntax.BRANCH:
        return _compile_alternation(argument[1], suffixes, flags)
    if operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        min_count, max_count, items = argument
        if (min_count, max_count) == (0, 1):
            return _compile_alternation([[], items], suffixes, flags)
        # A fourth repetition would add no new trigrams.
        query, suffixes = _compile_sequence(
            list(items) * min(min_count, 3), suffixes, flags
        )
        return query, suffixes if min_count == max_count <= 3 else {""}

    characters = _expand_character_class(operator, argument, flags)
    if not characters or len(characters) > MAX_EXPANSIONS:
        return MATCH_ALL, {""}
    if len(suffixes) * len(characters) > MAX_EXPANSIONS:
        return MATCH_ALL, characters
    expansions = set(map("".join, itertools.product(suffixes, characters)))
    are_trigrams = all(len(expansion) == 3 for expansion in expansions)
    return _any_of(expansions) if are_trigrams else MATCH_ALL, {
        text[-2:] for text in expansions
    }


def _compile_alternation(
    branches, suffixes: set[str], flags: int
) -> tuple[Query, set[str]]:
    queries, suffix_sets = zip(
        *(_compile_sequence(branch, suffixes, flags) for branch in branches)
    )
    return _any_of(queries), set().union(*suffix_sets)


def _expand_character_class(operator, argument, flags: int) -> set[str] | None:
    """Expand a literal or class to lowercase characters, or None if it may match non-ASCII."""
    codes = []
    for kind, value in argument if operator is syntax.IN else [(operator, argument)]:
        if kind not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = value if kind is syntax.RANGE else (value, value)
        if high > 127:
            return None
        codes.extend(range(low, high + 1))
    characters = {chr(code).lower() for code in codes}
    unicode_casefold = flags & re.IGNORECASE and flags & re.UNICODE
    return (
        None
        if unicode_casefold and characters & _NON_ASCII_CASEFOLD_LETTERS
        else characters
    )


def _all_of(queries: Collection[Query]) -> Query:
    parts = {
        part for q in queries for part in (q.parts if isinstance(q, AllOf) else [q])
    }
    return parts.pop() if len(parts) == 1 else AllOf(frozenset(parts))


def _any_of(queries: Collection[Query]) -> Query:
    parts = set(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else AnyOf(frozenset(parts))
