"""Detect documents contaminated with text from an evaluation benchmark.

Each benchmark item is compared with a sliding window of the same word count. A shingle index prunes
windows with too little overlap to reach the similarity threshold, and the remaining candidates are
verified with exact weighted Jaccard similarity. The corpus is scanned without a shuffle.
"""

import functools
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shingle_search import ShingleIndex, Shingles
from tillcast.llm.words import ASCII_FOLD, TokenizedTexts
from tillcast.llm.workers import apply_text_udf
from tillcast.operators.hot_keys import lookup_join
from tillcast.sources.scratch import materialize

LEAKS_SCHEMA = "array<struct<item_id: long, start: int, end: int, similarity: double>>"

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


@dataclass(frozen=True)
class LeakRules:
    """Settings for contamination matching. Case, punctuation and spacing are always ignored.

    - ``shingle_words``: words per shingle. Shorter items have no shingles and never match.
    - ``min_similarity``: minimum weighted Jaccard similarity between a window and an item. An
      item's shingles have weight 1 / (number of items containing them), which down-weights shared
      prompts. Every window that meets the threshold is found, whether verbatim or edited.
    - ``max_window_words``: maximum window size. For longer items, every excerpt of this size, at
      any offset, is matched as if it were an item.
    - ``min_line_words``: lines with at least this many words are also matched individually, since
      the item's other lines may have been removed, for example by line deduplication.
    - ``passages_per_scan``: maximum passages per broadcast. Larger benchmarks need more scans.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_window_words: int = 64
    min_line_words: int = 13
    passages_per_scan: int = 20_000


class Passage(NamedTuple):
    """A benchmark item or excerpt. ``holders`` counts the items containing each shared shingle."""

    item_id: int | None
    text: bytes
    holders: dict[bytes, int]


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (``item_id``, ``text``) matched in each document.

    Matches are sorted by ``item_id``. Each holds the most similar window (the earliest on ties) as
    zero-based word offsets ``start`` and exclusive ``end``, plus its ``similarity``. Rows are
    scanned independently and without truncation, so ids may be null or duplicated. Null or empty
    texts and items never match. Duplicate items count once, and items without an id are reported
    as a single item with a null id. An empty benchmark yields no matches, and empty input yields
    empty output. Columns other than ``leaks`` pass through.
    """
    passages = _iter_passages(benchmark, rules)
    docs = docs.withColumn("leaks", F.array().cast(LEAKS_SCHEMA))
    for scan_idx in itertools.count():
        batch = list(itertools.islice(passages, rules.passages_per_scan))
        if not batch:
            return docs.withColumn("leaks", _best_match_per_item(F.col("leaks")))
        # Materialize the previous scan so a task never holds two passage batches at once.
        docs = materialize(docs) if scan_idx else docs
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(batch, rules))
        matches = apply_text_udf(
            lambda texts, index=index: index.value.leaks(texts), LEAKS_SCHEMA
        )
        docs = docs.withColumn("leaks", F.concat("leaks", matches))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a match and return the rest unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return (
        with_leaks(packed, benchmark, rules).filter("size(leaks) = 0").select("row.*")
    )


def normalise_text(text: bytes) -> bytes:
    """Case-fold the text and replace non-alphanumeric characters with spaces."""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.translate(ASCII_FOLD)


def weighted_jaccard_similarity(
    window: list[bytes], passage: Passage, shingle_words: int
) -> float:
    """Return the weighted intersection over union of the window and passage shingle multisets."""
    window_counts = Counter(_iter_shingles(window, shingle_words))
    passage_counts = Counter(_iter_shingles(passage.text.split(), shingle_words))

    def sum_weights(shingles: Counter) -> float:
        return sum(
            count / passage.holders.get(shingle, 1)
            for shingle, count in shingles.items()
        )

    return sum_weights(window_counts & passage_counts) / sum_weights(
        window_counts | passage_counts
    )


@dataclass
class PassageIndex:
    """A search index over one batch of passages. Each worker builds its lookup tables lazily."""

    passages: list[Passage]
    rules: LeakRules

    def leaks(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the best verified window per matched benchmark item for each text."""
        words = TokenizedTexts([normalise_text(text) for text in texts])
        best = [{} for _ in texts]
        for start, length, passage in self._candidates(words):
            score = weighted_jaccard_similarity(
                words.run(start, length), passage, self.rules.shingle_words
            )
            if score >= self.rules.min_similarity:
                row = words.owner[start]
                offset = int(start - words.first[row])
                window = (-score, offset, offset + length)
                best[row][passage.item_id] = min(
                    window, best[row].get(passage.item_id, window)
                )
        return [
            [
                (item_id, start, end, -score)
                for item_id, (score, start, end) in matches.items()
            ]
            for matches in best
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, Passage]]:
        """Yield the start, length and closest passage excerpt for each candidate window."""
        hashes = words.run_hashes(self.rules.shingle_words)
        for start, passage_idx, offset in self._index.similar_windows(hashes):
            item_id, text, item_counts = self.passages[passage_idx]
            excerpt = text.split()[offset : offset + self.rules.max_window_words]
            if words.within_one_text(start, len(excerpt)):
                shared = item_counts.keys() & _iter_shingles(
                    excerpt, self.rules.shingle_words
                )
                excerpt_item_counts = {
                    shingle: item_counts[shingle] for shingle in shared
                }
                yield start, len(excerpt), Passage(
                    item_id, b" ".join(excerpt), excerpt_item_counts
                )

    @functools.cached_property
    def _index(self) -> ShingleIndex:
        sequences = [
            _hash_shingles(passage, self.rules.shingle_words)
            for passage in self.passages
        ]
        max_size = self.rules.max_window_words - self.rules.shingle_words + 1
        return ShingleIndex(sequences, self.rules.min_similarity, max_size)


def _iter_passages(benchmark: DataFrame, rules: LeakRules) -> Iterator[Passage]:
    """Yield passages one partition at a time, with shingle frequencies computed over all items."""
    passages = apply_text_udf(
        lambda texts: [_split_into_passages(text, rules) for text in texts],
        "array<string>",
    )
    words = F.split("passage", " ")
    shingle = F.array_join(F.slice(words, F.col("start"), rules.shingle_words), " ")
    starts = F.sequence(F.lit(1), F.size(words) - rules.shingle_words + 1)
    shingles = materialize(
        benchmark.select("item_id", F.explode(passages).alias("passage"))
        .withColumn("start", F.explode(starts))
        .select("item_id", "passage", shingle.cast("binary").alias("shingle"))
    )
    freqs = shingles.groupBy("shingle").agg(F.count_distinct("item_id").alias("items"))
    shared = F.collect_set(F.when(F.col("items") > 1, F.struct("shingle", "items")))
    weighted = (
        lookup_join(shingles, freqs, ["shingle"])
        .groupBy("item_id", "passage")
        .agg(shared)
    )
    for item_id, text, counts in weighted.toLocalIterator():
        yield Passage(
            item_id, text.encode(), {bytes(shingle): count for shingle, count in counts}
        )


def _split_into_passages(item: bytes, rules: LeakRules) -> list[str]:
    """Split an item and its long lines into normalised passages; overlap keeps excerpts intact."""
    lines = [normalise_text(line).split() for line in item.split(b"\n")]
    all_words = list(itertools.chain.from_iterable(lines))
    passages = set()
    for words in [
        all_words,
        *(line for line in lines if len(line) >= rules.min_line_words),
    ]:
        size = min(len(words), rules.max_window_words)
        if size >= rules.shingle_words:
            for start in range(0, len(words) - size + 1, size):
                passages.add(b" ".join(words[start : start + 2 * size - 1]).decode())
    return sorted(passages)


def _iter_shingles(words: list[bytes], shingle_words: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))


def _hash_shingles(passage: Passage, shingle_words: int) -> Shingles:
    shingles = _iter_shingles(passage.text.split(), shingle_words)
    item_counts = np.array([passage.holders.get(shingle, 1) for shingle in shingles])
    return Shingles(
        TokenizedTexts([passage.text]).run_hashes(shingle_words), 1 / item_counts
    )


def _best_match_per_item(leaks: Column) -> Column:
    def get_best_match(item_id: Column) -> Column:
        matches = F.filter(leaks, lambda m: m["item_id"].eqNullSafe(item_id))
        ranked = F.transform(
            matches, lambda m: F.struct(-m["similarity"], m.alias("leak"))
        )
        return F.array_min(ranked)["leak"]

    return F.transform(F.sort_array(F.array_distinct(leaks["item_id"])), get_best_match)
