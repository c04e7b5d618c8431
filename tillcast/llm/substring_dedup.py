"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in every window of the
   threshold length: the word n-gram with the lowest hash. Equal windows select equal anchors.
2. Anchors shared by multiple documents become seeds. Context words are fetched only for seeds.
3. Each seed is joined with the first occurrence of its anchor, avoiding an all-pairs join, and
   the match is extended word by word to the left and to the right.
4. After a partial match, the remainder may still match another occurrence. Both diverge from the
   first occurrence at the same position, so grouping the unmatched windows finds all such repeats.
5. Overlapping matches are merged into maximal repeats and removed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.documents import (
    digest,
    document_key,
    evaluate_once,
    rewrite,
    text_or_empty,
    split_words,
)
from tillcast.llm.words import TokenizedTexts
from tillcast.llm.workers import map_batches, split_into_segments, encode_utf8
from tillcast.operators.hot_keys import with_group_totals
from tillcast.sources.scratch import held, materialize

_POSITION_COLUMNS = ("position", "n_before", "n_after")
_ANCHOR_COLUMNS = ("anchor_low", "anchor_high")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected in
    the original input, before any removal. ``text`` becomes the remaining words, joined by single
    spaces. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``, the maximal removed
    spans as zero-based, end-exclusive word offsets. ``anchor_words`` affects only performance:
    shorter anchors are fewer, but more of them match by chance.

    Null text has no words and becomes an empty string. Repeats within one text or between rows with
    the same id are not removed. Rows with a null id are excluded from matching. Texts are searched
    in full regardless of length. Other columns pass through unless they share a name with an
    output column. Empty input produces empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"anchor_words must lie between 1 and {min_words}, got {anchor_words}"
        )
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    shared_anchors = _find_shared_anchors(texts, min_words, anchor_words)
    with held(_build_seeds(texts, shared_anchors, anchor_words)) as seeds:
        extended = materialize(_extend_seeds(seeds))
    meets_min_length = f"left + {anchor_words} + right >= {min_words}"
    matches = extended.filter(f"is_later AND {meets_min_length}").selectExpr(
        "doc", "position - left AS start", f"position + {anchor_words} + right AS end"
    )
    with held(_find_unmatched_windows(extended, min_words, anchor_words)) as windows:
        windows = with_group_totals(windows, ["words"], first_id=F.min("doc.doc_id"))
        window_matches = windows.filter("doc.doc_id > first_id").select(
            "doc", "start", "end"
        )
        repeats = materialize(_merge_overlapping_matches(matches.union(window_matches)))
    return rewrite(docs, repeats, _remove_repeats)


def _find_shared_anchors(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return each document's positions (``places``) of anchors shared with another document."""
    anchors = map_batches(
        texts.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text")),
        functools.partial(_winnow, min_words=min_words, anchor_words=anchor_words),
        "doc_id long, anchor long, position int, n_before int, n_after int",
    )
    with held(anchors) as anchors:
        doc_id_bounds = {"first_id": F.min("doc_id"), "last_id": F.max("doc_id")}
        return materialize(
            with_group_totals(anchors, ["anchor"], **doc_id_bounds)
            .filter("first_id < last_id")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct(*_POSITION_COLUMNS)).alias("places"))
        )


def _winnow(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> Iterator[tuple]:
    """Yield anchors with the number of words their selecting windows cover on each side."""
    for segment in split_into_segments(pc.binary_length(batch["text"])):
        words = TokenizedTexts(batch["text"][segment].to_pylist())
        window_starts = np.arange(len(words.owner) - min_words + 1)
        window_starts = window_starts[words.within_one_text(window_starts, min_words)]
        if not len(window_starts):
            continue
        hashes = words.run_hashes(anchor_words)
        min_hash_offsets = sliding_window_view(
            hashes, min_words - anchor_words + 1
        ).argmin(axis=1)
        window_anchors = window_starts + min_hash_offsets[window_starts]
        first_window = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last_window = np.append(first_window[1:], len(window_anchors)) - 1
        anchor_starts = window_anchors[first_window]
        text_indices = words.owner[anchor_starts]
        yield (
            batch["doc_id"][segment].take(text_indices),
            hashes[anchor_starts].view(np.int64),
            anchor_starts - words.first[text_indices],
            anchor_starts - window_starts[first_window],
            window_starts[last_window] + min_words - anchor_starts - anchor_words,
        )


def _build_seeds(texts: DataFrame, anchors: DataFrame, anchor_words: int) -> DataFrame:
    """Return each shared anchor with its ``before`` and ``after`` context words, nearest first.

    The anchor's own words are not compared again, so it is identified by a 128-bit hash, stored in
    two 64-bit columns.
    """

    def build_seed(words: Column, location: Column) -> Column:
        start = location["position"] + 1
        anchor = F.slice(words, start, anchor_words)
        before = F.reverse(
            F.slice(words, start - location["n_before"], location["n_before"])
        )
        after = F.slice(words, start + anchor_words, location["n_after"])
        return F.struct(
            *(location[name].alias(name) for name in _POSITION_COLUMNS),
            *(F.xxhash64(F.lit(name), anchor).alias(name) for name in _ANCHOR_COLUMNS),
            F.array_join(before, " ").alias("before"),
            F.array_join(after, " ").alias("after"),
        )

    def build_seed_array(words: Column) -> Column:
        # Texts with the same id also get each other's positions, which is harmless if in bounds.
        max_start = F.size(words) - anchor_words
        locations = F.filter(
            "places", lambda loc: loc["position"] + loc["n_after"] <= max_start
        )
        return F.transform(locations, lambda loc: build_seed(words, loc))

    joined = texts.withColumn("doc", document_key()).join(
        anchors.hint("shuffle_hash"), "doc_id"
    )
    return joined.select(
        "doc", F.inline(evaluate_once(split_words(text_or_empty()), build_seed_array))
    )


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Count the words to the ``left`` and ``right`` that match the anchor's first occurrence.

    For partial matches, ``unmatched`` retains the seed's context words.
    """
    occurrence = F.struct(F.col("doc.doc_id"), "before", "after")
    is_partial_match = F.expr("left < n_before OR right < n_after")
    seed = F.struct("n_before", "n_after", *_ANCHOR_COLUMNS, "before", "after")
    return (
        with_group_totals(seeds, _ANCHOR_COLUMNS, first=F.min(occurrence))
        .withColumns(
            {
                "left": _count_matching_words("before"),
                "right": _count_matching_words("after"),
            }
        )
        .select(
            *("doc", "position", "left", "right"),
            F.expr("doc.doc_id > first.doc_id AS is_later"),
            F.when(is_partial_match, seed).alias("unmatched"),
        )
    )


def _count_matching_words(side: str) -> Column:
    """Count the words on one side of the anchor up to the first mismatch."""
    current, first = F.col(side), F.col("first")[side]
    is_equal = F.zip_with(
        F.split(current, " "), F.split(first, " "), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = (F.array_position(is_equal, False) - 1).cast("int")
    return F.when(current == first, F.col(f"n_{side}")).otherwise(prefix_length)


def _find_unmatched_windows(
    extended: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the windows that extend past their seed's match, each with a digest of its words."""
    n_context = min_words - anchor_words
    sides = (
        "substring_index(before, ' ', back)",
        f"substring_index(after, ' ', {n_context} - back)",
    )
    return (
        extended.filter("unmatched IS NOT NULL")
        .select("*", "unmatched.*")
        .withColumn(
            "back", F.expr(f"explode(sequence({n_context} - n_after, n_before))")
        )
        .filter(f"back > left OR {n_context} - back > right")
        .select(
            "doc",
            F.expr("position - back AS start"),
            F.expr(f"position - back + {min_words} AS end"),
            digest(F.concat_ws("\n", *_ANCHOR_COLUMNS, *map(F.expr, sides))).alias(
                "words"
            ),
        )
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping matches into a sorted array of spans."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    return (
        matches.withColumn("opens_repeat", is_new_span)
        .withColumn("repeat", F.count_if("opens_repeat").over(doc_window))
        .groupBy("doc", "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("edit"))
    )


def _remove_repeats(found: Column) -> Column:
    repeats = F.coalesce(found, F.array())

    def slice_gap_before(words: Column, repeat_idx: Column) -> Column:
        start = F.coalesce(F.get(repeats, repeat_idx - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(repeats, repeat_idx)["start"], F.size(words))
        return F.slice(words, start + 1, end - start)

    def build_result(words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(repeats))
        remaining_words = F.flatten(
            F.transform(indices, lambda idx: slice_gap_before(words, idx))
        )
        n_removed = F.aggregate(
            repeats, F.lit(0), lambda acc, r: acc + r["end"] - r["start"]
        )
        return F.struct(
            F.array_join(remaining_words, " ").alias("text"),
            F.size(words).cast("long").alias("n_words"),
            n_removed.cast("long").alias("n_removed"),
            repeats.alias("repeats"),
        )

    return evaluate_once(split_words(text_or_empty()), build_result)
