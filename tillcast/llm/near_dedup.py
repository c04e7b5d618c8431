"""Near-duplicate detection using document-level SimHash fingerprints (Charikar, 2002)."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillcast.llm.documents import document_key, unique_column_name
from tillcast.llm.pigeonring import find_near_duplicate_edges
from tillcast.llm.spanning import merge_within_shares
from tillcast.llm.workers import apply_text_udf
from tillcast.operators.components import with_component
from tillcast.operators.hot_keys import lookup_join, with_group_totals
from tillcast.sources.scratch import materialize, materialize_counting

# Matches the seed of Spark's xxhash64, so a shingle hashes to the same value in SQL.
SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text shorter than
    ``shingle_words`` forms a single shingle. Null texts and texts with no words hash to 0.
    """
    return apply_text_udf(
        lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the row's connected component. Fingerprints are deduplicated before
    the search. Texts are never truncated. Null and empty texts share fingerprint 0, which is
    matched like any other.

    Duplicate rows are preserved. Rows with a null id are also matched, and ``component_id`` is
    null if every id in the group is null. Empty input returns an empty DataFrame.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Returns exactly one unmodified row per group, even if ids or entire rows are duplicated, or
    every id in the group is null.
    """
    representatives, n_duplicated = materialize_counting(
        _assign_components(docs, shingle_words, max_distance)
        .filter("doc.doc_id <=> component_id")
        .groupBy("component", "doc")
        .count()
        .groupBy("component")
        .agg(F.min("doc").alias("doc"), F.max("count").alias("rows")),
        "rows > 1",
    )
    key_col = unique_column_name(docs, "doc")
    keys = representatives.select(F.col("doc").alias(key_col)).hint("shuffle_hash")
    retained_docs = docs.withColumn(key_col, document_key()).join(keys, key_col, "semi")
    # Dropping exact duplicates requires sorting the texts, so skip it when there are none.
    return (
        retained_docs.dropDuplicates([key_col]) if n_duplicated else retained_docs
    ).drop(key_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            document_key().alias("doc"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc.doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(nodes, max_distance)
    nodes = materialize(
        with_component(nodes, "fingerprint", edges, merge_within_shares)
    )
    labelled_nodes = with_group_totals(
        nodes, ["component"], component_id=F.min("first_id")
    )
    return lookup_join(
        fingerprints,
        materialize(labelled_nodes.drop("first_id")),
        ["fingerprint"],
        "inner",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in offsets)))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
