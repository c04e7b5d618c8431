import functools
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    collect_row_counts,
    create_documents_df,
    generate_text,
    read_sample_rows,
    create_df,
)
from tillcast.llm import queries
from tillcast.llm.near_dedup import (
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicate_groups,
)
from tillcast.llm.pigeonring import (
    has_viable_chain,
    key_masks,
    find_near_duplicate_edges,
)
from tillcast.llm.spanning import merge_within_shares
from tillcast.operators.components import with_component


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def reference_near_dedup(rows):
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([doc_hash for _, doc_hash in hashed_docs])
    for doc_id, doc_hash in hashed_docs:
        ids = [
            other_id
            for other_id, other_hash in hashed_docs
            if other_hash in groups[doc_hash] and other_id is not None
        ]
        yield doc_id, doc_hash, min(ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_pairs_within_three_bits_share_blocking_key_and_pass_chain_filter():
    bit_sets = (
        bits for size in range(4) for bits in itertools.combinations(range(64), size)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    masks = np.array(key_masks(0, 3), np.uint64)
    assert set(np.bitwise_count(masks)) == {32}
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert has_viable_chain(differences, 3).all()


def test_chain_filter_prunes_most_random_key_collisions():
    differences = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    assert (
        has_viable_chain(differences & ~np.uint64(key_masks(0, 3)[0]), 3).mean() < 0.05
    )


@pytest.mark.parametrize("distance, max_bucket", [(3, 1024), (3, 8), (1, 4), (6, 1024)])
def test_edges_yield_same_components_as_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (rng.getrandbits(64) for _ in range(4)):
        flippable_bits = rng.sample(range(64), 22)
        for _ in range(200):
            flipped_bits = rng.sample(flippable_bits, rng.randrange(2 * distance + 2))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = create_df(
        spark, [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            fingerprints_df, distance, max_bucket
        ).collect()
    ]
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_path_and_star_components_merge_across_partitions(spark):
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    nodes = create_df(
        spark, [(node,) for node in {5000, *itertools.chain(*edges)}], "node long"
    )
    merge_step = functools.partial(merge_within_shares, links_per_share=100)
    labelled = with_component(
        nodes, "node", create_df(spark, edges, "a long, b long"), merge_step
    )
    assert sorted(collect_row_counts(labelled, "component").values()) == [1, 300, 301]


def test_short_text_fingerprint_matches_spark_xxhash64(spark):
    docs = create_documents_df(spark, [(1, " Hello\tWÖRLD ")])
    row = docs.select(simhash_fingerprint(), F.xxhash64(F.lit("hello wÖrld"))).first()
    assert row[0] == row[1]


def test_handles_edge_case_rows_and_large_duplicate_groups(spark):
    rows = [(i, generate_text(1, 50)) for i in range(150)]
    rows += [(i, f"{generate_text(2, 400)} {i}") for i in range(150, 300)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 400),
        rows[0],
        rows[0],
        (0, generate_text(3, 30)),
        (None, generate_text(1, 50)),
    ]
    rows += [
        (None, generate_text(4, 30)),
        (None, generate_text(4, 30)),
        (500, generate_text(5, 100_000)),
    ]
    expected = list(reference_near_dedup(rows))
    docs = create_documents_df(spark, rows)
    assert collect_row_counts(find_near_duplicate_groups(docs)) == Counter(
        (doc_id, to_signed_int64(fingerprint), component)
        for doc_id, fingerprint, component in expected
    )
    retained_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, expected)
        if doc_id == component
    }
    assert collect_row_counts(drop_near_duplicates(docs)) == Counter(retained_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_preserves_other_columns(spark):
    docs = create_documents_df(spark, [(1, "a"), (2, "a")])
    assert_preserves_other_columns(
        drop_near_duplicates, docs, "fingerprint", "component"
    )


def test_matches_reference_on_sample_documents(spark, sample_dir):
    expected = reference_near_dedup(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(queries.simhash_groups(spark, sample_dir)) == Counter(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )
