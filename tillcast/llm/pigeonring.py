"""Hamming distance search over 64-bit fingerprints using the pigeonring principle.

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``k`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * k / m`` bits (Qin and Xiao, VLDB 2018). For 3 bits and 8 segments, these thresholds are
0, 0, 1, 1, 1, 2, 2, 3.

In the chain prefix with a threshold of at most one bit, at most one segment differs. The other
segments of the prefix form a 32-bit shuffle key, compared with 16 bits under the pigeonhole
principle. Pairs that share a key must also satisfy the thresholds along a longer chain before
their full distance is computed.

Hot keys are split instead of being sent to a single task. Their fingerprints differ only in the
remaining bits, which form a smaller ring that is partitioned the same way.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.spanning import find_component_roots
from tillcast.llm.workers import map_batches, split_into_segments
from tillcast.operators.hot_keys import lookup_join
from tillcast.sources.scratch import held, materialize, materialize_counting

# ``fixed`` masks the bits shared by all fingerprints in a bucket, and ``key`` holds their values.
_BUCKET_COLUMNS = ["fixed", "key"]
_PAIR_BATCH_SIZE = 2**21


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full near-duplicate graph.

    ``fingerprints`` must have distinct values in its ``fingerprint`` column. Each bucket yields a
    spanning forest rather than every pair within ``max_distance``. Buckets larger than
    ``max_bucket_size`` (or ``2**max_distance``, if greater) are split before comparison, without
    losing any matches.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(f"max_distance must lie between 0 and 15, got {max_distance}")
    # A bucket over this limit varies in more than max_distance bits, so each split fixes some.
    size_limit = max(max_bucket_size, 2**max_distance)
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    edge_dfs = []
    while True:
        with held(_assign_buckets(pending, max_distance)) as entries:
            bucket_sizes = entries.groupBy(*_BUCKET_COLUMNS).count()
            hot_keys, n_hot_keys = materialize_counting(
                bucket_sizes.filter(F.col("count") > size_limit)
            )
            if n_hot_keys:
                joined = lookup_join(entries, hot_keys, _BUCKET_COLUMNS)
                is_hot_key = F.col("count").isNotNull()
                pending = materialize(
                    joined.filter(is_hot_key).select(*pending.columns).distinct()
                )
                entries = joined.filter(~is_hot_key)
            edge_dfs.append(
                materialize(_find_edges_within_buckets(entries, max_distance))
            )
        if not n_hot_keys:
            return functools.reduce(DataFrame.union, edge_dfs)


def build_segment_masks(fixed: int, max_distance: int) -> list[int]:
    """Split the bits outside ``fixed`` into ``2 * (max_distance + 1)`` masks of near-equal size."""
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    n_segments = 2 * (max_distance + 1)
    boundaries = [
        segment * len(free_bits) // n_segments for segment in range(n_segments + 1)
    ]
    return [sum(free_bits[start:end]) for start, end in itertools.pairwise(boundaries)]


@functools.cache
def key_masks(fixed: int, max_distance: int) -> list[int]:
    """Return bucket key masks. Near duplicates that match on ``fixed`` match on at least one."""
    masks = set()
    for chain in _iter_chains(build_segment_masks(fixed, max_distance), max_distance):
        prefix_mask = fixed | sum(
            segment for segment, threshold in chain if threshold <= 1
        )
        wildcard_segments = [segment for segment, threshold in chain if threshold == 1]
        masks.update(prefix_mask ^ segment for segment in wildcard_segments or [0])
    return sorted(masks)


def has_viable_chain(pair_xors: np.ndarray, max_distance: int) -> np.ndarray:
    """Check each pair's XOR for a chain of all but two segments that satisfies every threshold."""
    masks = build_segment_masks(0, max_distance)
    segment_distances = {
        mask: np.bitwise_count(pair_xors & np.uint64(mask)) for mask in masks
    }
    viable = np.zeros(len(pair_xors), bool)
    for chain in _iter_chains(masks, max_distance):
        chain_distance, within_threshold = 0, True
        for segment, threshold in chain[:-2]:
            chain_distance = chain_distance + segment_distances[segment]
            within_threshold = within_threshold & (chain_distance <= threshold)
        viable |= within_threshold
    return viable


def _iter_chains(
    masks: list[int], max_distance: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield each rotation of the ring as a list of (segment mask, cumulative threshold) pairs."""
    thresholds = [
        length * max_distance // len(masks) for length in range(1, len(masks) + 1)
    ]
    for start in range(len(masks)):
        yield list(zip(masks[start:] + masks[:start], thresholds))


def _assign_buckets(pending: DataFrame, max_distance: int) -> DataFrame:
    def extend_key_masks(batch: pa.RecordBatch) -> Iterator[tuple]:
        fingerprints = batch["fingerprint"].to_numpy()
        fixed_masks = batch["fixed"].to_numpy()
        for fixed in np.unique(fixed_masks).tolist():
            masks = np.array(key_masks(fixed % 2**64, max_distance), np.uint64).view(
                np.int64
            )
            members = fingerprints[fixed_masks == fixed]
            yield np.repeat(members, len(masks)), np.tile(masks, len(members))

    entries = map_batches(pending, extend_key_masks, "fingerprint long, fixed long")
    return entries.withColumn("key", F.expr("fingerprint & fixed"))


def _find_edges_within_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    def find_edges(batch: pa.RecordBatch) -> Iterator[tuple]:
        bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for rows in split_into_segments(
            bucket_sizes * bucket_sizes // 2, _PAIR_BATCH_SIZE
        ):
            members = batch["members"][rows].flatten().to_numpy()
            yield find_component_roots(
                *_find_near_pairs(members, bucket_sizes[rows], max_distance)
            )

    # Most buckets hold a single fingerprint, so map-side aggregation would not reduce the shuffle.
    buckets = entries.repartition(*_BUCKET_COLUMNS).groupBy(*_BUCKET_COLUMNS)
    members = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return map_batches(
        members.filter("size(members) > 1"), find_edges, "a long, b long"
    )


def _find_near_pairs(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find same-bucket pairs within ``max_distance``, given buckets concatenated in ``members``."""
    indices = np.arange(len(members))
    n_pairs = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - indices - 1
    a = np.repeat(members, n_pairs)
    b = members[
        np.arange(len(a))
        + np.repeat(indices + 1 - (np.cumsum(n_pairs) - n_pairs), n_pairs)
    ]
    pair_xors = (a ^ b).view(np.uint64)
    candidates = np.flatnonzero(has_viable_chain(pair_xors, max_distance))
    matches = candidates[np.bitwise_count(pair_xors[candidates]) <= max_distance]
    return a[matches], b[matches]
