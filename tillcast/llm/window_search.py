"""Sliding-window SimHash fingerprints and Hamming distance search using multi-index hashing."""

from collections.abc import Collection, Iterator

import numpy as np

BLOCKS, BLOCK_VALUES = 4, 2**16


def simhash(hashes: np.ndarray) -> np.uint64:
    """Compute the SimHash fingerprint: the bits that are set in more than half of the hashes."""
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0]


def window_simhashes(
    hashes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size that fits with the :func:`simhash` of every ``hashes[i : i + size]`` window.

    All windows grow together, one hash at a time. Each has 64 counters, one per bit, holding
    ``size // 2`` minus the number of hashes with that bit set. The counters are bit-sliced (one
    array per bit plane), so a few bitwise operations update all 64 and the sign plane is the
    fingerprint. The yielded array is overwritten by the next iteration.
    """
    max_size = min(max(sizes), len(hashes))
    counters = np.zeros(((max_size // 2 + 1).bit_length() + 1, len(hashes)), np.uint64)
    scratch = np.empty((2, len(hashes)), np.uint64)
    for size in range(1, max_size + 1):
        new_hashes = hashes[size - 1 :]
        *bit_planes, sign_bits = counters[:, : len(new_hashes)]
        carry, next_carry = scratch[:, : len(new_hashes)]
        if size % 2:  # Subtract the set bits
            carry[:] = new_hashes
            for plane in bit_planes:
                plane ^= carry
                carry &= plane
        else:  # size // 2 increased by one, so add the unset bits
            np.invert(new_hashes, out=carry)
            for plane in bit_planes:
                np.bitwise_and(plane, carry, out=next_carry)
                plane ^= carry
                carry, next_carry = next_carry, carry
        sign_bits ^= carry
        if size in sizes:
            yield size, sign_bits


class HammingIndex:
    """Index for finding all fingerprints within a radius (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` in one of their four
    16-bit blocks. Each is indexed under all block values within that distance of its own, so four
    bucket lookups find every match. A small table per block gives the distance to the nearest
    stored block; if those four distances sum to more than the radius, the lookups are skipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._nearest = [
            _min_hamming_distances(values)
            for values in _split_into_blocks(fingerprints).T
        ]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(BLOCK_VALUES)) <= radius // BLOCKS
        )
        buckets = (_bucket_indices(fingerprints)[:, None] ^ flip_masks).ravel()
        self._members = (np.argsort(buckets) // (BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        sizes = np.bincount(buckets + 1, minlength=BLOCKS * BLOCK_VALUES + 1)
        self._offsets = np.cumsum(sizes, dtype=np.int32)

    def within_radius(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return the (probe index, stored fingerprint index) pairs within the Hamming radius."""
        blocks = zip(self._nearest, _split_into_blocks(probes).T)
        lower_bounds = sum(
            distances.take(values, mode="wrap") for distances, values in blocks
        )
        candidates = np.flatnonzero(lower_bounds <= self._radius)
        if not len(candidates):
            return set()
        buckets = _bucket_indices(probes[candidates])
        ends = self._offsets[buckets + 1]
        sizes = ends - self._offsets[buckets]
        probe_idx = candidates.repeat(BLOCKS).repeat(sizes)
        stored_idx = self._members[
            np.arange(len(probe_idx)) + (ends - sizes.cumsum()).repeat(sizes)
        ]
        is_match = (
            np.bitwise_count(probes[probe_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return set(zip(probe_idx[is_match].tolist(), stored_idx[is_match].tolist()))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS)


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    """Map each fingerprint's four blocks to bucket indices in four concatenated tables."""
    return (_split_into_blocks(fingerprints) + np.arange(BLOCKS) * BLOCK_VALUES).ravel()


def _min_hamming_distances(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every 16-bit value to any of ``values``."""
    distances = np.full(BLOCK_VALUES, 16, np.uint8)
    distances[values] = 0
    for _ in range(16):
        # Relax distances across the top bit, then rotate the index bits so the next is on top.
        bit_unset, bit_set = distances.reshape(2, -1)
        relaxed = np.minimum(bit_unset, bit_set + 1), np.minimum(bit_set, bit_unset + 1)
        distances = np.column_stack(relaxed).ravel()
    return distances
