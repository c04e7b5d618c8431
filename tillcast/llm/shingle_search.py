"""Similarity search between sliding windows of shingle hashes and indexed sequences."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows scored per batch; bounds the size of intermediate arrays.
_WINDOW_BATCH_SIZE = 128
# Subtracted from the threshold so that floating-point summation order cannot drop a match.
_FLOAT_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """A text's ordered shingle hashes and their weights (each at most 1)."""

    hashes: np.ndarray
    weights: np.ndarray


class ShingleIndex:
    """Index for finding windows whose weighted Jaccard similarity to a sequence meets a threshold.

    A sequence longer than ``max_size`` is matched on each of its excerpts of that size. A shorter
    sequence is treated as a single excerpt.

    Two filters prune nearly all comparisons without false negatives. The prefix filter requires a
    window to contain one of the excerpt's anchors: its highest-weight shingles, chosen so that the
    rest cannot reach the threshold alone. The count filter requires the fraction of the window's
    shingles found in the index to meet the threshold, since an unknown shingle has weight 1.
    """

    def __init__(self, sequences: list[Shingles], threshold: float, max_size: int):
        self._sequences = sequences
        self._threshold = threshold - _FLOAT_TOLERANCE
        self._sizes = [min(len(sequence.hashes), max_size) for sequence in sequences]
        hashes = np.concatenate([sequence.hashes for sequence in sequences])
        n_bits = (8 * len(hashes)).bit_length()
        self._known = np.zeros(2**n_bits, bool)
        self._shift = 64 - n_bits
        self._known[hashes >> self._shift] = True
        seq_anchors = [
            _anchors(*args, self._threshold) for args in zip(sequences, self._sizes)
        ]
        anchors = np.concatenate(seq_anchors)
        order = np.argsort(anchors)
        self._anchors = anchors[order]
        self._members = np.arange(len(sequences)).repeat(list(map(len, seq_anchors)))[
            order
        ]

    def similar_windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (window start, sequence index, best excerpt start) for each matching window."""
        is_known = self._known[(hashes >> self._shift).view(np.int64)]
        known_cumsum = np.concatenate([[0], np.cumsum(is_known)])
        for seq_idx, hits in self._anchor_hits(hashes, np.flatnonzero(is_known)):
            sequence = self._sequences[seq_idx]
            size = self._sizes[seq_idx]
            starts = _candidate_window_starts(hits, size, len(hashes))
            n_known = known_cumsum[starts + size] - known_cumsum[starts]
            starts = starts[n_known >= self._threshold * size]
            for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
                batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
                scores = _weighted_jaccard_matrix(
                    hashes[batch[:, None] + np.arange(size)], sequence
                )
                for row in np.flatnonzero(scores.max(axis=1) >= self._threshold):
                    yield int(batch[row]), seq_idx, int(scores[row].argmax())

    def _anchor_hits(
        self, hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (sequence index, sorted hits) for each sequence with anchors at ``positions``."""
        indices = np.searchsorted(self._anchors, hashes[positions])
        is_anchor = self._anchors.take(indices, mode="clip") == hashes[positions]
        hits_by_anchor = defaultdict(list)
        hits_by_sequence = defaultdict(list)
        for idx, position in zip(
            indices[is_anchor].tolist(), positions[is_anchor].tolist()
        ):
            hits_by_anchor[idx].append(position)
        for idx, hits in hits_by_anchor.items():
            end = np.searchsorted(self._anchors, self._anchors[idx], "right")
            for seq_idx in self._members[idx:end].tolist():
                hits_by_sequence[seq_idx].append(hits)
        for seq_idx, hits in hits_by_sequence.items():
            yield seq_idx, np.sort(np.concatenate(hits))


def _anchors(sequence: Shingles, size: int, threshold: float) -> np.ndarray:
    """Return the distinct anchor hashes across all excerpts of the sequence."""
    hashes, weights = (sliding_window_view(values, size) for values in sequence)
    weight_order = np.argsort(weights, kind="stable")
    cumulative_weights = np.take_along_axis(weights, weight_order, axis=1).cumsum(
        axis=1
    )
    is_anchor = cumulative_weights >= threshold * cumulative_weights[:, -1:]
    return np.unique(np.take_along_axis(hashes, weight_order, axis=1)[is_anchor])


def _candidate_window_starts(
    hits: np.ndarray, size: int, n_positions: int
) -> np.ndarray:
    """Return the distinct starts of in-bounds windows of length ``size`` that contain a hit."""
    counts = np.minimum(np.diff(hits, prepend=-1), size)
    starts = np.arange(counts.sum()) + (hits + 1 - counts.cumsum()).repeat(counts)
    return starts[starts + size <= n_positions]


def _weighted_jaccard_matrix(windows: np.ndarray, sequence: Shingles) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each window (row) to each excerpt (column)."""
    vocab, first_idx = np.unique(sequence.hashes, return_index=True)
    excerpts = sliding_window_view(sequence.hashes, windows.shape[1])
    window_tf = _count_hashes(windows, vocab)[:, None]
    excerpt_tf = _count_hashes(excerpts, vocab)
    weights = np.where(excerpt_tf > 0, np.append(sequence.weights[first_idx], 1), 1)
    intersection, union = (
        op(window_tf, excerpt_tf) * weights for op in (np.minimum, np.maximum)
    )
    return intersection.sum(axis=-1) / union.sum(axis=-1)


def _count_hashes(rows: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Count each hash in the sorted ``vocab`` per row; a final column counts all other hashes."""
    columns = np.searchsorted(vocab, rows)
    width = len(vocab) + 1
    columns[vocab.take(columns, mode="clip") != rows] = len(vocab)
    flat_indices = columns + width * np.arange(len(rows))[:, None]
    return np.bincount(flat_indices.ravel(), minlength=width * len(rows)).reshape(
        -1, width
    )
