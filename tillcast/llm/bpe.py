"""Byte-level BPE tokenizer that loads a rank file and produces the same token ids as tiktoken.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, one piece per row. At each step, every row merges its
leftmost lowest-rank pair and is compacted. Rows with no remaining merges are removed.

Letter and number classes follow the Unicode version of the ``regex`` package, which may be newer
than the version tiktoken uses.
"""

import base64
import functools
import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.documents import with_struct_fields
from tillcast.llm.workers import split_into_segments, distribute_package, apply_text_udf

# The pre-tokenization pattern published with GPT-2, for use with its rank files.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both for padding and as the rank of a pair that cannot be merged.
NO_MERGE_RANK = np.iinfo(np.int32).max
# Matrix merging is quadratic in row length, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 512

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``, with no special-token handling.

    Null or empty text yields no ids, and rank ties merge left to right. Runtime is roughly linear
    in text length, even for one very long word. Rows are encoded independently, so duplicates,
    nulls and empty input are supported. Columns other than ``token_ids`` pass through.
    """
    codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(vocabulary))
    token_ids = apply_text_udf(lambda texts: codec.value.encode(texts), "array<int>")
    return docs.withColumn("token_ids", token_ids)


def with_decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded`` bytes from ``token_ids``; null for a null array or any null or unknown id."""
    distribute_package()
    codec = df.sparkSession.sparkContext.broadcast(BpeCodec(vocabulary))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        segments = split_into_segments(pc.list_value_length(ids).fill_null(0)) or [
            slice(0)
        ]
        return pa.concat_arrays(
            [codec.value.decode(ids[segment]) for segment in segments]
        )

    return df.withColumn("decoded", decode("token_ids"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse :func:`with_token_ids` and :func:`with_decoded_bytes` to use half as many workers."""
    codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(vocabulary))

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    result = apply_text_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: binary>"
    )
    return with_struct_fields(docs, result)


@dataclass
class BpeCodec:
    """Executor-side BPE encoder and decoder. Each worker builds its lookup tables lazily."""

    vocabulary: Vocabulary

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        pretokenize = regex.compile(self.vocabulary.pattern).findall
        text_pieces = pa.array(
            (
                pretokenize(text.decode(errors="replace"), concurrent=False)
                for text in texts
            ),
            pa.list_(pa.string()),
            size=len(texts),
        )
        pieces = text_pieces.values.cast(pa.binary()).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_pieces.offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.flatten(), self._ids))
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0)))
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, b"")

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        batches = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        for rows, tokens in self._encoded_rows(pieces):
            is_token = tokens != NO_MERGE_RANK
            batches.append((np.repeat(rows, is_token.sum(axis=1)), tokens[is_token]))
        piece_indices, ids = map(np.concatenate, zip(*batches))
        offsets = np.append(
            0, np.cumsum(np.bincount(piece_indices, minlength=len(pieces)))
        )
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(piece_indices, kind="stable")]
        )

    def _encoded_rows(
        self, pieces: pa.BinaryArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of piece indices and padded token id rows until all pieces are encoded."""
        direct_ids = (
            self._ids.take(pc.index_in(pieces, self._tokens))
            .fill_null(NO_MERGE_RANK)
            .to_numpy()
        )
        yield np.arange(len(pieces)), direct_ids[:, None]

        lengths = pc.binary_length(pieces).to_numpy()
        starts = np.cumsum(lengths) - lengths
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
        pending = (direct_ids == NO_MERGE_RANK) & (lengths > 0)
        widths = 2 ** np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[pending]):
            rows = np.flatnonzero(pending & (widths == width))
            if width <= MAX_MATRIX_WIDTH:
                matrix = byte_ids.take(
                    starts[rows, None] + np.arange(width + 1), mode="clip"
                )
                matrix[np.arange(width + 1) >= lengths[rows, None]] = NO_MERGE_RANK
                yield from _merge_rows(rows, matrix, self._pairs)
            else:
                for row in rows:
                    ids = _merge_from_heap(pieces[row].as_py(), self.vocabulary.ranks)
                    yield np.array([row]), np.array([ids], np.int32)

    @functools.cached_property
    def _tokens(self) -> pa.BinaryArray:
        return pa.array(self.vocabulary.ranks.keys(), pa.binary())

    @functools.cached_property
    def _ids(self) -> pa.Int32Array:
        return pa.array(self.vocabulary.ranks.values(), pa.int32())

    @functools.cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    @functools.cached_property
    def _pairs(self) -> "PairTable":
        return PairTable(self.vocabulary.ranks)


class PairTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token id."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()
        self._bits = len(keys).bit_length() + 2
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._merged = np.full(2**self._bits, NO_MERGE_RANK, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == -1
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE_RANK`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != -1)]
            slots[probing] = self._next(slots[probing])
        return self._merged[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - self._bits).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


def _merge_rows(
    rows: np.ndarray, tokens: np.ndarray, pairs: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to a matrix whose last column is padding, yielding rows as they finish.

    ``ranks[r, c]`` is the rank of the pair at ``c`` and ``c + 1``; a merge updates only two ranks.
    """
    ranks = pairs.rank(tokens, np.roll(tokens, -1, axis=1))
    while len(rows):
        merge_col = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), merge_col]
        can_merge = merged != NO_MERGE_RANK
        yield rows[~can_merge], tokens[~can_merge]

        width = tokens.shape[1]
        mask = can_merge[:, None] & (np.arange(width) != merge_col[:, None] + 1)
        tokens = tokens[mask].reshape(-1, width - 1)
        ranks = ranks[mask].reshape(-1, width - 1)
        rows = rows[can_merge]
        merge_col = merge_col[can_merge]
        merged = merged[can_merge]
        row_idx = np.arange(len(rows))
        tokens[row_idx, merge_col] = merged
        ranks[row_idx, merge_col] = pairs.rank(merged, tokens[row_idx, merge_col + 1])
        # At column 0, index -1 wraps around to the last column, which is padding.
        ranks[row_idx, merge_col - 1] = pairs.rank(
            tokens[row_idx, merge_col - 1], merged
        )


def _merge_from_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a long piece with a heap and linked list, in the same order as :func:`_merge_rows`."""
    next_pos = list(range(1, len(piece) + 2))
    prev_pos = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (end := next_pos[next_pos[start]]) <= len(piece):
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, next_pos[start], end))

    for position in range(len(piece)):
        push_candidate(position)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] == middle and next_pos[middle] == end:
            next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
            push_candidate(prev_pos[start])
            push_candidate(start)
    boundaries = [
        position for position, successor in enumerate(next_pos) if successor is not None
    ]
    return [ranks[piece[start:end]] for start, end in itertools.pairwise(boundaries)]
