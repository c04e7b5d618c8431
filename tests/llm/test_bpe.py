import hashlib
import random
import struct
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import get_physical_plan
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
from tillcast.llm.bpe import (
    BpeCodec,
    Vocabulary,
    with_decoded_bytes,
    with_round_trip,
    with_token_ids,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


def make_tiktoken_encoder(vocabulary):
    options = {"mergeable_ranks": vocabulary.ranks, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, **options
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(ASSIGNED_CHARACTERS) | st.text("a 's\n1.")))
def test_encode_matches_tiktoken_on_arbitrary_text(codec, expected_ids, texts):
    encoded = codec.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(expected_ids, texts))


def test_encodes_pieces_below_and_above_matrix_width_limit(codec, expected_ids):
    rng = random.Random(0)
    lengths = [*range(1, 35), 255, 256, 257, 511, 512, 513, 5000]
    alphabets = ("a", "=-", "thé")
    texts = [
        "".join(rng.choices(letters, k=n)) for n in lengths for letters in alphabets
    ]
    texts += ["\x1c\x1d a\x85b ᠎c​  ﻿", "<|endoftext|> it's I'LL 12345 ½"]
    encoded = codec.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(expected_ids, texts))


def test_ties_merge_leftmost_first_and_in_vocabulary_piece_is_one_token():
    small_vocab = Vocabulary(
        BYTE_RANKS | {b"aa": 300, b"bc": 301, b"ab": 302, b"xyz": 900}
    )
    texts = ["aaa", "abc", "aaaaab", "xyz", "xyzx"]
    encoded = (
        BpeCodec(small_vocab).encode([text.encode() for text in texts]).to_pylist()
    )
    assert encoded[:2] == [[300, 97], [97, 301]] and encoded[3] == [900]
    assert encoded == list(map(make_tiktoken_encoder(small_vocab), texts))


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    rows += [(9, generate_text(1, 400_000)), (9, "z" * 10**5)]
    result = with_decoded_bytes(
        with_token_ids(create_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert collect_row_counts(result, "doc_id", "decoded") == Counter(
        (i, (t or "").encode()) for i, t in rows
    )


def test_single_pass_round_trip_matches_encode_then_decode(spark, vocabulary):
    docs = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 500)])
    )
    two_pass_df = with_decoded_bytes(with_token_ids(docs, vocabulary), vocabulary)
    assert collect_row_counts(with_round_trip(docs, vocabulary)) == collect_row_counts(
        two_pass_df
    )


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, None),
        (2, [104, None]),
        (3, [104, 999]),
        (4, [-1]),
        (5, []),
        (6, [104, 105]),
    ]
    result = with_decoded_bytes(
        create_df(spark, rows, "n int, token_ids array<int>"), Vocabulary(BYTE_RANKS)
    )
    decoded = [value for _, value in sorted(collect_row_counts(result, "n", "decoded"))]
    assert decoded == [None, None, None, None, b"", b"hi"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_handles_empty_input_and_preserves_other_columns(spark):
    def round_trip(docs):
        return with_decoded_bytes(
            with_token_ids(docs, Vocabulary(BYTE_RANKS)), Vocabulary(BYTE_RANKS)
        )

    assert round_trip(create_documents_df(spark, [])).collect() == []
    assert_preserves_other_columns(
        round_trip, create_documents_df(spark, [(1, "a")]), "ids", "n_tokens"
    )


def test_matches_tiktoken_on_sample_documents(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed, text.encode())),
        )

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.bpe_round_trip(spark, sample_dir)
    assert collect_row_counts(result) == Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in rows
    )
    assert get_physical_plan(result).count("by_segment(") == 1
