import re

import numpy as np
import pytest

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
from tillcast.llm.decontamination import LeakRules, drop_contaminated, with_leaks
from tillcast.llm.window_search import HammingIndex, simhash, window_simhashes
from tillcast.llm.words import TokenizedTexts


def create_benchmark_df(spark, items):
    return create_df(spark, list(items), "item_id long, text string")


def collect_leaks(spark, texts, items, rules=LeakRules()):
    result = with_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        rules,
    )
    return [leaks for _, leaks in sorted(collect_row_counts(result, "doc_id", "leaks"))]


def test_ngram_hashes_match_iff_words_match():
    long_word = b"x" * 17
    words = TokenizedTexts(
        [
            b" a  %s\tb" % long_word,
            b"",
            b"a %s b a %sy b a\x00 %s b" % (long_word, long_word, long_word),
        ]
    )
    ngrams = [tuple(words.run(start, 3)) for start in range(len(words.owner) - 2)]
    hashes = words.run_hashes(3).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes)))
        < len(ngrams)
    )
    assert words.first.tolist() == [0, 3, 3, 12]


def test_window_simhashes_match_direct_computation():
    hashes = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    hashes[50:180] = hashes[0]
    sizes = {1, 2, 3, 30, 31, 62, 63, 64, 127, 500}
    for size, fingerprints in window_simhashes(hashes, sizes):
        sizes = sizes - {size}
        expected = [
            simhash(hashes[start : start + size]) for start in range(201 - size)
        ]
        assert fingerprints.tolist() == expected
    assert sizes == {500}


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=50, dtype=np.uint64).repeat(2)
    flip_masks = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    probes = rng.choice(fingerprints, 4000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert 0 < len(expected[0]) < 8000
    assert HammingIndex(fingerprints, radius).within_radius(probes) == set(
        zip(*expected)
    )


def test_leak_detection_ignores_case_and_punctuation(spark):
    item = f"Größe {generate_text(1, 29)}"
    words = item.split()
    texts = [
        f"{generate_text(2, 7)} {item} {generate_text(3, 9)}",
        "“" + "”,\n".join(words).upper(),
        f"{generate_text(4, 40)} {' '.join(words[:8])} {generate_text(5, 40)}",
        " ".join(reversed(words)),
        " ".join(words[:15]),
        " ".join(words[15:]),
    ]
    actual = collect_leaks(spark, texts, [(7, item)])
    assert actual == [((7, 7, 37, 1.0),), ((7, 0, 30, 1.0),), *[()] * 4]


def test_fuzzy_match_is_verified_by_exact_similarity(spark):
    words = generate_text(1, 60).split()
    one_edit, three_edits = list(words), list(words)
    one_edit[59] = three_edits[10] = three_edits[30] = three_edits[50] = "changed"
    texts = [" ".join(one_edit), " ".join(three_edits)]
    assert collect_leaks(spark, texts, [(1, " ".join(words))]) == [
        ((1, 0, 60, 55 / 57),),
        (),
    ]


@pytest.mark.parametrize(("length", "least"), [(49, 0.8), (59, 0.8), (20, 0.5)])
def test_detects_leak_with_one_word_changed_at_any_position(spark, length, least):
    items = [(i, generate_text(i, length)) for i in range(4)]
    texts, expected = [], []
    for item_id, item in items:
        words, n_shingles = item.split(), length - 4
        for position in range(length):
            # Build a synthetic near match by replacing one word.
            texts.append(
                " ".join([*words[:position], "changed", *words[position + 1 :]])
            )
            n_changed = min(position + 1, length - position, 5)
            expected.append(
                (
                    (
                        item_id,
                        0,
                        length,
                        (n_shingles - n_changed) / (n_shingles + n_changed),
                    ),
                )
            )
    assert (
        collect_leaks(spark, texts, items, LeakRules(min_similarity=least)) == expected
    )


def test_prompt_shared_across_items_is_not_a_leak(spark):
    prompt = generate_text(1, 56)
    items = [(i, f"{prompt} {generate_text(100 + i, 3)}") for i in range(30)]
    actual = collect_leaks(
        spark, [f"{prompt} {generate_text(2, 3)}", items[4][1]], items
    )
    assert actual == [(), ((4, 0, 59, 1.0),)]


def test_detects_excerpts_and_long_lines_of_items(spark):
    long_item = generate_text(1, 5000)
    lines = [generate_text(2, 12), generate_text(3, 20)]
    texts = [" ".join(long_item.split()[2222:2322]), lines[0], lines[1]]
    actual = collect_leaks(spark, texts, [(1, long_item), (2, "\n".join(lines))])
    assert [[leak[0] for leak in leaks] for leaks in actual] == [[1], [], [2]]


def test_detects_excerpt_of_long_item_at_any_offset(spark):
    items = [(length, generate_text(length, length)) for length in (65, 127, 128, 300)]
    texts, expected = [], []
    for item_id, item in items:
        words = item.split()
        for start in range(len(words) - 63):
            excerpt = words[start : start + 64]
            # Add the exact excerpt and a synthetic near match with one word replaced.
            texts += [
                " ".join(excerpt),
                " ".join([*excerpt[:30], "changed", *excerpt[31:]]),
            ]
            expected += [((item_id, 0, 64, 1.0),), ((item_id, 0, 64, 55 / 65),)]
    assert collect_leaks(spark, texts, items) == expected


def test_batched_benchmark_scans_match_single_scan(spark):
    items = [
        (i, f"{generate_text(i, 15 + i)}\n{generate_text(50 + i, 14)}")
        for i in range(6)
    ]
    texts = [" x ".join(text for _, text in items), items[3][1]]
    single_scan_leaks = collect_leaks(spark, texts, items)
    assert list(map(len, single_scan_leaks)) == [6, 1]
    assert (
        collect_leaks(spark, texts, items, LeakRules(passages_per_scan=7))
        == single_scan_leaks
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 20)
    null_id_item = generate_text(2, 20)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, null_id_item), (9, item), (9, item)]
    rows += [
        (10, f"{generate_text(3, 16_380)} {item} {generate_text(4, 100_000)} {item}")
    ]
    result = with_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_row_counts(result, "doc_id", "leaks") == {
        **{(doc_id, ()): 1 for doc_id in range(len(EDGE_CASE_TEXTS))},
        (None, ((None, 0, 20, 1.0),)): 1,
        (9, ((1, 0, 20, 1.0),)): 2,
        (10, ((1, 16_380, 16_400, 1.0),)): 1,
    }


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_leaks(spark, [], [(1, generate_text(1, 20))]) == []
    assert collect_leaks(spark, [generate_text(1, 20)], []) == [()]


def test_preserves_other_columns(spark):
    items = create_benchmark_df(spark, [(1, generate_text(1, 20))])
    docs = create_documents_df(spark, [(1, generate_text(1, 20)), (2, "clean")])
    assert collect_row_counts(drop_contaminated(docs, items)) == {(2, "clean"): 1}
    assert_preserves_other_columns(
        lambda df: drop_contaminated(df, items), docs, "leaks", "item_id"
    )


def test_matches_substring_search_on_sample_documents(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", (text or "").casefold()), ""])

    items = [
        normalize(text) for (text,) in read_sample_rows(sample_dir, "benchmark", "text")
    ]
    docs = [
        (i, normalize(text))
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = {(i, sum(item in text for item in items)): 1 for i, text in docs}
    result = queries.benchmark_leaks(spark, sample_dir)
    assert collect_row_counts(result, "doc_id", "n_items") == expected
    assert "Exchange" not in get_physical_plan(result)
