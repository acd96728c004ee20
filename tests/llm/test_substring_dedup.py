import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardmart.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from wardmart.llm.substring_dedup import HOT_ANCHOR_THRESHOLD, remove_repeated_passages

SYMBOL_LISTS = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3, 9]), max_size=300)


def brute_force_dedup(rows, window):
    tokenized_docs = [split_words(row[1]) for row in rows]
    window_hashes = [
        list(map(hash, zip(*(words[i:] for i in range(window)))))
        for words in tokenized_docs
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = Counter()
    for row, words, doc_hashes in zip(rows, tokenized_docs, window_hashes):
        duplicate_starts = [
            i
            for i, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[row[0], deduped_text, len(words), len(removed_positions)] += 1
    return results


def run_substring_dedup(spark, rows, window=35):
    result_df = remove_repeated_passages(documents(spark, rows), window)
    return collect_row_counts(result_df, "doc_id", "text", "n_words", "n_removed")


@given(SYMBOL_LISTS.filter(len), st.integers(0, 300))
def test_wavelet_tree_ranks(symbols, position):
    symbols, position = np.array(symbols), min(position, len(symbols))
    ranks = WaveletTree(symbols).sorted_rank(symbols, np.full(len(symbols), position))
    assert list(ranks) == [
        (symbols < s).sum() + (symbols[:position] == s).sum() for s in symbols
    ]


@settings(deadline=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.integers(1, 12), st.integers(1, 3))
def test_matching_statistics_match_brute_force(indexed, other, depth, min_occurrences):
    indexed, query = [*indexed, SEPARATOR], (other + indexed) * 3
    ngram_counts = Counter(
        tuple(indexed[start : start + n])
        for n in range(1, depth + 1)
        for start in range(len(indexed) - n)
    )
    frequent_ngrams = {
        ngram
        for ngram, count in ngram_counts.items()
        if count >= min_occurrences and SEPARATOR not in ngram
    }
    expected = [
        sum(
            tuple(query[start:end]) in frequent_ngrams
            for end in range(start + 1, len(query) + 1)[:depth]
        )
        for start in range(len(query))
    ]
    index = FMIndex(np.array(indexed), depth)
    assert (
        list(index.matching_statistics(np.array(query, int), min_occurrences))
        == expected
    )


def test_removes_all_copies_only_when_repeat_reaches_window_length(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    rows = [
        (1, f"one {passage} two {short_passage} three"),
        (2, f"four {short_passage} five\n\n" + passage.replace(" ", "\t ")),
        (3, passage.upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert (result[1].text, result[1].removed) == (
        f"one two {short_passage} three",
        [(1, 35)],
    )
    assert (result[2].text, result[2].removed) == (
        f"four {short_passage} five",
        [(36, 35)],
    )
    assert (result[3].n_removed, result[3].removed) == (0, [])


def test_handles_edge_cases_and_repeats_within_document(spark):
    rows = make_edge_case_rows() + [
        (1, "la " * 35),
        (2, "do " * 36),
        (3, "mi fa so " * 3000),
        (4, f"{generate_text(1, 40)} between {generate_text(1, 40)}"),
        (5, " ".join(split_words(generate_text(908, 400_000))[200_000:203_000])),
    ]
    assert run_substring_dedup(spark, rows) == brute_force_dedup(rows, 35)


def test_handles_hot_anchors_from_duplicates_and_common_passages(spark):
    original = generate_text(1, 120)
    line = generate_text(2, 20)
    passage = generate_text(3, 50)
    texts = [original] * (3 * HOT_ANCHOR_THRESHOLD) + [
        apply_random_edits(original, n, n % 4) for n in range(5 * HOT_ANCHOR_THRESHOLD)
    ]
    texts += [
        f"{generate_text(n, 20, 2)} {line} {generate_text(-n - 1, 20, 2)}"
        for n in range(3 * HOT_ANCHOR_THRESHOLD)
    ]
    texts += [
        f"{generate_text(n, 30)} {passage} {generate_text(n + 9000, 30)}"
        for n in range(10, 3 * HOT_ANCHOR_THRESHOLD)
    ]
    rows = [
        *enumerate(texts),
        *[(None, generate_text(4, 40))] * (3 * HOT_ANCHOR_THRESHOLD),
        (-1, generate_text(4, 40)),
    ]
    assert run_substring_dedup(spark, rows) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 4, 11])
def test_matches_brute_force_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    vocab_size = {1: 9000, 4: 10, 11: 2}[window]
    rows = [(n, generate_text(n, rng.randrange(60), vocab_size)) for n in range(90)]
    assert run_substring_dedup(spark, rows, window) == brute_force_dedup(rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert run_substring_dedup(spark, rows) == brute_force_dedup(rows, 35)
