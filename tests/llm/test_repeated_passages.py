"""Test the FM-index and substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries, statements
from footfall.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from footfall.llm.repeated_passages import RepeatSearchConfig, remove_repeats
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_unique_words,
    make_edge_case_rows,
    prose,
    split,
    list_staged_tables,
    add_clashing_columns,
)
from tests.support import assert_same_rows, connect_duckdb

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=14), min_size=1, max_size=5
)


def brute_force_repeated_passages(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [split(text) for _, text in rows]
    windows = [
        list(zip(*(words[shift:] for shift in range(window_size)))) for words in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), words, doc_windows in zip(rows, texts, windows):
        removed_positions = {
            pos + n
            for pos, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for n in range(window_size)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
    return result


def outcome(row) -> tuple:
    removed_positions = [
        pos for span in row.removed_spans for pos in range(span.start, span.end)
    ]
    return row.doc_id, row.n_words, row.n_removed, removed_positions, split(row.text)


def test_wavelet_tree_ranks_are_correct_and_size_is_near_entropy():
    _, sequence, counts = np.unique(
        np.random.default_rng(1).zipf(1.6, 20_000),
        return_inverse=True,
        return_counts=True,
    )
    tree = WaveletTree(sequence)
    symbols = np.arange(len(counts))
    for end in (0, 1, 64, 777, len(sequence)):
        [ranks] = tree.rank(symbols, np.full((1, len(symbols)), end))
        assert (ranks == np.bincount(sequence[:end], minlength=len(counts))).all()
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert 8 * tree.bits.words.nbytes <= entropy + len(sequence)


@given(PASSAGES, st.integers(1, 3))
def test_matching_statistics_match_brute_force(passages, min_count):
    concatenated = [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
    text = np.unique(concatenated, return_inverse=True)[1]
    substring_counts = Counter(
        tuple(sequence[start:end])
        for sequence in passages
        for end in range(len(sequence) + 1)
        for start in range(end)
    )
    ends = np.arange(len(text))
    expected = [
        sum(
            substring_counts[tuple(concatenated[start:stop])] >= min_count
            for start in range(stop)
        )
        for stop in ends
    ]
    actual = FmIndex(text).matching_statistics(
        text, ends, np.full(len(ends), min_count), len(text)
    )
    assert actual.tolist() == expected


@given(
    st.lists(st.text("ab", min_size=1, max_size=80), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_skipping_resolved_windows_does_not_change_matches(passages, window_size):
    stream = np.unique(list(" ".join(passages) + " "), return_inverse=True)[1]
    min_counts = np.resize([2, 1, 2], len(passages))
    windows = {
        (n, pos): passage[pos : pos + window_size]
        for n, passage in enumerate(passages)
        for pos in range(len(passage) - window_size + 1)
    }
    window_counts = Counter(windows.values())
    expected = {
        (n, pos)
        for (n, pos), window in windows.items()
        if window_counts[window] >= min_counts[n]
    }
    matches = zip(*FmIndex(stream).long_matches(stream, min_counts, window_size))
    assert {
        (n, pos)
        for n, start, end in matches
        for pos in range(start, end - window_size + 1)
    } == expected


def test_handles_edge_cases_long_texts_and_window_size_boundaries(spark):
    full_window = make_unique_words("w", 35)
    partial_window = make_unique_words("s", 34)
    repeated_words = make_unique_words("t", 40)
    texts = [
        full_window,
        [*make_unique_words("a", 20), *full_window, "x", *partial_window],
        [*partial_window, "y", *repeated_words, "z", *repeated_words],
        [word.upper() for word in full_window],
        ["same"] * 35,
        ["echo"] * 36,
        ["tick", "tock"] * 300,
        [*prose("long", 80_000).split(), *repeated_words[3:]],
    ]
    rows = [*make_edge_case_rows(), *enumerate(map(" ".join, texts), 100)]
    cleaned_rows = remove_repeats(
        add_clashing_columns(documents(spark, rows), "n_words")
    ).collect()
    assert_same_rows(
        map(outcome, cleaned_rows), brute_force_repeated_passages(rows, 35)
    )
    assert {row[:2] for row in cleaned_rows if not row.n_removed} <= set(rows)
    assert_clashing_columns_preserved(cleaned_rows)


@pytest.mark.parametrize("crowd", [2, 10_000])
def test_result_is_independent_of_sharding_and_anchor_skew(spark, crowd):
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(90)))) for n in range(150)]
    config = RepeatSearchConfig(
        9, anchor_words=3, passages_per_anchor=crowd, passages_per_shard=20
    )
    cleaned_rows = remove_repeats(documents(spark, rows), config).collect()
    assert_same_rows(map(outcome, cleaned_rows), brute_force_repeated_passages(rows, 9))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        " keep\tthis\n\na b  c\nand\r\nthis ",
        "first\na\tb c \n",
        "a b c last",
        None,
    ]
    cleaned_df = remove_repeats(
        documents(spark, enumerate(texts)), RepeatSearchConfig(3)
    )
    expected = [" keep\tthis\n\nand\r\nthis ", "first", "last", None]
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_merges_adjacent_spans_only_within_a_document(spark):
    texts = ["a b c d e f", "a b c x d e f", "y z a b c", "no repeat here", "d e f"]
    cleaned_rows = remove_repeats(
        documents(spark, enumerate(texts)), RepeatSearchConfig(3)
    ).collect()
    spans = [list(map(tuple, row.removed_spans)) for row in sorted(cleaned_rows)]
    assert spans == [[(0, 6)], [(0, 3), (4, 7)], [(2, 5)], [], [(0, 3)]]


def test_only_spans_table_remains_staged(spark):
    tables_before = list_staged_tables(spark)
    cleaned_df = remove_repeats(
        documents(spark, enumerate(["a b c d", "a b c"])), RepeatSearchConfig(3)
    )
    assert len(list_staged_tables(spark) - tables_before) == 1
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(["d", ""]))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir).execute(statements.REMOVED_REPEATS_SQL).fetchall()
    )
    assert_same_rows(queries.removed_repeats(spark, sample_dir), expected)
