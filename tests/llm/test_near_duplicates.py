"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from footfall.llm import near_duplicates, queries, statements
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
)
from footfall.llm.one_permutation import LshBanding, bin_minima, densify
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_unique_words,
    make_edge_case_rows,
    prose,
    split,
    add_clashing_columns,
)
from tests.support import assert_same_rows, connect_duckdb


def brute_force_pairs(rows: list[tuple], shingle_size: int = 5) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    result = []
    for (doc_id, _), shingles, doc_group in zip(rows, shingle_sets, groups):
        member_ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == doc_group and row[0] is not None
        ]
        canonical_id = min(member_ids, default=None)
        result.append((doc_id, len(shingles), canonical_id, doc_id == canonical_id))
    return result


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def test_groups_edge_cases_transitive_chains_and_near_threshold_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 8_000)
    rng = random.Random(2)
    long_text = prose("long", 60_000)
    chain = [
        " ".join(make_unique_words("c", 104, start))
        for start in rng.sample(range(0, 200, 8), 25)
    ]
    variants = [
        replace_random_words(make_unique_words("g", 150), rng.randint(1, 4), rng)
        for _ in range(120)
    ]
    shared_prefix_texts = [
        long_text,
        long_text + " tail",
        long_text[: len(long_text) // 2] + prose("other", 30_000),
    ]
    lengths = ("t", 84), ("t", 104), ("m", 83), ("m", 104)
    boundary_texts = [
        " ".join(make_unique_words(prefix, length)) for prefix, length in lengths
    ]
    texts = [
        *chain,
        *variants,
        *shared_prefix_texts,
        *boundary_texts,
        prose(93).upper(),
        prose(93) + " end",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    groups_df = duplicate_groups(
        add_clashing_columns(documents(spark, rows), "kept", "component_id")
    )
    assert_same_rows(groups_df, brute_force_pairs(rows))


def test_links_similar_nodes_when_neither_matches_bucket_hub(spark):
    # With a single bin, all texts with the same minimum hash fall into one LSH bucket.
    texts = [
        make_unique_words("s", 300) + make_unique_words(f"own{n // 2}-", 90) + [f"x{n}"]
        for n in range(24)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    groups_df = duplicate_groups(
        documents(spark, rows), SimilarityConfig(banding=LshBanding(bands=1, rows=1))
    )
    assert_same_rows(groups_df, brute_force_pairs(rows))


def test_intermediate_row_count_is_linear_in_group_size(spark):
    nodes_df = spark.range(30_000).select(
        col("id").alias("node"), lit([7]).alias("signature")
    )
    members_df = near_duplicates.find_candidate_buckets(nodes_df)
    assert near_duplicates.star_edges(members_df).count() == 29_999

    components_df = members_df.withColumns(
        {"component": least("node", lit(2)), "size": lit(100)}
    )
    tile_sizes = dict(
        near_duplicates.tile_unresolved_buckets(components_df)
        .groupBy("column")
        .count()
        .collect()
    ).values()
    assert sum(tile_sizes) <= 30_000 + 2 * len(tile_sizes) and max(tile_sizes) <= 600


def test_keeps_one_unmodified_row_per_group(spark):
    rows = drop_near_duplicates(
        add_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    canonical_rows = {
        row
        for row, (*_, is_canonical) in zip(
            make_edge_case_rows(), brute_force_pairs(make_edge_case_rows())
        )
        if is_canonical
    }
    assert_same_rows([row[:2] for row in rows], canonical_rows)
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("operator", [duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_minhash_estimates_jaccard_and_lsh_finds_all_similar_pairs(size):
    rng = np.random.default_rng(size)
    banding = LshBanding()
    unions = rng.integers(2**64, size=(400, size), dtype=np.uint64)
    supersets = np.sort(unions)
    subsets = np.sort(unions[:, : size * 4 // 5])
    left, right = (
        densify(*bin_minima(sets, banding.bins)) for sets in (supersets, subsets)
    )
    assert np.mean(left == right) == pytest.approx(0.8, abs=0.01)

    differences = (banding.signatures(supersets) ^ banding.signatures(subsets)).view(
        np.uint64
    )
    assert (differences == 0).any(axis=1).all()
    assert np.bitwise_count(differences).sum(
        axis=1
    ).max() <= banding.max_differing_bits(0.8)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .execute(statements.NEAR_DUPLICATE_GROUPS_SQL)
        .fetchall()
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
