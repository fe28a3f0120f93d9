"""Test token budgets against hand-computed values and sampling against a brute-force reference."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, xxhash64

from footfall.llm import mixing, queries
from footfall.llm.documents import document_key
from footfall.llm.mixing import MixtureConfig, allocate_leaf_budgets, sample_mixture
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_dataframe,
    split,
    add_clashing_columns,
)
from tests.support import assert_same_rows, read_rows

SCHEMA = "doc_id long, text string, domain string, lang string, source string, n long"
UNIFORM_WEIGHTS = {"domain": {}, "lang": {}, "source": {}}
AVAILABLE_TOKENS = {
    "web/en/a": 1_000,
    "web/en/b": 10,
    "web/de/a": 1_000,
    "books/en/c": 1_000,
}


def compute_budgets(
    spark, available_tokens: dict[str, int], config: MixtureConfig
) -> list[int | None]:
    sizes_df = create_dataframe(
        spark, available_tokens.items(), "path string, tokens long"
    )
    rows = allocate_leaf_budgets(
        sizes_df.withColumn("path", F.split("path", "/")), config
    ).collect()
    budget_by_path = {"/".join(row.path): row.budget for row in rows}
    return [budget_by_path.get(path) for path in available_tokens]


@pytest.mark.parametrize(
    "changes, recipe, expected",
    [
        ({}, MixtureConfig(UNIFORM_WEIGHTS, 800), [190, 10, 200, 400]),
        ({"web/en/a": 50}, MixtureConfig(UNIFORM_WEIGHTS, 800), [50, 10, 340, 400]),
        (
            {"web/en/a": 50, "web/de/a": 40},
            MixtureConfig(UNIFORM_WEIGHTS, 800),
            [50, 10, 40, 700],
        ),
        ({}, MixtureConfig(UNIFORM_WEIGHTS, 800, max_epochs=3), [170, 30, 200, 400]),
        (
            {},
            MixtureConfig(UNIFORM_WEIGHTS, 10**15, max_epochs=2),
            [2_000, 20, 2_000, 2_000],
        ),
        (
            {},
            MixtureConfig(UNIFORM_WEIGHTS | {"domain": {"books": 0}}, 800),
            [390, 10, 400, None],
        ),
        (
            {},
            MixtureConfig(UNIFORM_WEIGHTS | {"lang": {"en": 9, ("web", "en"): 3}}, 800),
            [290, 10, 100, 400],
        ),
        (
            {"web/en/b": 0},
            MixtureConfig(UNIFORM_WEIGHTS, corpus_share=0.4),
            [300, None, 300, 600],
        ),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, changes, recipe, expected
):
    assert compute_budgets(spark, AVAILABLE_TOKENS | changes, recipe) == expected


def test_rounding_equal_shares_preserves_total_budget(spark):
    budgets = compute_budgets(
        spark,
        {f"web/en/{n}": 100 for n in range(7)},
        MixtureConfig(UNIFORM_WEIGHTS, 100),
    )
    assert sorted(budgets) == [14] * 5 + [15] * 2


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    leaves = [("web", "en", "hot")] * 20
    leaves += [("web", "en", "rare"), ("web", None, None), (None, "", "x")]
    rows = [
        (n, f"text {n}", *rng.choice(leaves), rng.randint(1, 60)) for n in range(900)
    ]
    edge_case_rows = [(None, None, *leaves[0], 5), (1, "other", *leaves[0], 9)]
    edge_case_rows.append((901, "long", *leaves[0], 5_000))
    rows_without_tokens = [(902, "", *leaves[0], 0), (903, None, *leaves[0], None)]
    return create_dataframe(
        spark, [*rows, *rows[:30], *edge_case_rows, *rows_without_tokens], SCHEMA
    )


def brute_force_mixture(docs, config: MixtureConfig) -> list[tuple]:
    sizes_df = docs.select(
        "doc_id", "text", config.path().alias("path"), col("n").alias("tokens")
    )
    epochs = [lit(epoch).cast("long") for epoch in range(config.max_epochs)]
    sort_keys = array(
        *(xxhash64(lit(config.seed), epoch, document_key()) for epoch in epochs)
    )
    rows = sizes_df.filter("tokens > 0").withColumn("lots", sort_keys).collect()
    sampled = []
    for leaf in allocate_leaf_budgets(sizes_df, config).collect():
        remaining_budget = leaf.budget
        for epoch in range(config.max_epochs):
            rows_by_sort_key = defaultdict(list)
            for row in rows:
                if row.path == leaf.path:
                    rows_by_sort_key[row.lots[epoch]].append(row)
            for _, tied_rows in sorted(rows_by_sort_key.items()):
                if remaining_budget > 0:
                    sampled += [(row.doc_id, row.text, epoch) for row in tied_rows]
                    remaining_budget -= sum(row.tokens for row in tied_rows)
    return sampled


@pytest.mark.parametrize("stratum_bits, broadcast_leaves", [(8, 100), (2, 0)])
def test_samples_each_leaf_in_epoch_and_hash_order(
    docs, monkeypatch, stratum_bits, broadcast_leaves
):
    monkeypatch.setattr(mixing, "STRATUM_BITS", stratum_bits)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_LEAVES", broadcast_leaves)
    config = MixtureConfig(
        UNIFORM_WEIGHTS | {"source": {"hot": 9}}, corpus_share=0.8, max_epochs=3, seed=5
    )
    rows = sample_mixture(
        add_clashing_columns(docs, "epoch").repartition(stratum_bits), "n", config
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.epoch) for row in rows],
        brute_force_mixture(docs, config),
    )
    assert {row.epoch for row in rows} == {0, 1, 2}
    assert_clashing_columns_preserved(rows)


def test_different_seeds_sample_different_documents(docs):
    configs = (
        replace(MixtureConfig(UNIFORM_WEIGHTS, 3_000), seed=seed) for seed in (1, 2)
    )
    first_sample, second_sample = (
        set(sample_mixture(docs, "n", config).collect()) for config in configs
    )
    assert first_sample != second_sample


def test_empty_input_or_zero_budget_returns_no_rows(spark, docs):
    assert (
        sample_mixture(
            create_dataframe(spark, [], SCHEMA), "n", MixtureConfig(UNIFORM_WEIGHTS)
        ).collect()
        == []
    )
    assert (
        sample_mixture(
            docs, "n", MixtureConfig(UNIFORM_WEIGHTS, total_tokens=0)
        ).collect()
        == []
    )


def test_query_matches_domain_weights(spark, large_dir):
    total_words = sum(
        len(split(row["text"])) for row in read_rows(large_dir, "documents")
    )
    shares = Counter()
    for row in queries.training_mixture(spark, large_dir).collect():
        shares[row.domain] += row.n_words / total_words
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.3, "encyclopedias": 0.2}, abs=0.01
    )
