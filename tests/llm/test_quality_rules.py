"""Test text statistics against a Python reference and learned rules against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.decision_list import Condition, Rule, learn_rules
from footfall.llm.quality_rules import apply_rules, fit_rules
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_unique_words,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    create_dataframe,
    split,
    add_clashing_columns,
)
from tests.support import assert_same_rows, read_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_base_verdict(doc_id: int | None, text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_computes_statistics_for_edge_case_long_and_repetitive_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab#<  \n\t", k=rng.randrange(80))) for _ in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, prose("long", 150_000)], 100),
    ]
    docs = add_clashing_columns(documents(spark, rows), "n_words", "KEPT")
    verdicts = apply_rules(docs, []).drop("text").collect()
    actual = [
        [row[name] for name in (*BASE_COLUMNS, "base_failed")] for row in verdicts
    ]
    assert_same_rows(actual, [expected_base_verdict(*row) for row in rows])
    assert all(row.kept is not row.base_failed for row in verdicts)
    assert_clashing_columns_preserved(verdicts)


def test_base_rules_accept_values_at_thresholds(spark):
    repeated_words = make_unique_words("r", 15) + ["x"] + make_unique_words("r", 15)
    texts = [
        make_unique_words("w", 49),
        make_unique_words("w", 50),
        *(repeated_words + make_unique_words("w", n) for n in (28, 29)),
    ]
    verdicts_df = apply_rules(documents(spark, enumerate(map(" ".join, texts))), [])
    assert [row.kept for row in sorted(verdicts_df.collect())] == [
        False,
        True,
        False,
        True,
    ]


def test_reports_first_matching_rule_without_udfs_or_shuffles(spark):
    is_long = Condition("n_words", True, 70)
    is_symbol_heavy = Condition("symbols_per_word", True, 0.5)
    texts = [
        make_unique_words("#", 80),
        make_unique_words("#", 60),
        make_unique_words("w", 80),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    verdicts_df = apply_rules(
        docs, [Rule((is_long, is_symbol_heavy)), Rule((is_symbol_heavy,))]
    )
    assert [(row.rejected_by, row.kept) for row in sorted(verdicts_df.collect())] == [
        ("n_words > 70 AND symbols_per_word > 0.5", False),
        ("symbols_per_word > 0.5", False),
        (None, True),
    ]
    plan = get_executed_plan(verdicts_df.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(3)
    train_features, test_features = (
        {name: rng.random(6_000) for name in "abcd"} for _ in range(2)
    )

    def compute_labels(features: dict) -> np.ndarray:
        return (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_rules(
        train_features,
        compute_labels(train_features) ^ (rng.random(6_000) < 0.03),
        20,
        10,
    )
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (
        np.mean(predicted == compute_labels(test_features)) >= 0.99 and len(rules) <= 8
    )


@pytest.mark.parametrize(
    "given", [[], [(0, 1), (1, 1)], [(0, None), (None, 0), (1, 0), (1, 1)]]
)
def test_learns_no_rules_without_both_classes(spark, given):
    labels = create_dataframe(spark, given, "doc_id long, quality int")
    assert fit_rules(documents(spark, enumerate(map(prose, range(2)))), labels) == []


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    labels = create_dataframe(spark, [(1, 0)], "doc_id long, quality int")
    assert apply_rules(docs, fit_rules(docs, labels)).collect() == []


def test_rules_generalize_to_held_out_labels(spark, large_dir):
    docs = queries.documents(spark, large_dir)
    labels = queries.table(spark, large_dir, "labels")
    rules = fit_rules(docs, labels.filter("doc_id % 2 = 0"), max_examples=1_000)
    held_out_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    rows = (
        apply_rules(held_out_df, rules)
        .filter("not base_failed")
        .select("quality", "kept")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality]) >= 0.99
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.03


def test_query_matches_python_reference(spark, sample_dir):
    expected = [
        expected_base_verdict(doc["doc_id"], doc["text"])
        for doc in read_rows(sample_dir, "documents")
    ]
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS, "base_failed"), expected)
