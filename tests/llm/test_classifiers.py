"""Tests for the quality and toxicity classifiers, evaluated on held-out labels."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from footfall.llm import queries
from footfall.llm.compression_classifier import (
    fit_classifier,
    fit_isotonic_curve,
    score_quality,
)
from footfall.llm.documents import sample_labelled_documents
from footfall.llm.factorization import FactorizationMachine
from footfall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    create_dataframe,
    add_clashing_columns,
)
from tests.support import assert_same_rows, read_rows

CLASSIFIERS = {
    "quality": (fit_classifier, score_quality),
    "toxic": (fit_toxicity, score_toxicity),
}
QUERIES = {
    "quality": (queries.quality_scores, 0, 5),
    "toxic": (queries.toxicity_scores, 2, 4),
}


def create_labels_df(spark, label: str, rows):
    return create_dataframe(spark, rows, f"doc_id long, {label} int")


def score_texts(spark, score_fn, model, texts) -> list[float]:
    rows = (
        score_fn(documents(spark, enumerate(texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    return [row.score for row in sorted(rows)]


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir, label):
    query, fold, num_folds = QUERIES[label]
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    true_labels = {row["doc_id"]: row[label] for row in read_rows(large_dir, "labels")}
    eval_rows = [
        (true_labels[r.doc_id], r.predicted, r.score)
        for r in rows
        if r.held_out and r[0] in true_labels
    ]
    actual, predicted, scores = np.array(eval_rows).T
    assert (
        min(np.mean(predicted[actual == class_id] == class_id) for class_id in (0, 1))
        >= 0.9
    )
    assert np.mean((scores - actual) ** 2) <= 0.02


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, tmp_path, label
):
    query, fold, num_folds = QUERIES[label]
    held_out = crc32(col("doc_id").cast("string")) % num_folds == fold
    flipped = when(held_out, 1 - col(label)).otherwise(col(label))
    overrides = {
        "labels": {label: flipped},
        "documents": {"lang": lit(""), "source": lit("")},
    }
    for name, columns in overrides.items():
        table = (
            queries.table(spark, sample_dir, name).withColumns(columns).repartition(3)
        )
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir).collect())


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize(
    "given", [[], [(3, 1), (90, 1)], [(0, 0), (1, 1), (6, 1), (90, 0), (91, 1)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, label, given):
    fit_fn, score_fn = CLASSIFIERS[label]
    docs = add_clashing_columns(documents(spark, make_edge_case_rows()), "score")
    rows = score_fn(docs, fit_fn(docs, create_labels_df(spark, label, given))).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    assert_clashing_columns_preserved(rows)


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_empty_input_returns_empty_result(spark, label):
    (fit_fn, score_fn), docs = CLASSIFIERS[label], documents(spark, [])
    assert (
        score_fn(docs, fit_fn(docs, create_labels_df(spark, label, [(1, 1)]))).collect()
        == []
    )


def test_sample_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    docs = documents(spark, [*enumerate("abcdef"), (0, "z"), (None, "n"), (6, None)])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (6, 0),
    ]
    labels = create_labels_df(spark, "toxic", label_rows)
    sample = sample_labelled_documents(docs, labels, "toxic", 10).drop("lot")
    assert_same_rows(sample, [(0, 1, "z"), (4, 0, "e"), (6, 0, "")])
    assert sample_labelled_documents(docs, labels, "toxic", 2).count() == 2


def test_quality_score_reflects_entire_long_document(spark):
    # Synthetic low-quality text: uppercase words separated by symbols.
    def make_junk(seed: int, length: int = 120) -> str:
        return "!! ## ".join(prose(seed, length).upper().split())

    docs = documents(
        spark, [(n, prose(n) if n % 2 else make_junk(n)) for n in range(200)]
    )
    model = fit_classifier(
        docs, create_labels_df(spark, "quality", [(n, n % 2) for n in range(200)])
    )
    texts = [
        prose(-1, 300) + make_junk(-2, 100_000),
        make_junk(-3, 300) + prose(-4, 100_000),
    ]
    junk_score, prose_score = score_texts(spark, score_quality, model, texts)
    assert junk_score < 0.1 and prose_score > 0.9


def test_isotonic_regression_pools_adjacent_violators():
    curve = fit_isotonic_curve(
        np.array([1, 2, 3, 3, 4, 5.0]), np.array([0, 1, 0, 0, 1, 1.0])
    )
    assert curve == ([1, 2, 3, 4, 5], [0, 1 / 3, 1 / 3, 1, 1])


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    features = [0, 2, 3, 5]
    interactions = sum(
        model.factors[i] @ model.factors[j] for i, j in combinations(features, 2)
    )
    log_odds = model.bias + model.weights[features].sum() + interactions
    [probability] = model.probabilities(np.isin([range(6)], features).astype(float))
    assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_term_interactions_that_linear_model_misses(spark):
    # The insults and groups are fictional. Each insult is toxic only towards one group, so each
    # individual term is equally frequent in toxic and non-toxic text.
    def make_example(index: int) -> tuple[str, int]:
        insult, group = index % 2, index // 2 % 2
        pair = ["grubnik", "zorply"][insult], ["wexans", "quillfolk"][group]
        words = [*prose(index, 25).split(), *pair]
        random.Random(index).shuffle(words)
        return " ".join(words), int(insult == group)

    texts, targets = zip(*map(make_example, range(1_200)))
    docs = documents(spark, enumerate(texts))
    labels = create_labels_df(spark, "toxic", enumerate(targets[:900]))

    def accuracy(rank: int) -> float:
        model = fit_toxicity(docs, labels, rank=rank)
        scores = score_texts(spark, score_toxicity, model, texts[900:])
        return np.mean((np.array(scores) >= 0.5) == targets[900:])

    assert accuracy(rank=8) >= 0.97 and accuracy(rank=0) <= 0.65


def test_detects_insult_variant_at_end_of_long_document(spark):
    # The insult is fictional.
    texts = [prose(n, 40) + " grubnik" * (n % 5 == 0) for n in range(400)]
    labels = create_labels_df(
        spark, "toxic", [(n, int(n % 5 == 0)) for n in range(400)]
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    long_text = prose("a", 40) * 4_000
    test_texts = [long_text, long_text + " GRUBNIKS!", None, ""]
    non_toxic_docs = drop_toxic(
        documents(spark, enumerate(test_texts)), model, queries.SCORE_THRESHOLD
    )
    assert_same_rows(non_toxic_docs, [(0, long_text), (2, None), (3, "")])
