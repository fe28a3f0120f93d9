"""Test sketch estimates against the exact overlap of texts made of unique words."""

import re

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.fingerprints import (
    Sketcher,
    from_fingerprint,
    to_fingerprint,
    with_sketches,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_unique_words,
    make_edge_case_rows,
    get_executed_plan,
    create_dataframe,
    add_clashing_columns,
)
from tests.support import assert_same_rows

SKETCHER = Sketcher()


def make_text_with_shingles(start: int, num_shingles: int) -> str:
    return " ".join(make_unique_words("w", num_shingles + 4, start))


def compute_pair_similarities(
    spark, pairs: list[tuple], sketcher: Sketcher = SKETCHER
) -> list[tuple]:
    """Return each pair's Jaccard similarity and the containment of the first text in the second."""
    numbered_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_dataframe(spark, numbered_pairs, "n int, a string, b string")
    sketch_cols = col("left"), col("right")
    metrics = sketcher.resemblance(*sketch_cols), sketcher.containment(*sketch_cols)
    rows = (
        with_sketches(pairs_df, sketcher, left="a", right="b")
        .select("n", *metrics)
        .collect()
    )
    return [tuple(row[1:]) for row in sorted(rows)]


def test_similarities_are_exact_when_all_hashes_are_retained(spark):
    pairs = [
        (make_text_with_shingles(0, 100), make_text_with_shingles(50, 150)),
        (make_text_with_shingles(10, 10), make_text_with_shingles(0, 1_000)),
    ]
    assert compute_pair_similarities(spark, pairs, Sketcher(fraction=1)) == [
        (0.25, 0.5),
        (0.01, 1.0),
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = make_text_with_shingles(0, 100_000)
    pairs = [
        (make_text_with_shingles(start, 2_000), long_text)
        for start in (98_000, 99_000, -3_000)
    ]
    contained, half_contained, disjoint = compute_pair_similarities(spark, pairs)
    assert contained == (pytest.approx(0.02, abs=0.005), 1.0)
    assert half_contained == (
        pytest.approx(0.01, abs=0.004),
        pytest.approx(0.5, abs=0.1),
    )
    assert disjoint == (0.0, 0.0)


def test_distinguishes_texts_with_no_hash_below_sampling_threshold(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("One  two", "one\ntwo"),
        ("one two", "two one"),
    ]
    expected = [(1.0, None), (0.0, None), (1.0, None), (0.0, None)]
    assert compute_pair_similarities(spark, pairs, Sketcher(fraction=1e-9)) == expected


@pytest.mark.parametrize("fraction", [1 / 8, 1e-9])
def test_merged_sketches_equal_sketch_of_union(spark, fraction):
    sketcher = Sketcher(fraction)
    texts = (
        make_text_with_shingles(0, 3_000),
        make_text_with_shingles(2_000, 6_000),
        make_text_with_shingles(0, 8_000),
    )
    left, right, union = (sketcher.sketch(lit(text)) for text in texts)
    sketches_df = spark.range(1).select(
        sketcher.merge(left, right).alias("merged"), union.alias("whole")
    )
    merged, expected = sketches_df.first()
    assert merged == expected and len(merged) == pytest.approx(
        max(8_000 * fraction, 1), rel=0.1
    )


def test_fingerprints_round_trip_for_edge_case_rows(spark):
    sketches_df = with_sketches(
        add_clashing_columns(documents(spark, make_edge_case_rows()), "sketch"),
        SKETCHER,
    )
    round_trip_df = sketches_df.withColumn(
        "again", from_fingerprint(to_fingerprint("sketch"))
    )
    rows = round_trip_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.again == row.sketch for row in rows
    )
    assert all(bool(row.sketch) == bool((row.text or "").strip()) for row in rows)
    assert len({(row.text, *row.sketch) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert_clashing_columns_preserved(rows)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(round_trip_df))


def test_computes_document_containment_in_merged_corpus_sketch(spark):
    sketcher = Sketcher(fraction=1)
    corpus_df = documents(
        spark,
        enumerate(
            [
                make_text_with_shingles(0, 100),
                make_text_with_shingles(100, 100),
                make_text_with_shingles(0, 50),
                None,
            ]
        ),
    )
    rows = [
        (1, make_text_with_shingles(50, 100)),
        (1, make_text_with_shingles(50, 100)),
        (1, make_text_with_shingles(175, 100)),
        (None, None),
    ]
    containment_df = sketcher.containment_in(
        add_clashing_columns(documents(spark, rows), "hash"), corpus_df
    )
    assert_same_rows(containment_df, [(1, 1.0), (1, 0.25), (None, None)])
    assert sketcher.merge_groups(corpus_df, ["doc_id"]).count() == 250


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        with_sketches(docs, SKETCHER).isEmpty()
        and SKETCHER.containment_in(docs, docs).isEmpty()
    )
