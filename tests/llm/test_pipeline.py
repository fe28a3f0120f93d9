"""Test each pipeline stage on synthetic documents. The toxic term they use is made up."""

import pytest
from pyspark.sql.functions import char_length, col, concat, lit, when

import corpus_pipeline
from footfall.llm import queries
from footfall.session import snapshot
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_unique_words,
    make_edge_case_rows,
    prose,
    create_dataframe,
    split,
    list_staged_tables,
    add_clashing_columns,
)
from tests.support import assert_same_rows

PASSAGE = " ".join(make_unique_words("shared", 60))
CLEAN_DOCS = {n: prose(n) for n in range(100, 300)}
TOXIC_DOCS = {n: f"{prose(n)} grubnik" for n in range(300, 340)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[100], 401: f"{CLEAN_DOCS[101]} postscript"}
SHARED_PASSAGE_DOCS = {
    500: f"{prose(500)}\n{PASSAGE}",
    501: f"{PASSAGE} {prose(501)}",
    502: PASSAGE,
}


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    doc_id = col("doc_id")
    columns = {
        "lang": when(doc_id % 3 > 0, "en"),
        "source": concat(lit("src"), (doc_id % 4 * 5).cast("string")),
        "n_chars": char_length("text").cast("long"),
    }
    docs = add_clashing_columns(
        documents(spark, rows).withColumns(columns), "score", "domain", "n_words"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in TOXIC_DOCS)) for n in CLEAN_DOCS | TOXIC_DOCS]
    create_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        *make_edge_case_rows(),
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS).items(),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs = queries.table(spark, folder, "documents")
    rows_by_stage = {"start": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = snapshot(stage(spark, docs, folder))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_all_stages_except_last_preserve_input_columns(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert after[name][0].__fields__ == after["start"][0].__fields__
        assert all(row[-3:] == ("score", "domain", "n_words") for row in after[name])
        assert_clashing_columns_preserved(after[name])


def test_toxicity_stage_removes_only_toxic_documents(after):
    assert_same_rows(
        after["toxicity"],
        [row for row in after["start"] if row.doc_id not in TOXIC_DOCS],
    )


def test_near_dedup_stage_keeps_first_document_per_group(after):
    expected = {
        row for row in after["toxicity"] if row.doc_id not in (*DUPLICATE_DOCS, 4, 5)
    }
    assert_same_rows(after["near_dedup"], expected)


def test_substring_dedup_stage_removes_shared_passages(after):
    rows = after["substring_dedup"]
    unchanged_rows = [
        row for row in after["near_dedup"] if row.doc_id not in SHARED_PASSAGE_DOCS
    ]
    assert_same_rows(
        [row for row in rows if row.doc_id not in SHARED_PASSAGE_DOCS], unchanged_rows
    )
    cleaned_rows = [
        (row.doc_id, row.text, row.n_chars)
        for row in rows
        if row.doc_id in SHARED_PASSAGE_DOCS
    ]
    assert_same_rows(cleaned_rows, [(n, prose(n), len(prose(n))) for n in (500, 501)])


def test_mixing_stage_fills_budget_without_duplicates(after):
    input_rows = after["substring_dedup"]
    sampled_rows = after["mixing"]
    word_counts = [
        sum(len(split(row.text)) for row in rows) for rows in (input_rows, sampled_rows)
    ]
    assert set(sampled_rows) < set(input_rows) and len(set(sampled_rows)) == len(
        sampled_rows
    )
    assert 0.7 <= word_counts[1] / word_counts[0] <= 0.75


def test_byte_bpe_stage_encodes_all_sampled_documents(after):
    encoded_rows = after["byte_bpe"]
    assert_same_rows(
        [row[:1] for row in encoded_rows], [row[:1] for row in after["mixing"]]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in encoded_rows
    )


def test_full_run_matches_stepwise_run_and_keeps_one_table_per_stage(
    spark, folder, after
):
    tables_before = list_staged_tables(spark)
    encoded_df = corpus_pipeline.run(spark, folder)
    assert len(list_staged_tables(spark) - tables_before) == len(corpus_pipeline.STAGES)
    assert_same_rows(encoded_df, after["byte_bpe"])


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[2:]])
def test_downstream_stages_handle_unfiltered_input(spark, tmp_path, name):
    rows = [*make_edge_case_rows(), (200, prose("long", 60_000))]
    docs = queries.table(spark, write_tables(spark, tmp_path, rows), "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    expected_counts = {
        "substring_dedup": [len(rows) - 2],
        "mixing": range(1, len(rows) - 3),
    }
    assert len(result) in expected_counts.get(name, [len(rows)]) and 200 in [
        row.doc_id for row in result
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
