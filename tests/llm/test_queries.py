"""Test every query on empty tables and on edge-case rows with conflicting extra column names."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from footfall.llm import queries
from tests.llm.corpus import documents, make_edge_case_rows, split, add_clashing_columns
from tests.support import assert_same_rows, submit_concurrently

PER_DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.removed_repeats,
    queries.encoding_round_trip,
    queries.document_lengths,
]
QUERIES = [*PER_DOCUMENT_QUERIES, queries.training_mixture]
OUTPUT_NAMES = (
    "score",
    "held_out",
    "predicted",
    "kept",
    "n_words",
    "n_tokens",
    "epoch",
    "domain",
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def write_tables(rows: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("odd corpus")
        docs = documents(spark, rows)
        label = nullif(col("doc_id") % 3, lit(2)).cast("int")
        nullable_string = when(label == 0, "en")
        tables = {
            "documents": docs.withColumns(
                {"lang": nullable_string, "source": nullable_string}
            ),
            "labels": docs.withColumns({"quality": label, "toxic": label}),
            "pages": docs.select("doc_id", nullable_string, "text").toDF(
                "page_id", "url", "html"
            ),
        }
        for table_name, df in tables.items():
            add_clashing_columns(df, *OUTPUT_NAMES).write.parquet(
                f"{data_dir}/{table_name}.parquet"
            )
        return str(data_dir)

    def collect_ids(query, data_dir: str) -> list[tuple]:
        return [row[:1] for row in query(spark, data_dir).collect()]

    data_dirs = {"odd": write_tables(make_edge_case_rows()), "empty": write_tables([])}
    cases = [(query, dataset) for query in QUERIES for dataset in data_dirs]
    return submit_concurrently(
        {case: partial(collect_ids, case[0], data_dirs[case[1]]) for case in cases}
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(results, query):
    assert results[query, "empty"].result() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_row(results, query):
    assert_same_rows(
        results[query, "odd"].result(), [row[:1] for row in make_edge_case_rows()]
    )


def test_training_mixture_excludes_documents_without_words(results):
    sampled_ids = set(results[queries.training_mixture, "odd"].result())
    assert sampled_ids and sampled_ids <= {
        (doc_id,) for doc_id, text in make_edge_case_rows() if split(text)
    }


def test_concurrent_queries_preserve_shuffle_cleanup_config(spark, results):
    for future in results.values():
        future.result()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
