"""Pipeline that filters, deduplicates, mixes and tokenizes crawled documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` Parquet tables. All stages but the last preserve their input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size, when

from footfall.llm import byte_bpe, queries
from footfall.llm.documents import WORD, own, pack_columns, unpack_columns, words
from footfall.llm.mixing import sample_mixture
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.repeated_passages import remove_repeats
from footfall.llm.runtime import materialize_with_cleanup
from footfall.llm.toxicity import drop_toxic
from footfall.operators.reshape import spread, with_column_computed_once
from footfall.session import build_session, configure

# Cap sampling at one epoch so that mixing does not reintroduce duplicates.
SINGLE_EPOCH_MIXTURE_CONFIG = replace(
    queries.MIXTURE_CONFIG, corpus_share=0.7, max_epochs=1
)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operator outputs cannot overwrite it."""
    return pack_columns(docs, **{name: col(name) for name in columns})


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts have no terms and are kept."""
    return drop_toxic(
        spread(docs),
        queries.train_toxicity_model(spark, sf_dir),
        queries.SCORE_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words never count as duplicates."""
    configure(spark)
    return drop_near_duplicates(spread(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that consisted entirely of them.

    ``n_chars`` is recomputed for shortened texts. Other rows, including those with null or empty
    text, are unchanged.
    """
    configure(spark)
    cleaned_df = remove_repeats(_select_with_row_struct(spread(docs), "doc_id", "text"))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, own("n_chars")).otherwise(char_length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD))
    return unpack_columns(filtered_df, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70 percent of the corpus by word count, as close to the target mixture as possible.

    Texts without words are dropped. A null language or source is treated as a separate category.
    """
    configure(spark)
    domain_df = queries.with_domain(
        _select_with_row_struct(spread(docs), "doc_id", "text", "lang", "source")
    )
    word_counts_df = with_column_computed_once(
        domain_df, "n_words", size(words("text"))
    )
    return unpack_columns(
        sample_mixture(word_counts_df, "n_words", SINGLE_EPOCH_MIXTURE_CONFIG)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips. Null text has no tokens."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return byte_bpe.encode_and_decode(spread(docs), queries.BPE_RANKS).select(
        *("doc_id", "lang", "source", "token_ids"),
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Each stage's intermediate data is cleaned up before the next stage starts.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
