"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels`` and ``pages``. When an operator
produces text, ids or files, its query returns their digests, which are easy to store and compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from footfall.llm import byte_bpe, warc
from footfall.llm.compression_classifier import fit_classifier, score_quality
from footfall.llm.documents import words
from footfall.llm.mixing import MixtureConfig, sample_mixture
from footfall.llm.near_duplicates import SimilarityConfig, duplicate_groups
from footfall.llm.quality_rules import apply_rules, fit_rules
from footfall.llm.repeated_passages import remove_repeats
from footfall.llm.runtime import materialize
from footfall.llm.token_counts import count_tokens
from footfall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from footfall.operators.reshape import spread, with_column_computed_once
from footfall.session import configure, create_scratch_folder
from footfall.storage.files import escape_glob

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
SCORE_THRESHOLD = 0.3

# Sources for each curated domain. All other sources default to "web".
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13", "src14"),
    "encyclopedias": ("src15", "src16", "src17", "src18", "src19"),
}
MIXTURE_CONFIG = MixtureConfig(
    weights={
        "domain": {"web": 5, "books": 3, "encyclopedias": 2},
        "lang": {"en": 3, ("web", "en"): 4},
        "source": {"src0": 3},
    },
    max_epochs=3,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "documents"))


def with_domain(docs: DataFrame) -> DataFrame:
    curated = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*curated, lit("web")))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _toxicity_test_fold() -> Column:
    return _in_fold(2, 4)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
    return scored.select(*columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = documents(spark, data_dir)
    return apply_rules(docs, fit_rules(docs, table(spark, data_dir, "labels"))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the compression classifier, holding out 20% of the labels."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    classifier = fit_classifier(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, classifier), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return duplicate_groups(
        documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a weighted mixture sized to the corpus word count, one row per document and epoch."""
    docs = with_domain(documents(spark, data_dir)).drop("n_words")
    mixture = sample_mixture(
        with_column_computed_once(docs, "n_words", size(words("text"))),
        "n_words",
        MIXTURE_CONFIG,
    )
    return mixture.select("doc_id", "epoch", "domain", "lang", "source", "n_words")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read back each page's record."""
    archive_uri = create_scratch_folder(spark).uri
    pages = spread(table(spark, data_dir, "pages"))
    warc.write_archive(warc.plan_records(pages), archive_uri, datetime.now(UTC))
    digests = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = warc.read_records(
        warc.read_index(spark, archive_uri), archive_uri
    ).withColumns(digests)
    resolved = warc.resolve_revisits(
        materialize(records.drop("payload", "url")), list(digests)
    )
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = table(spark, data_dir, "labels").filter(~_toxicity_test_fold())
    return fit_toxicity(table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, holding out 25% of the labels."""
    scored = score_toxicity(
        documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _toxicity_test_fold())


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word windows and return word counts and a digest of the remaining text."""
    text_digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded bytes."""
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return byte_bpe.encode_and_decode(documents(spark, data_dir), BPE_RANKS).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(documents(spark, data_dir), PIECE_MODEL)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
