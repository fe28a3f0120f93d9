"""Exact SentencePiece token counts, computed without encoding whole documents.

No piece spans the start of a word or a line break, so a text's token count is the sum of the token
counts of its pre-tokens. The tokenizer runs once per distinct pre-token of the corpus, and the
results are joined to each document's pre-token frequencies and summed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    when,
)
from sentencepiece import SentencePieceProcessor

from footfall.llm.documents import document_key
from footfall.llm.runtime import (
    apply_text_udf,
    prepare_workers,
    broadcast_vocabulary,
    materialize,
)
from footfall.operators.reshape import union_by_name

# Only pre-tokens up to this length are broadcast, so a row limit also bounds the broadcast size.
MAX_BROADCAST_BYTES = 32

# SentencePiece encodes a space as this character, and treats the character itself as a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_PRE_TOKEN = re.compile(rb" +[^ \n]*|[^ \n]+|\n")


@lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _check_splittable(tokenizer: SentencePieceProcessor) -> None:
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    if any("\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("the model has pieces that reach across words or lines")
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t\n "
    if tokenizer.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError("the model must leave text as it is, but for a leading space")
    if tokenizer.unk_id() in tokenizer.encode(probe):
        raise ValueError("the model must fall back on bytes")


def _pre_tokenize(text: bytes | None) -> list[bytes]:
    return (
        _PRE_TOKEN.findall(b" " + text.replace(SPACE_MARK.encode(), b" "))
        if text
        else []
    )


def _count_pre_tokens_per_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters = [Counter(_pre_tokenize(text)) for text in batch["text"].to_pylist()]
        row_indices = np.repeat(
            np.arange(len(batch)), [len(counter) for counter in counters]
        )
        pre_tokens = pa.array(list(chain.from_iterable(counters)), pa.binary())
        counts = np.fromiter(
            chain.from_iterable(map(Counter.values, counters)), np.int64
        )
        keys = (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("pre_token", pre_tokens)
        )
        yield keys.append_column("frequency", pa.array(counts))


def _count_pre_tokens_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counter = Counter(
            chain.from_iterable(map(_pre_tokenize, batch["text"].to_pylist()))
        )
        columns = pa.array(list(counter), pa.binary()), np.fromiter(
            counter.values(), np.int64
        )
        yield pa.record_batch(list(columns), ["text", "frequency"])


def _keyed_texts(docs: DataFrame) -> DataFrame:
    prepare_workers(docs.sparkSession)
    keyed = docs.select(
        document_key().alias("key"), col("text").cast("binary").alias("text")
    )
    return keyed.select("key.*", "text")


def pre_token_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``pre_token`` and its ``frequency`` per row, with ``doc_id`` and ``text_hash``."""
    texts = _keyed_texts(docs)
    schema = f"{texts.drop('text').schema.toDDL()}, pre_token binary, frequency long"
    return texts.mapInArrow(_count_pre_tokens_per_document, schema)


def piece_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each distinct ``pre_token`` with its token count (``pieces``) and total ``uses``."""
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    _check_splittable(_load_tokenizer(model.value))

    def count_pieces(pre_tokens: list[bytes]) -> pa.Array:
        # Prefix a line break to absorb the leading space that the tokenizer adds to every input.
        lines = [b"\n" + pre_token for pre_token in [b"", *pre_tokens]]
        encodings = _load_tokenizer(model.value).encode(lines, num_threads=1)
        counts = np.array([len(pieces) for pieces in encodings])
        return pa.array(counts[1:] - counts[0])

    texts = _keyed_texts(docs).select("text")
    batch_counts = texts.mapInArrow(
        _count_pre_tokens_per_batch, "text binary, frequency long"
    )
    corpus_counts = batch_counts.groupBy("text").agg(F.sum("frequency").alias("uses"))
    pieces = apply_text_udf(corpus_counts, count_pieces, "long")
    return corpus_counts.select("text", pieces, "uses").toDF(
        "pre_token", "pieces", "uses"
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` frequent short pre-tokens, using a histogram to avoid a global sort."""
    bucket = floor(4 * log2("uses"))
    eligible = vocabulary.filter(octet_length("pre_token") <= MAX_BROADCAST_BYTES)
    histogram = sorted(eligible.groupBy(bucket).count().collect(), reverse=True)
    cumulative = accumulate(count for _, count in histogram)
    return eligible.filter(
        bucket.isin([row[0] for row, n in zip(histogram, cumulative) if n <= limit])
    )


def count_tokens(
    docs: DataFrame, model_path: str, broadcast_limit: int = 500_000
) -> DataFrame:
    """Count the tokens in each row, returning only ``doc_id``, ``n_bytes`` and ``n_tokens``.

    BOS and EOS tokens are excluded, and a null or empty text has 0 bytes and 0 tokens. Up to
    ``broadcast_limit`` of the most frequent pre-tokens use a broadcast join. Only the rest are
    shuffled, so that join has no hot keys. Raises ValueError if the model normalises text or has
    pieces that span words, since its counts would not be additive.
    """
    vocabulary = materialize(piece_counts(docs, model_path))
    frequent = broadcast(
        _most_frequent_pre_tokens(vocabulary, broadcast_limit).drop("uses")
    )
    key = ["doc_id", "text_hash"]
    pre_token = col("pre_token")
    pieces = col("pieces")

    # Aggregate a document's frequent pre-tokens into one subtotal; keep one row per rare pre-token.
    subtotals = materialize(
        pre_token_frequencies(docs)
        .join(frequent, "pre_token", "left")
        .groupBy(*key, when(pieces.isNull(), pre_token).alias("pre_token"))
        .agg(F.sum(col("frequency") * coalesce(pieces, lit(1))).alias("tokens"))
    )
    rare = subtotals.join(vocabulary, "pre_token").withColumn(
        "tokens", col("tokens") * pieces
    )
    sizes = _keyed_texts(docs).select(
        *key, octet_length("text").cast("long").alias("n_bytes")
    )

    # Duplicate rows share a key, so divide their total evenly and emit one row for each.
    n_copies = F.count("n_bytes")
    n_tokens = call_function("div", coalesce(F.sum("tokens"), lit(0)), n_copies)
    tokens_per_row = array_repeat(n_tokens, n_copies.cast("int")).alias("n_tokens")
    return (
        union_by_name(
            [subtotals.filter(pre_token.isNull()), rare, sizes.fillna(0, "n_bytes")]
        )
        .groupBy(*key)
        .agg(F.max("n_bytes").alias("n_bytes"), tokens_per_row)
        .select("doc_id", "n_bytes", explode("n_tokens").alias("n_tokens"))
    )
