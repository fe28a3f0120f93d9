"""Exact substring deduplication of word sequences across a corpus, with one FM-index per shard.

Querying every shard with every document would take quadratic time, so data is sharded by content:

1. A window's anchor is its minimizer: the word n-gram with the smallest hash. Identical windows
   have the same anchor, and consecutive windows around one anchor form a passage.
2. A passage with a unique anchor cannot contain a duplicate. The rest are deduplicated, keeping
   an occurrence count, and partitioned by anchor.
3. Each shard indexes its passages and queries the index with them. Spans whose matching statistic
   reaches the window length are emitted and mapped back to their documents.
4. An anchor in a common phrase is a hot key that would skew its shard. Its passages go through
   the same steps again with whole windows as anchors, which distributes them across all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from footfall.llm.documents import document_key, own, pack_columns, unpack_columns
from footfall.llm.fm_index import SEPARATOR, FmIndex
from footfall.llm.hashing import (
    list_array,
    lengths_to_offsets,
    shingle_hashes,
    word_hashes,
)
from footfall.llm.runtime import (
    repartition_by_keys,
    apply_text_udf,
    materialize,
    materialize_with_cleanup,
)
from footfall.operators.joins import join_summary
from footfall.operators.reshape import with_column_computed_once

_PASSAGE_KEYS = ["anchor", "digest"]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Only ``window_words`` affects the result. The other settings control partitioning."""

    window_words: int = 35
    anchor_words: int = 8
    passages_per_anchor: int = 200
    passages_per_shard: int = 4_000

    def passages(self, texts: list[bytes]) -> pa.Array:
        """Split each text into overlapping passages so that every window is in exactly one."""
        text_hashes = [word_hashes(text) for text in texts]
        words = np.concatenate(text_hashes)
        offsets = lengths_to_offsets([len(hashes) for hashes in text_hashes])
        width = min(self.anchor_words, self.window_words)
        anchors, positions = _sliding_minima(
            shingle_hashes(words, width), self.window_words - width + 1
        )

        n_windows = np.maximum(np.diff(offsets) - self.window_words + 1, 0)
        starts = np.arange(n_windows.sum()) + np.repeat(
            (offsets - lengths_to_offsets(n_windows))[:-1], n_windows
        )
        first_windows = np.flatnonzero(np.diff(positions[starts], prepend=-1))
        lengths = np.diff(first_windows, append=len(starts)) + self.window_words - 1
        starts = starts[first_windows]
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        passage_words = (
            words[start:end] for start, end in zip(starts, starts + lengths)
        )
        columns = {
            "anchor": anchors[starts].view(np.int64),
            "digest": np.fromiter(
                map(xxh3_64_intdigest, passage_words), np.uint64
            ).view(np.int64),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
        }
        passages = pa.StructArray.from_arrays(columns.values(), columns.keys())
        return list_array(np.bincount(row_indices, minlength=len(texts)), passages)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the repeated spans in batches of passages. The input must be sorted by anchor."""
        for shard in _iter_shards(batches, self.passages_per_shard):
            words = pc.split_pattern(shard["text"], b" ")
            symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
            text = np.insert(symbols, words.offsets.to_numpy()[1:], SEPARATOR)
            # Every passage matches itself, which counts as a repeat only if it has multiple copies.
            min_counts = np.where(shard["copies"].to_numpy() > 1, 1, 2)
            rows, starts, ends = FmIndex(text).long_matches(
                text, min_counts, self.window_words
            )
            matches = shard.select(_PASSAGE_KEYS).take(rows)
            matches = matches.append_column("from_word", pa.array(starts, pa.int32()))
            yield matches.append_column("to_word", pa.array(ends, pa.int32()))


def _sliding_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each sliding window of ``width`` values, and its leftmost index."""
    positions = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        positions = np.where(right_is_smaller, positions[step:], positions[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return values, positions


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into shards of about ``size`` rows, keeping each anchor in one shard."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > size:
            anchors = pending["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[size - 1], side="right")
            if end == len(pending):
                break
            yield pending.slice(0, end)
            pending = pending.slice(end)
    if pending:
        yield pending


def _extract_passages(
    texts: list[bytes], starts: pa.Array, lengths: pa.Array
) -> pa.Array:
    """Extract the given passages from each text, normalizing whitespace to single spaces."""
    passages = (
        [b" ".join(words[start : start + length]) for start, length in zip(*locations)]
        for words, *locations in zip(
            map(bytes.split, texts), starts.to_pylist(), lengths.to_pylist()
        )
    )
    return pa.array(passages, pa.list_(pa.binary()))


def _find_candidate_passages(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Locate the passages whose anchor occurs more than once, without shuffling any text."""
    schema = "array<struct<anchor: long, digest: long, start: int, length: int>>"
    passages = texts.select(
        "key", "copies", inline(apply_text_udf(texts, config.passages, schema))
    )
    passages = materialize(passages)
    anchor_counts = passages.groupBy("anchor").agg(F.sum("copies").alias("uses"))
    return join_summary(
        passages, anchor_counts.filter(col("uses") > 1), ["anchor"], "left_semi"
    )


def _deduplicate_passages(
    candidates: DataFrame, texts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return distinct passages with ``text``, ``copies`` and a ``crowded`` flag for hot anchors."""
    distinct_passages = candidates.groupBy(*_PASSAGE_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "start", "length")).alias("place"),
    )
    skew_flags = distinct_passages.groupBy("anchor").agg(
        (count("*") > config.passages_per_anchor).alias("crowded")
    )
    passage_struct = struct(
        *_PASSAGE_KEYS, "copies", "crowded", "place.start", "place.length"
    )
    passages_by_key = (
        join_summary(distinct_passages, skew_flags, ["anchor"])
        .groupBy(col("place.key").alias("key"))
        .agg(collect_list(passage_struct).alias("passage"))
    )
    passage_texts = apply_text_udf(
        texts, _extract_passages, "array<binary>", "passage.start", "passage.length"
    )
    return (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(passages_by_key, "key")
        .select(inline(arrays_zip("passage", passage_texts.alias("text"))))
        .select("passage.*", "text")
        .drop("start", "length")
    )


def _find_repeated_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return word spans (``key``, ``start``, ``end``) that together cover all repeated windows.

    ``texts`` must have the columns ``key``, ``text`` and ``copies`` (the row's occurrence count).
    """
    candidates = materialize(_find_candidate_passages(texts, config))
    passages = materialize(_deduplicate_passages(candidates, texts, config))
    is_skewed = col("crowded") & lit(config.anchor_words < config.window_words)
    matches = (
        repartition_by_keys(passages.filter(~is_skewed), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            config.search, "anchor long, digest long, from_word int, to_word int"
        )
    )
    skewed = passages.filter(is_skewed).select(
        struct(*_PASSAGE_KEYS).alias("key"), "text", "copies"
    )
    if not skewed.isEmpty():
        skewed_matches = _find_repeated_spans(
            skewed, replace(config, anchor_words=config.window_words)
        )
        matches = matches.union(skewed_matches.select("key.*", "start", "end"))
    return candidates.join(matches, _PASSAGE_KEYS).select(
        "key",
        (col("start") + col("from_word")).alias("start"),
        (col("start") + col("to_word")).alias("end"),
    )


def _spans_by_document(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text", lit(1).alias("copies"))
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return (
        _find_repeated_spans(texts, config)
        .groupBy("key")
        .agg(sorted_spans.alias("spans"))
    )


def _merge_spans(spans: pa.ListArray) -> pa.ListArray:
    """Merge adjacent or overlapping spans within each sorted list. Null lists become empty."""
    flat = spans.flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Offset each list into a disjoint range so that one running maximum works across all lists.
    row_offsets = row_indices << 32
    starts = flat.field("start").to_numpy()
    max_ends = np.maximum.accumulate(row_offsets + flat.field("end").to_numpy())
    is_new_span = row_offsets + starts > np.append(-1, max_ends)[:-1]
    ends = (max_ends - row_offsets)[np.roll(is_new_span, -1)].astype(np.int32)
    merged = pa.StructArray.from_arrays([starts[is_new_span], ends], ["start", "end"])
    return list_array(
        np.bincount(row_indices[is_new_span], minlength=len(spans)), merged
    )


def _remove_spans(text: bytes, boundaries: np.ndarray) -> tuple[bytes | None, int]:
    """Return the text with spans removed (None if there are no spans) and its original word count.

    ``boundaries`` alternates span starts and ends. Whitespace following a span is also removed.
    """
    codes = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    is_word_start = is_whitespace[:-1] & ~is_whitespace[1:]
    n_words = np.count_nonzero(is_word_start)
    if not len(boundaries):
        return None, n_words
    offsets = [
        0,
        *np.append(np.flatnonzero(is_word_start), len(text))[boundaries],
        None,
    ]
    cleaned = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return cleaned.rstrip() if boundaries[-1] == n_words else cleaned, n_words


def _remove_spans_batch(texts: list[bytes], spans: pa.ListArray) -> pa.Array:
    merged = _merge_spans(spans)
    boundaries = np.column_stack(merged.values.flatten()).ravel()
    boundaries_per_text = np.split(boundaries, 2 * merged.offsets.to_numpy()[1:-1])
    cleaned, n_words = zip(*map(_remove_spans, texts, boundaries_per_text))
    columns = [pa.array(cleaned, pa.binary()), pa.array(n_words, pa.int64()), merged]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "spans"])


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove from ``text`` every word in a window that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, so duplicate rows lose all
    their windows. Whitespace in the remaining text is preserved. Null texts and texts shorter than
    a window are unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``
    (sorted, disjoint, non-adjacent half-open ranges of zero-based word positions).
    """
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _spans_by_document(docs, config)
    )
    joined = pack_columns(docs, key=document_key()).join(spans, "key", "left")
    joined = joined.withColumn("text", own("text"))
    schema = "text binary, n_words long, spans array<struct<start: int, end: int>>"
    cleaned = with_column_computed_once(
        joined, "after", apply_text_udf(docs, _remove_spans_batch, schema, "spans")
    )
    return unpack_columns(
        cleaned,
        text=coalesce(col("after.text").cast("string"), "text"),
        n_words=col("after.n_words"),
        n_removed=aggregate(
            "after.spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=col("after.spans"),
    )
