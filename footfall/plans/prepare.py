"""Deduplicate and enrich valid events, and compute their five-minute metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count_distinct,
    lit,
    xxhash64,
)

from footfall.functions.events import delivery_key
from footfall.functions.json_text import int_value, parse_object_members, string_value
from footfall.functions.measures import row_count, type_counts
from footfall.functions.text import url_path, url_query
from footfall.functions.times import FIVE_MINUTES, floor_time
from footfall.operators.joins import prefilter, split_by_bloom_filter
from footfall.operators.ranking import latest_per_key
from footfall.operators.reshape import union_by_name
from footfall.session import snapshot

# Schedule interval of the prepare job.
RUN_INTERVAL = timedelta(minutes=2)

SHUFFLED = "shuffled"

_FINGERPRINT = ("_fingerprint_1", "_fingerprint_2")


def _enrich_events(events: DataFrame) -> DataFrame:
    """Split the URL and extract the known properties, defaulting to an empty string or 0."""
    props, zero = col("props"), lit(0)
    derived_cols = {
        "page_path": url_path("page_url"),
        "page_query": url_query("page_url"),
        "props_size": char_length("props_json"),
        "props_event_title": string_value(props["event_title"]),
        "props_element_id": string_value(props["element_id"]),
        "props_x": coalesce(int_value(props["x"]), zero),
        "props_y": coalesce(int_value(props["y"]), zero),
    }
    return (
        events.withColumn("props", parse_object_members("props_json"))
        .withColumns(derived_cols)
        .drop("props")
    )


def _with_fingerprint(valid: DataFrame) -> DataFrame:
    """Add the deduplication key and its 128-bit fingerprint, which is a third of the key's size.

    The probability of any collision among a trillion keys is about 1e-15.
    """
    dedup_key = col("dedup_key")
    hash_cols = {
        name: xxhash64(lit(seed), dedup_key) for seed, name in enumerate(_FINGERPRINT)
    }
    return valid.withColumn("dedup_key", delivery_key()).withColumns(hash_cols)


def _deduplicate_by_fingerprint(events: DataFrame) -> DataFrame:
    return latest_per_key(events, _FINGERPRINT, "ingest_seq").drop(*_FINGERPRINT)


def prepare_events(valid: DataFrame) -> DataFrame:
    """Keep the latest valid row per deduplication key and enrich it.

    Enrichment runs after the shuffle, so only the stored columns needed downstream
    are shuffled.
    """
    return _enrich_events(_deduplicate_by_fingerprint(_with_fingerprint(valid)))


def prepare_full_width_events(
    valid: DataFrame, strays: Column | bool = False
) -> DataFrame:
    """Return the same rows as ``prepare_events``, optimized for reading all columns.

    A first pass finds duplicate keys. Their rows, plus any matching the ``strays`` predicate,
    are shuffled and flagged as ``shuffled``. The remaining rows bypass the shuffle.
    ``valid`` is scanned three times, and ``strays`` must never be null.
    """
    fingerprinted = _with_fingerprint(valid)
    key_counts = fingerprinted.groupBy(_FINGERPRINT[0]).count()
    duplicate_keys = snapshot(key_counts.filter(col("count") > 1).drop("count"))
    candidates, unique_rows = split_by_bloom_filter(
        fingerprinted, duplicate_keys, also=strays
    )
    unshuffled = unique_rows.drop(*_FINGERPRINT).withColumn(SHUFFLED, lit(False))
    return _enrich_events(
        unshuffled.unionByName(
            _deduplicate_by_fingerprint(candidates).withColumn(SHUFFLED, lit(True))
        )
    )


def prepare_filtered_events(valid: DataFrame, predicate: Column) -> DataFrame:
    """Return the prepared events matching ``predicate``, optimized for selective filters.

    The filter cannot be pushed below deduplication, since a later non-matching duplicate
    supersedes a matching row. Non-matching rows only need their key and version, and only
    if they share a key with a matching row. ``predicate`` must never be null.
    """
    fingerprinted = _with_fingerprint(valid)
    candidates = fingerprinted.filter(predicate)
    non_matching = fingerprinted.filter(~predicate).select(*_FINGERPRINT, "ingest_seq")
    combined = union_by_name(
        [candidates, prefilter(non_matching, candidates.select(*_FINGERPRINT))]
    )
    return _enrich_events(
        _deduplicate_by_fingerprint(combined).filter(col("event_time").isNotNull())
    )


def session_window_key() -> list[Column]:
    """Return the grouping key of the five-minute tables."""
    window_start = floor_time("event_time", FIVE_MINUTES).alias("window_start")
    return [window_start, col("session_id"), col("user_id")]


def session_metrics(events: DataFrame) -> DataFrame:
    """Aggregate session activity into five-minute event-time windows."""
    return events.groupBy(*session_window_key()).agg(
        row_count("events_count"),
        *type_counts("click", "view", "purchase", "login", "signup", "logout"),
        count_distinct("page_path").alias("uniq_pages"),
    )


def partial_counters(events: DataFrame) -> DataFrame:
    """Compute partial five-minute counters for the events received in each ``run``."""
    run = floor_time("received_time", RUN_INTERVAL).alias("run")
    return events.groupBy(*session_window_key(), run).agg(
        row_count("events_count"),
        *type_counts("click", "view", "purchase"),
        count_distinct("page_path").alias("summed_pages"),
    )
