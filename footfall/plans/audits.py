"""Ingestion audits: duplicates, manifest reconciliation, arrival delays and payload profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    to_date,
    unix_millis,
    when,
    xxhash64,
)

from footfall.functions.events import delivery_key, event_day
from footfall.functions.json_text import json_type, parse_object_members
from footfall.functions.measures import safe_divide, row_count, sums
from footfall.operators.quantiles import percent_rank, values_at_ranks
from footfall.session import materialize

# Duplicates of a delivery conflict if they differ in any of these columns.
COMPARED_COLUMNS = (
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "page_url",
    "referrer",
)

DELAY_PERCENTILES = (50, 95, 99)


def duplicate_deliveries(valid_events: DataFrame) -> DataFrame:
    """Count what deduplication removes, by the source and arrival day of each first occurrence.

    Duplicates are compared by a 64-bit hash to avoid shuffling their string columns.
    """
    content_hash = xxhash64(*COMPARED_COLUMNS)
    arrival = struct("ingest_seq", "source", to_date("received_time").alias("day"))
    deliveries = valid_events.groupBy(delivery_key()).agg(
        F.min(arrival).alias("first"),
        row_count("copies"),
        (F.min(content_hash) != F.max(content_hash)).alias("conflicting"),
    )
    copies = col("copies")
    return deliveries.groupBy("first.source", "first.day").agg(
        row_count("deliveries"),
        count_if(copies > 1).alias("repeated_deliveries"),
        F.sum(copies - 1).alias("extra_rows"),
        count_if("conflicting").alias("conflicting_deliveries"),
        F.max(copies).alias("max_copies"),
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Count events per day that duplicate another event's content under a different delivery key.

    These come from clients that retry with a new id. Deduplication cannot detect them, so their
    share shows how much the daily counts are inflated.
    """
    content_counts = events.groupBy(*COMPARED_COLUMNS, "props_json").agg(row_count())
    return (
        content_counts.groupBy(event_day())
        .agg(*sums("events"), F.sum(col("events") - 1).alias("resent_events"))
        .withColumn("resent_share", safe_divide("resent_events", "events"))
    )


def reconcile_manifest(raw: DataFrame, manifest: DataFrame, bucket: str) -> DataFrame:
    """Compare a bucket's manifest with the raw table, object by object."""
    is_csv = col("source") == "csv"
    stored = (
        raw.filter(is_csv)
        .groupBy(col("source_object").alias("object_key"))
        .agg(
            row_count("raw_rows"),
            count_distinct("source_row_number").alias("distinct_rows"),
            count_distinct("ingest_run_id").alias("load_runs"),
        )
    )
    recorded = (
        manifest.filter(is_csv & (col("bucket_name") == bucket))
        .groupBy("object_key")
        .agg(row_count("manifest_rows"))
    )
    status = (
        when(col("raw_rows") == 0, "no_rows")
        .when(col("manifest_rows") == 0, "not_recorded")
        .when(col("raw_rows") > col("distinct_rows"), "reloaded")
        .otherwise("ok")
    )
    return (
        stored.join(recorded, "object_key", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Summarize ingestion delay per source and arrival day, with exact percentiles."""
    keys = ["source", "day"]
    delay = unix_millis("received_time") - unix_millis("event_time")
    counts = materialize(
        events.groupBy(
            "source", to_date("received_time").alias("day"), delay.alias("value")
        ).agg(
            row_count("weight"),
            count_if(to_date("event_time") < to_date("received_time")).alias(
                "late_events"
            ),
        )
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("weight").alias("events"),
        F.sum(when(col("value") < 0, col("weight")).otherwise(0)).alias("early_events"),
        *sums("late_events"),
        F.max("value").alias("max_ms"),
    )
    ranks = {f"p{percent}_ms": percent_rank(percent) for percent in DELAY_PERCENTILES}
    return totals.join(values_at_ranks(counts, keys, ranks), keys).select(
        *keys, "events", "early_events", "late_events", *ranks, "max_ms"
    )


def payload_keys(events: DataFrame) -> DataFrame:
    """Profile the top-level keys of ``props_json`` and their JSON types, per event type.

    Payloads that are not JSON objects are counted under an empty key with the type ``not_object``.
    """
    members, key = col("members"), col("key")
    exploded_keys = posexplode_outer(array_distinct(map_keys(members))).alias(
        "pos", "key"
    )
    # The outer explode keeps events without keys, so first_rows counts every event exactly once.
    counts = materialize(
        events.select("event_type", parse_object_members("props_json").alias("members"))
        .select("*", exploded_keys)
        .groupBy(
            "event_type",
            when(members.isNull(), "").otherwise(key).alias("prop_key"),
            coalesce(json_type(members[key]), lit("not_object")).alias("json_type"),
        )
        .agg(row_count(), count_if(coalesce("pos", lit(0)) == 0).alias("first_rows"))
    )
    # Prepared events have only six event types, so the totals are safe to broadcast.
    totals = broadcast(
        counts.groupBy("event_type").agg(F.sum("first_rows").alias("total"))
    )
    share = safe_divide("events", "total").alias("share")
    return (
        counts.filter(col("prop_key").isNotNull())
        .join(totals, "event_type")
        .select("event_type", "prop_key", "json_type", "events", share)
    )
