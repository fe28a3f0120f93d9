"""Streaming queries, each run until it has processed all messages or objects in the input dataset."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.measures import row_count
from footfall.operators.reshape import union_by_name
from footfall.queries import inputs, stored
from footfall.sources.bucket import read_object_stream
from footfall.storage.bookkeeping import IMPORT_LOAD
from footfall.storage.warehouse import Warehouse
from footfall.streaming import counters, groups, landing, visits


def _build_streaming_table(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Warehouse, DataFrame, str], StreamingQuery],
    table_name: str,
) -> DataFrame:
    warehouse = inputs.create_scratch_warehouse(spark)
    messages = inputs.read_message_stream(spark, data_dir)
    start_query(warehouse, messages, inputs.new_scratch_path(spark)).awaitTermination()
    return warehouse[table_name].contents().drop("last_batch")


def _read_routed_rows(warehouse: Warehouse) -> DataFrame:
    """Union the valid and quarantine tables, tagging each row with its ``route``."""
    tables = [
        warehouse[f"{route}_events"].contents().withColumn("route", lit(route))
        for route in ("valid", "invalid")
    ]
    return union_by_name(tables).fillna("", subset=["error_message"])


def stream_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and route messages; return row counts and offset ranges per partition and error."""
    return (
        _read_routed_rows(stored.build_warehouse_from_topic(spark, data_dir))
        .withColumnsRenamed(
            {"source_topic": "topic", "source_partition": "kafka_partition"}
        )
        .groupBy("topic", "kafka_partition", "error_message", "route")
        .agg(
            row_count("row_count"),
            F.min("source_offset").alias("first_offset"),
            F.max("source_offset").alias("last_offset"),
        )
    )


def kafka_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a consumer group's backlog; return row counts and start/next offsets per partition."""
    warehouse = inputs.create_scratch_warehouse(spark)
    checkpoint = inputs.new_scratch_path(spark)
    commits = warehouse["offset_commits"]
    commits.write_load(inputs.table(spark, data_dir, "offset_commits"), IMPORT_LOAD)
    group = groups.ConsumerGroup(inputs.CONSUMER_GROUP, inputs.TOPIC)
    messages = inputs.read_message_stream(spark, data_dir)
    groups.land_backlog(warehouse, group, messages, checkpoint).awaitTermination()

    is_valid = col("route") == "valid"
    by_partition = _read_routed_rows(warehouse).groupBy(
        col("source_partition").alias("kafka_partition")
    )
    counts = by_partition.agg(
        F.min("source_offset").alias("first_offset"),
        row_count("landed_rows"),
        count_if(is_valid).alias("valid_rows"),
        count_if(~is_valid).alias("invalid_rows"),
    )
    start_offset = groups.lookup_partition_offset(
        groups.resolve_start_offsets(warehouse, group, checkpoint)
    )
    return (
        inputs.table(spark, data_dir, "kafka_messages")
        .filter(col("topic") == group.topic)
        .select("kafka_partition")
        .distinct()
        .join(groups.get_committed_offsets(commits.read(), group), "kafka_partition")
        .join(counts, "kafka_partition", "left")
        .select(
            "kafka_partition",
            coalesce(start_offset, "first_offset").alias("start_offset"),
            *counts.columns[2:],
            col("committed_offset").alias("next_offset"),
        )
        .fillna(0)
    )


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each object in a watched folder once; return record counts per object."""
    warehouse = inputs.create_scratch_warehouse(spark)
    objects = read_object_stream(spark, inputs.bucket(spark, data_dir))
    landing.land_arriving_objects(
        warehouse, objects, inputs.new_scratch_path(spark)
    ).awaitTermination()
    is_valid = col("route") == "valid"
    return (
        _read_routed_rows(warehouse)
        .groupBy(col("source_object").alias("object_key"))
        .agg(
            row_count("records"),
            count_if(is_valid).alias("valid_records"),
            count_if(~is_valid).alias("invalid_records"),
            count_distinct(when(is_valid, col("user_id"))).alias("users"),
        )
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream and return the output table."""
    return _build_streaming_table(
        spark, data_dir, landing.store_first_copies, "unique_messages"
    )


def stream_session_metrics_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute session metrics from the stream."""
    return _build_streaming_table(
        spark, data_dir, counters.keep_session_metrics, "live_session_metrics_5m"
    )


def stream_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the stream for days with valid messages."""
    daily_kpis = _build_streaming_table(
        spark, data_dir, counters.keep_daily_kpis, "live_kpi_daily"
    )
    return daily_kpis.filter(col("events") > 0)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and sessions in five-minute windows with a one-minute slide."""
    return _build_streaming_table(
        spark, data_dir, counters.keep_active_users, "live_active_users"
    )


def stream_invalid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly invalid message rate and set an alert flag when it is high."""
    return _build_streaming_table(
        spark, data_dir, counters.keep_invalid_alerts, "invalid_alerts"
    )


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits using a 30-minute inactivity gap."""
    return _build_streaming_table(spark, data_dir, visits.keep_visits, "visits")


def stream_click_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its session's clicks from the preceding 30 minutes."""
    return _build_streaming_table(
        spark, data_dir, visits.keep_purchase_clicks, "purchase_clicks"
    )
