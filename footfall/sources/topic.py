"""Kafka source with one JSON event per message. Intake rules and field aliases do not apply."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from footfall import schemas
from footfall.functions.json_text import (
    json_type,
    member_json,
    parse_object_members,
    string_value,
)
from footfall.functions.text import if_empty, deterministic_uuid, or_empty
from footfall.functions.times import parse_client_time
from footfall.operators.reshape import with_column_computed_once
from footfall.sources.landing import as_raw_events
from footfall.storage.files import Folder, escape_glob

# By default, the file source ignores files much older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# A Kafka partition with more new messages than this is split across multiple tasks.
MESSAGES_PER_TASK = 250_000

# Split a larger archive backlog into multiple micro-batches to limit work lost on interruption.
ARCHIVE_BYTES_PER_BATCH = 512 * 1024**3

# Sentinel that Spark's Kafka source uses for a partition's earliest offset.
_EARLIEST_OFFSET = -2


def kafka_options(
    servers: str,
    topic: str,
    group_id: str | None = None,
    start_offsets: Mapping[int, int] | None = None,
    num_partitions: int = 0,
    max_offsets_per_batch: int | None = None,
    client_options: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka source options. Without ``start_offsets``, read from the earliest offsets.

    With explicit offsets, Spark requires one for every partition. Pass ``num_partitions`` if
    they omit the highest-numbered partitions. ``client_options`` are forwarded to the consumer.
    """
    offsets_option = "earliest"
    if start_offsets:
        partition_ids = range(max(num_partitions, max(start_offsets) + 1))
        offsets_option = json.dumps(
            {topic: {n: start_offsets.get(n, _EARLIEST_OFFSET) for n in partition_ids}}
        )
    consumer_config = {
        "bootstrap.servers": servers,
        "group.id": group_id,
        **(client_options or {}),
    }
    options = {
        "subscribe": topic,
        "startingOffsets": offsets_option,
        "maxRecordsPerPartition": MESSAGES_PER_TASK,
        "maxOffsetsPerTrigger": max_offsets_per_batch,
        **{f"kafka.{name}": value for name, value in consumer_config.items()},
    }
    return {name: str(value) for name, value in options.items() if value is not None}


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream a topic using options from ``kafka_options``. Requires ``spark-sql-kafka-0-10``."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("broker_time"),
        col("value").cast("string").alias("raw_payload"),
    )


def read_message_files(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream archived topic messages from a Parquet file or directory."""
    reader = spark.readStream.schema(schemas.KAFKA_MESSAGES).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", ARCHIVE_BYTES_PER_BATCH)
    archive = Folder(spark, path)
    if not archive.is_file():
        return reader.parquet(archive.uri)
    # The file source requires a directory or glob, so express a single file as a glob. The file
    # may have only one row group, so repartition to parallelize parsing across all cores.
    parent, name = archive.uri.rsplit("/", 1)
    messages = reader.parquet(f"{escape_glob(parent)}/{{{escape_glob(name)}}}")
    return messages.repartition(spark.sparkContext.defaultParallelism)


def _user_id(members: Column) -> Column:
    """Extract the user ID, which producers send as either a string or an integer."""
    value = members["user_id"]
    raw_json = member_json("raw_payload", members, "user_id")
    digits = regexp_extract(raw_json, r"^-?\d+\z", 0)
    return when(json_type(value) == "number", digits).otherwise(string_value(value))


def _props_json(members: Column) -> Column:
    """Extract ``props``, falling back to ``props_json``, whose quotes may be double-escaped."""
    unescaped = regexp_replace(string_value(members["props_json"]), r'\\+"', '"')
    return coalesce(
        member_json("raw_payload", members, "props"), if_empty(unescaped, "{}")
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Parse each message into a raw event. Payloads other than JSON objects yield empty fields."""
    members = col("members")
    passthrough_fields = ("session_id", "device_id", "referrer", "user_agent", "ip")
    parsed = with_column_computed_once(
        messages, "members", parse_object_members("raw_payload")
    )
    return as_raw_events(
        parsed.withColumn("created_at", string_value(members["created_at"])),
        "kafka",
        event_id=deterministic_uuid(
            lit("kafka"), "topic", "kafka_partition", "kafka_offset"
        ),
        event_time=coalesce(parse_client_time(col("created_at")), "broker_time"),
        received_time=col("broker_time"),
        user_id=_user_id(members),
        event_type=string_value(members["type"]),
        page_url=string_value(members["url"]),
        props_json=_props_json(members),
        source_topic=col("topic"),
        source_partition=col("kafka_partition"),
        source_offset=col("kafka_offset"),
        raw_payload=or_empty("raw_payload"),
        **{name: string_value(members[name]) for name in passthrough_fields},
    )
