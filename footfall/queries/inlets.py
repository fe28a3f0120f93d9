"""Validation and ingestion queries for the HTTP, Kafka and CSV sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from footfall.functions.events import event_day
from footfall.jobs import full_run
from footfall.jobs.intake import read_intake_events, load_requests
from footfall.jobs.objects import load_and_reconcile, load_new_objects
from footfall.operators.reshape import spread
from footfall.periods import filter_by_day_range
from footfall.queries import inputs, stored
from footfall.queries.inputs import AS_OF
from footfall.sources import bucket, intake
from footfall.storage.bookkeeping import IMPORT_LOAD
from footfall.storage.warehouse import Warehouse

RUN_ID = f"run-{AS_OF:%Y%m%dT%H%M%S}"

_EVENT_COLUMNS = (
    "event_time",
    "received_time",
    "user_id",
    "session_id",
    "device_id",
    "event_type",
    "page_url",
    "referrer",
    "user_agent",
    "ip",
    "props_json",
)


def _warehouse_with_manifest(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_scratch_warehouse(spark)
    manifest = inputs.table(spark, data_dir, "ingested_objects")
    warehouse["ingested_objects"].write_load(manifest, IMPORT_LOAD)
    return warehouse


def http_intake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load HTTP batches atomically per request and return the ingested events."""
    warehouse = inputs.create_scratch_warehouse(spark)
    load_requests(warehouse, inputs.requests(spark, data_dir))
    return read_intake_events(warehouse).select(
        "request_id", "pos", "event_id", *_EVENT_COLUMNS
    )


def http_batch_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP response for each posted batch."""
    responses = intake.build_responses(
        intake.validate_requests(inputs.requests(spark, data_dir))
    )
    return responses.select(
        "request_id", "malformed", "status", "total", "accepted", "details"
    )


def intake_event_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posted event's normalized type and first validation error."""
    return intake.event_errors(
        intake.validate_requests(inputs.requests(spark, data_dir))
    )


def intake_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields sent by clients to detect schema drift."""
    return intake.profile_field_usage(inputs.requests(spark, data_dir))


def intake_canonical_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posted event's canonical JSON payload, as stored for debugging and replay."""
    return intake.canonical_payloads(
        intake.validate_requests(inputs.requests(spark, data_dir))
    )


def kafka_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Kafka messages into the raw table and return the ingested rows."""
    ingested = stored.build_warehouse_from_topic(spark, data_dir)["raw_events"].read()
    source_columns = ("source_topic", "source_partition", "source_offset")
    return ingested.select(*source_columns, *_EVENT_COLUMNS, "raw_payload")


def csv_object_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the listed objects as new, loaded or ignored."""
    objects = inputs.table(spark, data_dir, "csv_objects")
    return bucket.classify_objects(
        objects, inputs.table(spark, data_dir, "ingested_objects")
    )


def csv_raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw JSON payload for each record in the eligible objects."""
    objects = inputs.table(spark, data_dir, "csv_objects")
    validated = bucket.validate_objects(
        spread(objects.filter(bucket.is_eligible(col("object_key"))))
    )
    events = bucket.records_to_events(bucket.explode_records(validated), AS_OF, RUN_ID)
    return events.select("source_object", "source_row_number", "raw_payload")


def csv_object_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load objects missing from the manifest, record them in it and return the ingested rows."""
    warehouse = _warehouse_with_manifest(spark, data_dir)
    load_new_objects(warehouse, inputs.bucket(spark, data_dir), RUN_ID)
    ingested = warehouse["raw_events"].read()
    return ingested.select(
        "source_object", "source_row_number", "event_id", *_EVENT_COLUMNS
    )


def csv_bucket_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV objects regardless of prefix and return each object's load status."""
    warehouse = _warehouse_with_manifest(spark, data_dir)
    return load_and_reconcile(
        warehouse, inputs.bucket(spark, data_dir, prefix=""), RUN_ID
    )


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on all three sources and return daily KPIs with per-source event counts."""
    warehouse = _warehouse_with_manifest(spark, data_dir)
    sources = full_run.Inlets(
        requests=inputs.requests(spark, data_dir),
        messages=inputs.read_message_stream(spark, data_dir),
        buckets=[inputs.bucket(spark, data_dir)],
    )
    full_run.run_all(warehouse, sources, RUN_ID, marts=["kpi_daily"])

    source_filters = {
        f"{name}_events": col("source") == name for name in ("http", "kafka", "csv")
    }
    source_counts = (
        filter_by_day_range(warehouse["prepared_events"].read(), inputs.BACKFILL)
        .groupBy(event_day())
        .agg(
            *[
                count_if(predicate).alias(name)
                for name, predicate in source_filters.items()
            ]
        )
    )
    metrics = (
        "users",
        "sessions",
        "views",
        "clicks",
        "purchases",
        "ctr",
        "invalid_events",
    )
    daily_kpis = warehouse["kpi_daily"].read().join(source_counts, "day")
    return daily_kpis.select("day", "events", *source_filters, *metrics)
