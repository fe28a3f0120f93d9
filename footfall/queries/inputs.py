"""Readers for a dump's tables, with the warehouse event tables derived from them as views."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall import schemas
from footfall.plans import marts, prepare, routing
from footfall.session import configure, create_scratch_folder
from footfall.sources.bucket import KEY_PREFIX, Bucket, restore_objects
from footfall.sources.intake import read_requests
from footfall.sources.topic import read_message_files
from footfall.storage.files import read_parquet
from footfall.storage.warehouse import Warehouse

# Timestamp of the dump, used as the current time by everything that runs on it.
AS_OF = datetime(2025, 6, 30, 12, tzinfo=UTC)
BACKFILL = marts.backfill_range(AS_OF.date())

# Initial watermark for merge jobs: the warehouse starts with the data received by this time.
LAST_MERGE = datetime(2025, 6, 16, tzinfo=UTC)

# Train/test split: models are trained on events before this date and evaluated on the rest.
TRAINING_END = date(2025, 6, 9)

# The Kafka event topic and the consumer group that ingests it.
TOPIC = "shop-events-raw"
CONSUMER_GROUP = "raw_ingest"

SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS,
    "intake_requests": schemas.INTAKE_REQUESTS,
    "kafka_messages": schemas.KAFKA_MESSAGES,
    "csv_objects": schemas.CSV_OBJECTS,
    "ingested_objects": schemas.INGESTED_OBJECTS,
    "etl_state": schemas.ETL_STATE,
    "offset_commits": schemas.OFFSET_COMMITS,
    "request_log": schemas.REQUEST_LOG,
    "counter_scrapes": schemas.COUNTER_SCRAPES,
    "audit_events": schemas.AUDIT_EVENTS,
    "session_reviews": schemas.SESSION_REVIEWS,
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(configure(spark), SCHEMAS[name], f"{data_dir}/{name}.parquet")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_events")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.valid_events(raw(spark, data_dir))


def invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.invalid_events(raw(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared events."""
    return prepare.prepare_events(valid(spark, data_dir))


def read_events_where(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    """Return prepared events matching a selective ``predicate`` without shuffling the rest."""
    return prepare.prepare_filtered_events(valid(spark, data_dir), predicate)


def read_events_since(spark: SparkSession, data_dir: str, start: datetime) -> DataFrame:
    return read_events_where(spark, data_dir, col("event_time") >= start)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(configure(spark), f"{data_dir}/intake_requests.parquet")


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_files(configure(spark), f"{data_dir}/kafka_messages.parquet")


def bucket(spark: SparkSession, data_dir: str, prefix: str = KEY_PREFIX) -> Bucket:
    """Restore the dump's objects under ``prefix`` as files in a scratch folder."""
    return restore_objects(
        table(spark, data_dir, "csv_objects"), create_scratch_folder(spark), prefix
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark).uri, clock=lambda: AS_OF)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a path in the shared scratch folder that does not exist yet."""
    return (create_scratch_folder(spark) / "output").uri
