"""Data quality and service health reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.jobs.monitoring import refresh_monitoring_dashboard
from footfall.periods import start_of_day_before
from footfall.plans import audits, monitoring, quality
from footfall.plans.board import Feeds
from footfall.plans.dashboards import WEEK
from footfall.queries import inputs
from footfall.queries.inputs import AS_OF
from footfall.sources.bucket import EVENT_BUCKET


def _read_event_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        reader(spark, data_dir)
        for reader in (inputs.raw, inputs.events, inputs.invalid)
    ]


def dq_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw, prepared and invalid tables: rows, users, sessions and time range."""
    return quality.table_profile(*_read_event_tables(spark, data_dir))


def dq_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of events by event type and by device ID."""
    return quality.value_shares(inputs.events(spark, data_dir))


def dq_top_pages_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten URLs and referrers by traffic."""
    return quality.top_pages_and_referrers(inputs.events(spark, data_dir))


def dq_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top ten quarantine reasons."""
    return quality.top_errors(inputs.invalid(spark, data_dir))


def dq_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, users and sessions for the last week."""
    return quality.last_days(
        inputs.read_events_since(spark, data_dir, start_of_day_before(AS_OF, WEEK)),
        AS_OF,
    )


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness, the current event rate and today's invalid percentage."""
    return quality.health(
        inputs.raw(spark, data_dir), inputs.events(spark, data_dir), AS_OF
    )


def check_recent_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether CSV rows arrived in the last 30 minutes."""
    return quality.recent_csv_arrivals(inputs.raw(spark, data_dir), AS_OF)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the raw, prepared and invalid tables."""
    return quality.latest_rows(*_read_event_tables(spark, data_dir))


def latest_session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full timeline of the session containing the latest event."""
    session_id = quality.latest_session(inputs.events(spark, data_dir))
    events = inputs.read_events_where(
        spark, data_dir, col("session_id").eqNullSafe(session_id)
    )
    return quality.session_timeline(events, session_id)


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed duplicates and conflicts between duplicates, by source and day."""
    return audits.duplicate_deliveries(inputs.valid(spark, data_dir))


def resent_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day that were resent with a new ID and so missed by deduplication."""
    return audits.resent_events(inputs.events(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects loaded twice, missing from the manifest, or recorded without any rows."""
    manifest = inputs.table(spark, data_dir, "ingested_objects")
    return audits.reconcile_manifest(
        inputs.raw(spark, data_dir), manifest, EVENT_BUCKET
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays to validate the length of the backfill window."""
    return audits.arrival_delays(inputs.events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types to find gaps in property extraction."""
    return audits.payload_keys(inputs.events(spark, data_dir))


def req_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counters and the cumulative latency histogram by method, path and status."""
    return monitoring.latency_histogram(inputs.table(spark, data_dir, "request_log"))


def req_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly p50, p95 and p99 latency from the histogram buckets."""
    return monitoring.latency_quantiles(inputs.table(spark, data_dir, "request_log"))


def req_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and error rates per five-minute window."""
    return monitoring.request_rates(inputs.table(spark, data_dir, "request_log"))


def req_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent requests by server and minute."""
    return monitoring.requests_in_flight(inputs.table(spark, data_dir, "request_log"))


def server_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's hourly scrape success rate and longest outage."""
    return monitoring.availability(inputs.table(spark, data_dir, "counter_scrapes"))


def scraped_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rates from cumulative server counters, handling resets on restart."""
    return monitoring.counter_rates(inputs.table(spark, data_dir, "counter_scrapes"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag, per partition and in total."""
    messages = inputs.table(spark, data_dir, "kafka_messages")
    return monitoring.consumer_lag(
        messages, inputs.table(spark, data_dir, "offset_commits")
    )


def monitoring_board_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all monitoring dashboard panels for the last hour and return their data points."""
    table_names = ("request_log", "counter_scrapes", "kafka_messages", "offset_commits")
    tables = [inputs.table(spark, data_dir, name) for name in table_names]
    sources = Feeds(*tables, inputs.CONSUMER_GROUP, inputs.TOPIC)
    return refresh_monitoring_dashboard(inputs.create_scratch_warehouse(spark), sources)
