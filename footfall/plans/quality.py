"""Data quality reports: table profiles, freshness and latest rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, lit, max_by, struct

from footfall.functions.events import EVENT_ORDER, event_day, is_invalid
from footfall.functions.measures import (
    distinct_sessions,
    distinct_users,
    divide_half_even,
    row_count,
)
from footfall.functions.times import FIVE_MINUTES, seconds_between
from footfall.operators.ranking import top_rows, top_rows_per_key
from footfall.operators.reshape import explode_dimensions, union_by_name
from footfall.operators.sequences import with_position
from footfall.periods import start_of_day_before
from footfall.plans.dashboards import WEEK, filter_recent_days
from footfall.plans.routing import fill_missing_text

CSV_ARRIVAL_WINDOW = timedelta(minutes=30)


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def table_profile(raw: DataFrame, events: DataFrame, invalid: DataFrame) -> DataFrame:
    """Profile rows, users, sessions and time range per table (row count only for quarantine)."""
    agg_exprs = [
        row_count("total_rows"),
        distinct_users("unique_users"),
        distinct_sessions("unique_sessions"),
        F.min("event_time").alias("min_time"),
        F.max("event_time").alias("max_time"),
    ]
    return union_by_name(
        [
            _with_table_name("raw_events", fill_missing_text(raw).agg(*agg_exprs)),
            _with_table_name("prepared_events", events.agg(*agg_exprs)),
            _with_table_name("invalid_events", invalid.agg(row_count("total_rows"))),
        ]
    )


def value_shares(events: DataFrame) -> DataFrame:
    """Compute the percentage distribution of events by event type and by device ID."""
    dimensions = {name: col(name) for name in ("event_type", "device_id")}
    counts = (
        explode_dimensions(events, dimensions)
        .groupBy("dimension", "member")
        .agg(row_count("cnt"))
    )
    percent = divide_half_even(100 * col("cnt"), col("total")).alias("percent")
    # Safe to broadcast: one row per dimension.
    totals = broadcast(counts.groupBy("dimension").agg(F.sum("cnt").alias("total")))
    return counts.join(totals, "dimension").select(*counts.columns, percent)


def top_pages_and_referrers(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top full URLs and top referrers by all-time event count."""
    dimensions = {name: col(name) for name in ("page_url", "referrer")}
    totals = (
        explode_dimensions(events, dimensions, "user_id")
        .filter(col("member") != "")
        .groupBy("dimension", "member")
        .agg(row_count(), distinct_users())
    )
    ranked = top_rows_per_key(totals, ["dimension"], [desc("events"), "member"], count)
    return ranked.select("dimension", "position", "member", "events", "users")


def top_errors(invalid: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent error codes and messages in the quarantine table."""
    counts = invalid.groupBy("error_code", "error_message").agg(row_count("row_count"))
    return top_rows(counts, [desc("row_count"), "error_code", "error_message"], count)


def last_days(events: DataFrame, now: datetime) -> DataFrame:
    """Count events, users and sessions per day over the last week, newest first."""
    return (
        filter_recent_days(events, now, WEEK)
        .groupBy(event_day())
        .agg(row_count(), distinct_users(), distinct_sessions())
        .orderBy(desc("day"))
    )


def health(raw: DataFrame, events: DataFrame, now: datetime) -> DataFrame:
    """Return one row with table freshness, the current event rate and today's invalid share."""
    received_time = col("received_time")
    is_today = received_time >= start_of_day_before(now, 0)
    raw_stats = raw.agg(
        F.max(received_time).alias("raw_last"),
        count_if(received_time >= now - FIVE_MINUTES).alias("events_5min"),
        count_if(is_today & is_invalid()).alias("invalid_today"),
        count_if(is_today).alias("total_today"),
    )
    table_stats = union_by_name(
        [raw_stats, events.agg(F.max("event_time").alias("prepared_last"))]
    )
    return table_stats.agg(
        *[F.max(name).alias(name) for name in table_stats.columns]
    ).select(
        "raw_last",
        seconds_between("raw_last", lit(now)).alias("raw_seconds_ago"),
        "prepared_last",
        seconds_between("prepared_last", lit(now)).alias("prepared_seconds_ago"),
        "events_5min",
        divide_half_even(col("events_5min"), lit(FIVE_MINUTES.seconds)).alias(
            "events_per_sec"
        ),
        "invalid_today",
        "total_today",
        divide_half_even(100 * col("invalid_today"), col("total_today")).alias(
            "invalid_percent"
        ),
    )


def recent_csv_arrivals(raw: DataFrame, now: datetime) -> DataFrame:
    """Return the count and latest timestamps of CSV rows received in the last 30 minutes."""
    is_recent_csv = (col("source") == "csv") & (
        col("received_time") > now - CSV_ARRIVAL_WINDOW
    )
    return raw.filter(is_recent_csv).agg(
        row_count("row_count"),
        F.max("event_time").alias("max_event_time"),
        F.max("received_time").alias("max_received_time"),
    )


def latest_rows(
    raw: DataFrame, events: DataFrame, invalid: DataFrame, count: int = 5
) -> DataFrame:
    """Return each table's latest rows: prepared events by event time, others by received time."""

    def get_latest_rows(table_name: str, df: DataFrame, time_col: str) -> DataFrame:
        output_cols = ("event_id", "user_id", "event_type", "page_url", "source")
        projected = df.select(
            "ingest_seq", col(time_col).alias("sort_time"), *output_cols
        )
        return _with_table_name(
            table_name,
            top_rows(projected, [desc("sort_time"), desc("ingest_seq")], count),
        )

    return union_by_name(
        [
            get_latest_rows("raw_events", fill_missing_text(raw), "received_time"),
            get_latest_rows("prepared_events", events, "event_time"),
            get_latest_rows("invalid_events", invalid, "received_time"),
        ]
    )


def latest_mart_days(mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest rows of a mart that has one row per day."""
    return top_rows(mart, [desc("day")], count)


def latest_session(events: DataFrame) -> str | None:
    """Return the session ID of the most recent event, or None if there are no events."""
    return events.agg(max_by("session_id", struct(*EVENT_ORDER))).first()[0]


def session_timeline(events: DataFrame, session_id: str | None) -> DataFrame:
    """Return all events of a session, numbered in event order."""
    output_cols = [
        "session_id",
        "event_time",
        "event_type",
        "page_url",
        "props_element_id",
    ]
    timeline = events.filter(col("session_id") == session_id).select(
        *output_cols, "ingest_seq"
    )
    numbered = with_position(timeline, ["session_id"], EVENT_ORDER)
    return numbered.select("position", *output_cols).orderBy("position")
