"""The five daily marts. Each aggregates prepared events over a given date range."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from footfall.functions.events import DIRECT_REFERRER, event_day
from footfall.functions.measures import (
    distinct_sessions,
    distinct_users,
    safe_divide,
    row_count,
    type_counts,
)
from footfall.functions.text import if_empty
from footfall.functions.times import seconds_between
from footfall.operators.quantiles import histogram, percent_rank, values_at_ranks
from footfall.periods import Days, between, filter_by_day_range
from footfall.session import materialize

BACKFILL_DAYS = 120
HEAVY_USER_EVENTS = 5

# Prepared event columns required by the marts.
INPUT_COLUMNS = (
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "page_path",
    "referrer",
    "props_size",
)


def backfill_range(
    today: date, backfill_days: int = BACKFILL_DAYS, full_days_only: bool = False
) -> Days:
    """Return the date range a run may recompute, ending yesterday if ``full_days_only`` is set."""
    return Days.ending(today - timedelta(1) if full_days_only else today, backfill_days)


def planned_ranges(
    events: DataFrame, today: date, backfill_days: int = BACKFILL_DAYS
) -> DataFrame:
    """Preview the backfill range and its event count, with and without ``full_days_only``."""
    ranges = {
        full_days_only: backfill_range(today, backfill_days, full_days_only)
        for full_days_only in (False, True)
    }
    day = to_date("event_time")
    first_day = col("first_day")
    summary = events.agg(
        F.min(day).alias("first_day"),
        *[
            count_if(day.between(days.first, days.last)).alias(
                f"events_{full_days_only}"
            )
            for full_days_only, days in ranges.items()
        ],
    )

    def build_range_struct(full_days_only: bool, days: Days) -> Column:
        start_day = when(first_day.isNotNull(), greatest(first_day, lit(days.first)))
        return struct(
            lit(full_days_only).alias("full_days_only"),
            start_day.alias("start_day"),
            lit(days.last).alias("end_day"),
            coalesce(first_day <= days.last, lit(False)).alias("has_work"),
            col(f"events_{full_days_only}").alias("events"),
        )

    return summary.select(
        inline(array(*[build_range_struct(*item) for item in ranges.items()]))
    )


def _ctr() -> Column:
    return safe_divide("clicks", "views").alias("ctr")


def kpi_daily(events: DataFrame, invalid: DataFrame, days: Days) -> DataFrame:
    """Compute traffic, users, sessions, CTR and conversion rate for each day with events."""
    traffic = (
        filter_by_day_range(events, days)
        .groupBy(event_day())
        .agg(
            row_count(),
            distinct_users(),
            distinct_sessions(),
            *type_counts("view", "click", "purchase"),
        )
    )
    invalid_counts = (
        filter_by_day_range(invalid, days)
        .groupBy(event_day())
        .agg(row_count("quarantined"))
    )
    invalid_events = coalesce("quarantined", lit(0))
    # Safe to broadcast: at most one row per day in the range.
    return traffic.join(broadcast(invalid_counts), "day", "left").select(
        *traffic.columns,
        _ctr(),
        safe_divide("purchases", "views").alias("conversion"),
        invalid_events.alias("invalid_events"),
        safe_divide(invalid_events, col("events") + invalid_events).alias(
            "invalid_share"
        ),
        safe_divide("events", "sessions").alias("avg_events_per_session"),
    )


def pages_daily(events: DataFrame, days: Days) -> DataFrame:
    """Compute traffic metrics and mean payload size per day and path (aliased as ``page_url``)."""
    return (
        filter_by_day_range(events, days)
        .groupBy(event_day(), col("page_path").alias("page_url"))
        .agg(
            *type_counts("view", "click"),
            distinct_users(),
            distinct_sessions(),
            avg("props_size").alias("avg_props_size"),
        )
        .select("*", _ctr())
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Compute each session's start ``day``, ``events`` and ``duration_sec``, regardless of user."""
    start_time = F.min("event_time")
    end_time = F.max("event_time")
    return events.groupBy("session_id").agg(
        to_date(start_time).alias("day"),
        row_count(),
        seconds_between(start_time, end_time).alias("duration_sec"),
    )


def session_histogram(events: DataFrame) -> DataFrame:
    """Count sessions by ``day``, ``measure`` (events or duration_sec) and value."""
    measures = summarize_sessions(events).unpivot(
        "day", ["events", "duration_sec"], "measure", "value"
    )
    return histogram(measures, ["day", "measure"])


def session_means(counts: DataFrame) -> DataFrame:
    """Compute daily session counts, means and bounce rate from a session histogram."""
    weight = col("weight")
    is_event_count = col("measure") == "events"
    weighted_value = col("value").cast("double") * weight
    sessions = F.sum(when(is_event_count, weight))
    bounces = F.sum(when(is_event_count & (col("value") == 1), weight))
    return counts.groupBy("day").agg(
        sessions.alias("sessions"),
        (F.sum(when(is_event_count, weighted_value)) / sessions).alias(
            "avg_events_per_session"
        ),
        (F.sum(when(~is_event_count, weighted_value)) / sessions).alias(
            "avg_duration_sec"
        ),
        safe_divide(bounces, sessions).alias("bounce_rate"),
    )


def session_quality_daily(events: DataFrame, days: Days) -> DataFrame:
    """Compute events per session, duration and bounce rate by session start day.

    Sessions are truncated to ``days``. Medians are exact; even counts use the upper middle value.
    """
    counts = materialize(session_histogram(filter_by_day_range(events, days)))

    def get_median(measure: str) -> Column:
        return F.max(when(col("measure") == measure, col("median"))).cast("double")

    medians = (
        values_at_ranks(counts, ["day", "measure"], {"median": percent_rank(50)})
        .groupBy("day")
        .agg(
            get_median("events").alias("median_events_per_session"),
            get_median("duration_sec").alias("median_duration_sec"),
        )
    )
    return session_means(counts).join(medians, "day")


def referrer_traffic(events: DataFrame, days: Days) -> DataFrame:
    """Aggregate traffic per day and referrer, treating an empty referrer as direct."""
    return (
        filter_by_day_range(events, days)
        .groupBy(
            event_day(), if_empty(col("referrer"), DIRECT_REFERRER).alias("referrer")
        )
        .agg(
            row_count(),
            distinct_users(),
            distinct_sessions(),
            *type_counts("view", "click"),
        )
    )


def referrer_daily(events: DataFrame, days: Days) -> DataFrame:
    """Compute traffic, CTR and share of daily events per day and referrer."""
    traffic = materialize(referrer_traffic(events, days))
    # Safe to broadcast: at most one row per day in the range.
    daily_totals = broadcast(
        traffic.groupBy("day").agg(F.sum("events").alias("day_events"))
    )
    return traffic.join(daily_totals, "day").select(
        *traffic.columns,
        _ctr(),
        safe_divide("events", "day_events").alias("traffic_share"),
    )


def user_cohorts_daily(events: DataFrame, days: Days) -> DataFrame:
    """Count daily new and returning users (based on full history) and users by activity level."""
    # Collapse all days before the range into one, so history adds at most one row per user.
    clamped_day = greatest(to_date("event_time"), lit(days.first - timedelta(1)))
    event_count = col("events")
    user_days = (
        between(events, "event_time", end=days.end)
        .groupBy("user_id", clamped_day.alias("day"))
        .agg(row_count())
        .withColumn("is_new", expr("day = min(day) over (partition by user_id)"))
        .filter(col("day") >= days.first)
    )
    return user_days.groupBy("day").agg(
        count_if("is_new").alias("new_users"),
        count_if(~col("is_new")).alias("returning_users"),
        safe_divide(count_if("is_new"), count("*")).alias("new_share"),
        count_if(event_count >= HEAVY_USER_EVENTS).alias("heavy_users"),
        count_if(event_count.between(2, HEAVY_USER_EVENTS - 1)).alias("medium_users"),
        count_if(event_count == 1).alias("light_users"),
    )


# Mart builders by table name. Each takes prepared events, invalid rows and a date range.
MARTS: dict[str, Callable[[DataFrame, DataFrame, Days], DataFrame]] = {
    "kpi_daily": kpi_daily,
    "pages_daily": lambda events, _, days: pages_daily(events, days),
    "session_quality_daily": lambda events, _, days: session_quality_daily(
        events, days
    ),
    "referrer_daily": lambda events, _, days: referrer_daily(events, days),
    "user_cohorts_daily": lambda events, _, days: user_cohorts_daily(events, days),
}
