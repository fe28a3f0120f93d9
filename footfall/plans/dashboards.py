"""Dashboard queries.

Queries on events look back a number of days from the start of today and have no upper
bound, so they include future-dated events caused by clock skew.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_trunc,
    desc,
    floor,
    hour,
    to_date,
    when,
)

from footfall.functions.events import device_class, event_day
from footfall.functions.measures import (
    distinct_sessions,
    distinct_users,
    safe_divide,
    row_count,
    type_counts,
)
from footfall.functions.times import FIVE_MINUTES, HOUR
from footfall.operators.quantiles import (
    lower_median_rank,
    percent_rank,
    values_at_ranks,
)
from footfall.operators.ranking import latest_per_key, top_rows
from footfall.periods import between, start_of_day_before
from footfall.plans import marts
from footfall.session import materialize

MONTH, FORTNIGHT, WEEK = 30, 14, 7
GRID_PIXELS = 50


def filter_recent_days(events: DataFrame, now: datetime, days: int) -> DataFrame:
    return between(events, "event_time", start_of_day_before(now, days))


def _filter_trailing_window(
    events: DataFrame, now: datetime, duration: timedelta
) -> DataFrame:
    return between(events, "event_time", now - duration)


def _get_recent_mart_rows(
    mart: DataFrame, now: datetime, *dimensions: str
) -> DataFrame:
    """Return the latest version of each mart row from the last 30 days."""
    recent_rows = between(mart, "day", start_of_day_before(now, MONTH))
    return latest_per_key(recent_rows, ["day", *dimensions], "calculated_at")


def _select_daily_series(
    mart: DataFrame, now: datetime, columns: Sequence[Column | str]
) -> DataFrame:
    return _get_recent_mart_rows(mart, now).select("day", *columns).orderBy("day")


# Panels that read the marts.


def kpi_trend(kpi_daily: DataFrame, now: datetime) -> DataFrame:
    """Return active users, CTR, conversion rate and invalid event share per day."""
    columns = [
        col("users").alias("dau"),
        "events",
        "views",
        "clicks",
        "purchases",
        col("ctr").alias("click_to_view_ratio"),
        col("conversion").alias("conversion_rate"),
        "invalid_events",
        "invalid_share",
    ]
    return _select_daily_series(kpi_daily, now, columns)


def session_quality(session_quality_daily: DataFrame, now: datetime) -> DataFrame:
    """Return session duration and bounce rate per day."""
    columns = ["sessions", "avg_duration_sec", "median_duration_sec", "bounce_rate"]
    return _select_daily_series(session_quality_daily, now, columns)


def user_segments(user_cohorts_daily: DataFrame, now: datetime) -> DataFrame:
    """Return daily counts of new and returning users, and of users by activity level."""
    cohort_cols = ["new_users", "returning_users", "new_share"]
    return _select_daily_series(
        user_cohorts_daily,
        now,
        [*cohort_cols, "heavy_users", "medium_users", "light_users"],
    )


def top_pages_by_views(
    pages_daily: DataFrame, now: datetime, count: int = 20
) -> DataFrame:
    """Return the most viewed paths. ``unique_users`` counts each user once per active day."""
    totals = (
        _get_recent_mart_rows(pages_daily, now, "page_url")
        .groupBy("page_url")
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("users").alias("unique_users"),
        )
        .withColumn("ctr", safe_divide("total_clicks", "total_views"))
    )
    return top_rows(totals, [desc("total_views"), "page_url"], count)


def top_referrers(
    referrer_daily: DataFrame, now: datetime, count: int = 10
) -> DataFrame:
    """Return the top referrers by events, with traffic share averaged over the days they appear."""
    totals = (
        _get_recent_mart_rows(referrer_daily, now, "referrer")
        .groupBy("referrer")
        .agg(
            F.sum("events").alias("total_events"),
            F.sum("users").alias("unique_users"),
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            avg("traffic_share").alias("avg_traffic_share"),
        )
    )
    return top_rows(totals, [desc("total_events"), "referrer"], count)


# Panels that read prepared events.


def daily_users(events: DataFrame, now: datetime) -> DataFrame:
    """Count distinct users per day directly from the events."""
    return (
        filter_recent_days(events, now, MONTH)
        .groupBy(event_day())
        .agg(distinct_users())
        .orderBy("day")
    )


def top_urls_by_users(events: DataFrame, now: datetime, count: int = 10) -> DataFrame:
    """Return the full URLs with the most distinct users."""
    totals = (
        filter_recent_days(events, now, MONTH)
        .groupBy("page_url")
        .agg(
            distinct_users("unique_users"),
            row_count("total_events"),
            *type_counts("view", "click"),
        )
    )
    return top_rows(totals, [desc("unique_users"), "page_url"], count)


def ctr_heatmap(events: DataFrame, now: datetime) -> DataFrame:
    """Compute views, clicks and CTR per day and hour."""
    return (
        filter_recent_days(events, now, WEEK)
        .groupBy(event_day(), hour("event_time").alias("hour"))
        .agg(*type_counts("view", "click"))
        .withColumn("ctr", safe_divide("clicks", "views"))
        .orderBy("day", "hour")
    )


def daily_funnel(events: DataFrame, now: datetime) -> DataFrame:
    """Count views, clicks and purchases per day, regardless of user or event order."""
    return (
        filter_recent_days(events, now, MONTH)
        .groupBy(event_day())
        .agg(*type_counts("view", "click", "purchase"))
        .withColumn("view_to_click", safe_divide("clicks", "views"))
        .withColumn("click_to_purchase", safe_divide("purchases", "clicks"))
        .orderBy("day")
    )


def session_stats(events: DataFrame, now: datetime) -> DataFrame:
    """Compute session statistics per day. Unlike in the mart, the median is interpolated."""
    counts = materialize(
        marts.session_histogram(filter_recent_days(events, now, MONTH))
    )
    median_bounds = values_at_ranks(
        counts.filter(col("measure") == "duration_sec"),
        ["day"],
        {"lower": lower_median_rank, "upper": percent_rank(50)},
    )
    return (
        marts.session_means(counts)
        .join(median_bounds, "day")
        .select(
            "day",
            "sessions",
            col("avg_duration_sec").alias("avg_duration"),
            ((col("lower") + col("upper")) / 2).alias("median_duration"),
            "bounce_rate",
        )
        .orderBy("day")
    )


def _device_type() -> Column:
    return device_class(col("user_agent")).alias("device_type")


def device_distribution(events: DataFrame, now: datetime) -> DataFrame:
    """Count events and users per device class."""
    device_counts = (
        filter_recent_days(events, now, MONTH)
        .groupBy(_device_type())
        .agg(row_count(), distinct_users())
    )
    return device_counts.orderBy(desc("events"), "device_type")


def device_trend(events: DataFrame, now: datetime) -> DataFrame:
    """Count events per day and device class."""
    daily_counts = (
        filter_recent_days(events, now, FORTNIGHT)
        .groupBy(event_day(), _device_type())
        .agg(row_count())
    )
    return daily_counts.orderBy("day", "device_type")


def direct_vs_referral(events: DataFrame, now: datetime) -> DataFrame:
    """Compare direct traffic (no referrer) with referral traffic."""
    traffic_type = (
        when(col("referrer") == "", "Direct")
        .otherwise("Referral")
        .alias("traffic_type")
    )
    by_traffic_type = filter_recent_days(events, now, MONTH).groupBy(traffic_type)
    return by_traffic_type.agg(row_count(), distinct_users(), distinct_sessions())


def last_hour_by_minute(events: DataFrame, now: datetime) -> DataFrame:
    """Count events, users, views and clicks per minute over the last hour."""
    return (
        _filter_trailing_window(events, now, HOUR)
        .groupBy(date_trunc("minute", "event_time").alias("minute"))
        .agg(row_count(), distinct_users(), *type_counts("view", "click"))
        .orderBy("minute")
    )


def active_now(events: DataFrame, now: datetime) -> DataFrame:
    """Return one row with user, session and event counts for the last five minutes."""
    return _filter_trailing_window(events, now, FIVE_MINUTES).agg(
        distinct_users("active_users"),
        distinct_sessions("active_sessions"),
        row_count(),
    )


def _recent_clicks(events: DataFrame, now: datetime) -> DataFrame:
    return filter_recent_days(events, now, WEEK).filter(col("event_type") == "click")


def top_click_elements(events: DataFrame, now: datetime, count: int = 20) -> DataFrame:
    """Return the most clicked page elements with their mean click position."""
    element_id = col("props_element_id")
    # Drop empty element IDs after aggregating. Filtering first would parse the properties
    # twice when they are not already materialized.
    element_stats = (
        _recent_clicks(events, now)
        .groupBy(element_id.alias("element_id"))
        .agg(
            count_if(element_id != "").alias("clicks"),
            distinct_users("unique_users"),
            avg("props_x").alias("avg_x"),
            avg("props_y").alias("avg_y"),
        )
        .filter(col("clicks") > 0)
    )
    return top_rows(element_stats, [desc("clicks"), "element_id"], count)


def click_grid(events: DataFrame, now: datetime) -> DataFrame:
    """Count clicks per cell of a 50-pixel grid, keyed by each cell's minimum coordinates."""
    bucket_cols = [
        (floor(col(f"props_{axis}") / GRID_PIXELS) * GRID_PIXELS).alias(
            f"{axis}_bucket"
        )
        for axis in "xy"
    ]
    cell_counts = (
        _recent_clicks(events, now).groupBy(*bucket_cols).agg(row_count("clicks"))
    )
    return cell_counts.orderBy(desc("clicks"), "x_bucket", "y_bucket")


# Panel that reads the quarantine table.


def invalid_by_error(invalid: DataFrame, now: datetime) -> DataFrame:
    """Count quarantined rows by received date and error, with daily and overall totals per code."""
    # Older rows only contribute to the overall total, so group them under a null day.
    day = when(
        col("received_time") >= start_of_day_before(now, WEEK), to_date("received_time")
    )
    counts = invalid.groupBy(day.alias("day"), "error_code", "error_message").agg(
        row_count("row_count")
    )
    total_rows = F.sum("row_count")
    return (
        counts.withColumn(
            "code_total_count", total_rows.over(Window.partitionBy("error_code"))
        )
        .withColumn(
            "code_day_count", total_rows.over(Window.partitionBy("error_code", "day"))
        )
        .filter(col("day").isNotNull())
        .select(*counts.columns, "code_day_count", "code_total_count")
        .orderBy("day", desc("row_count"), "error_message")
    )
