"""Queries for individual dashboard panels and the full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from footfall.functions.times import FIVE_MINUTES, HOUR
from footfall.jobs.dashboards import refresh_dashboards
from footfall.jobs.marts import fill_marts
from footfall.operators.reshape import union_by_name
from footfall.periods import Days, start_of_day_before
from footfall.plans import audience, dashboards, marts
from footfall.queries import inputs, stored
from footfall.queries.inputs import AS_OF

# In most marts, daily rows are independent of the range start, so only displayed days are needed.
_DASHBOARD_DAYS = Days(
    start_of_day_before(AS_OF, dashboards.MONTH).date(), AS_OF.date()
)
_WEEK_START = start_of_day_before(AS_OF, dashboards.WEEK)


def _last_weeks_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    is_recent_click = (col("event_time") >= _WEEK_START) & (
        col("event_type") == "click"
    )
    return inputs.read_events_where(spark, data_dir, is_recent_click)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the marts, refresh all 25 panels and 8 charts, and return panel rows as JSON."""
    warehouse = inputs.create_scratch_warehouse(spark)
    invalid = inputs.invalid(spark, data_dir)
    panel_columns = ("page_url", "user_agent", "props_element_id", "props_x", "props_y")
    events = stored.events(warehouse, data_dir, *marts.INPUT_COLUMNS, *panel_columns)
    fill_marts(warehouse, events, invalid, AS_OF)
    panels = refresh_dashboards(warehouse, events, invalid, AS_OF)
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    return union_by_name(
        panel.select(lit(name).alias("panel"), row_json)
        for name, panel in panels.items()
    )


def dash_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 days of active users, CTR, conversion and invalid rate from the KPI mart."""
    return dashboards.kpi_trend(
        stored.mart(spark, data_dir, "kpi_daily", _DASHBOARD_DAYS), AS_OF
    )


def dash_top_pages_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most viewed paths in the last 30 days from the page mart."""
    mart = stored.mart(spark, data_dir, "pages_daily", _DASHBOARD_DAYS)
    return dashboards.top_pages_by_views(mart, AS_OF)


def dash_top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten traffic sources in the last 30 days from the referrer mart."""
    mart = stored.mart(spark, data_dir, "referrer_daily", _DASHBOARD_DAYS)
    return dashboards.top_referrers(mart, AS_OF)


def dash_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 days of new, returning, heavy, medium and light users from the user mart."""
    mart = stored.mart(spark, data_dir, "user_cohorts_daily", _DASHBOARD_DAYS)
    return dashboards.user_segments(mart, AS_OF)


def dash_session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 days of session duration and bounce rate from the fully backfilled session mart."""
    return dashboards.session_quality(
        stored.mart(spark, data_dir, "session_quality_daily"), AS_OF
    )


def dau_wau_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active user counts."""
    return audience.active_users(inputs.events(spark, data_dir), _DASHBOARD_DAYS.first)


def dash_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30 days of distinct users from the events, which are fresher than the nightly mart."""
    return dashboards.daily_users(inputs.events(spark, data_dir), AS_OF)


def dash_top_urls_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs by distinct users in the last 30 days."""
    return dashboards.top_urls_by_users(inputs.events(spark, data_dir), AS_OF)


def dash_ctr_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by day and hour for the last week."""
    return dashboards.ctr_heatmap(
        inputs.read_events_since(spark, data_dir, _WEEK_START), AS_OF
    )


def dash_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views, clicks and purchases for the last 30 days."""
    return dashboards.daily_funnel(inputs.events(spark, data_dir), AS_OF)


def dash_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30 days of session statistics directly from the events."""
    return dashboards.session_stats(inputs.events(spark, data_dir), AS_OF)


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by device class for the last 30 days."""
    return dashboards.device_distribution(inputs.events(spark, data_dir), AS_OF)


def dash_device_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day and device class for the last two weeks."""
    events = inputs.read_events_since(
        spark, data_dir, start_of_day_before(AS_OF, dashboards.FORTNIGHT)
    )
    return dashboards.device_trend(events, AS_OF)


def dash_direct_vs_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare direct and referral traffic for the last 30 days."""
    return dashboards.direct_vs_referral(inputs.events(spark, data_dir), AS_OF)


def dash_last_hour_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute traffic for the last hour."""
    events = inputs.read_events_since(spark, data_dir, AS_OF - HOUR)
    return dashboards.last_hour_by_minute(events, AS_OF)


def dash_active_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, sessions and events in the last five minutes."""
    return dashboards.active_now(
        inputs.read_events_since(spark, data_dir, AS_OF - FIVE_MINUTES), AS_OF
    )


def dash_invalid_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by day and combination of errors for the last week."""
    return dashboards.invalid_by_error(inputs.invalid(spark, data_dir), AS_OF)


def dash_click_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most clicked page elements in the last week."""
    return dashboards.top_click_elements(_last_weeks_clicks(spark, data_dir), AS_OF)


def click_heatmap_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the last week's clicks into 50-pixel grid cells."""
    return dashboards.click_grid(_last_weeks_clicks(spark, data_dir), AS_OF)
