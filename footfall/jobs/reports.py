"""On-demand, read-only reports over a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from footfall.functions.measures import row_count
from footfall.models import forecast, recommendations, robots, segments
from footfall.operators.reshape import union_by_name
from footfall.periods import Days
from footfall.plans import (
    audience,
    audits,
    charts,
    marts,
    navigation,
    quality,
    sessions,
    traffic,
)
from footfall.storage.warehouse import TABLE_NAMES, Warehouse


@dataclass(frozen=True)
class Subject:
    """Report inputs: a warehouse, a reference time and one of the warehouse's source buckets."""

    warehouse: Warehouse
    now: datetime
    bucket: str

    def table(self, name: str) -> DataFrame:
        return self.warehouse[name].read()

    @property
    def raw(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def invalid(self) -> DataFrame:
        return self.table("invalid_events")

    @property
    def events(self) -> DataFrame:
        return self.table("prepared_events")

    @property
    def days(self) -> Days:
        """The full days of the backfill range."""
        return marts.backfill_range(self.now.date(), full_days_only=True)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and storage size in bytes of every table."""

    def get_table_size(name: str) -> DataFrame:
        table = warehouse[name]
        stored_bytes = lit(table.folder.size()).cast("bigint").alias("stored_bytes")
        return table.read().agg(
            lit(name).alias("table_name"), row_count("rows"), stored_bytes
        )

    return union_by_name(map(get_table_size, TABLE_NAMES)).orderBy("table_name")


def _latest_session_timeline(ctx: Subject) -> DataFrame:
    events = ctx.events
    return quality.session_timeline(events, quality.latest_session(events))


def _pages_and_referrers_by_month(ctx: Subject) -> DataFrame:
    pages = ctx.table("pages_daily")
    referrers = ctx.table("referrer_daily")
    return charts.monthly_page_and_referrer_metrics(pages, referrers)


def _weekly_report(mart: str) -> Callable[[Subject], DataFrame]:
    return lambda ctx: charts.weekly_metrics(ctx.table(mart), mart)


REPORTS: dict[str, Callable[[Subject], DataFrame]] = {
    # Table health and profiling.
    "health": lambda ctx: quality.health(ctx.raw, ctx.events, ctx.now),
    "table-sizes": lambda ctx: table_sizes(ctx.warehouse),
    "table-profile": lambda ctx: quality.table_profile(
        ctx.raw, ctx.events, ctx.invalid
    ),
    "value-shares": lambda ctx: quality.value_shares(ctx.events),
    "top-pages-and-referrers": lambda ctx: quality.top_pages_and_referrers(ctx.events),
    "top-errors": lambda ctx: quality.top_errors(ctx.invalid),
    "last-days": lambda ctx: quality.last_days(ctx.events, ctx.now),
    "latest-rows": lambda ctx: quality.latest_rows(ctx.raw, ctx.events, ctx.invalid),
    "latest-kpis": lambda ctx: quality.latest_mart_days(
        ctx.warehouse["kpi_daily"].contents()
    ),
    "latest-session": _latest_session_timeline,
    "mart-range": lambda ctx: marts.planned_ranges(ctx.events, ctx.now.date()),
    # Ingestion audits.
    "recent-csv": lambda ctx: quality.recent_csv_arrivals(ctx.raw, ctx.now),
    "duplicates": lambda ctx: audits.duplicate_deliveries(ctx.table("valid_events")),
    "resent-events": lambda ctx: audits.resent_events(ctx.events),
    "manifest": lambda ctx: audits.reconcile_manifest(
        ctx.raw, ctx.table("ingested_objects"), ctx.bucket
    ),
    "arrival-delays": lambda ctx: audits.arrival_delays(ctx.events),
    "payload-keys": lambda ctx: audits.payload_keys(ctx.events),
    # Mart rollups.
    "kpis-by-week": _weekly_report("kpi_daily"),
    "sessions-by-week": _weekly_report("session_quality_daily"),
    "cohorts-by-week": _weekly_report("user_cohorts_daily"),
    "pages-and-referrers-by-month": _pages_and_referrers_by_month,
    "audience": lambda ctx: audience.estimate_active_users(
        ctx.table("user_sketches_daily"), ctx.days
    ),
    # Visitor behavior.
    "sessions": lambda ctx: sessions.session_facts(ctx.events),
    "session-durations": lambda ctx: sessions.estimated_duration_quantiles(
        ctx.events, ctx.days
    ),
    "funnel": lambda ctx: sessions.ordered_funnel(ctx.events),
    "attribution": lambda ctx: sessions.purchase_attribution(ctx.events),
    "campaigns": lambda ctx: sessions.campaign_performance(ctx.events),
    "retention": lambda ctx: audience.retention_cohorts(ctx.events),
    "identities": lambda ctx: audience.identity_groups(ctx.events),
    "transitions": lambda ctx: navigation.page_transitions(ctx.events),
    "page-importance": lambda ctx: navigation.page_importance(ctx.events),
    "purchase-probability": lambda ctx: navigation.purchase_probability(ctx.events),
    "segments": lambda ctx: segments.segment_users(ctx.events),
    "recommendations": lambda ctx: recommendations.recommend(
        recommendations.item_views(ctx.events)
    ),
    # Traffic volume.
    "anomalies": lambda ctx: traffic.anomalous_hours(ctx.events, ctx.days),
    "heavy-hitters": lambda ctx: traffic.heavy_hitters(ctx.raw),
    "robots": lambda ctx: robots.detect_robots(ctx.events),
    "forecast": lambda ctx: forecast.weekly_forecast(
        ctx.events, ctx.days.last + timedelta(1)
    ),
}
