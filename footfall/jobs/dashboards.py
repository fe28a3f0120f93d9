"""Refresh all dashboard panels and charts from a consistent snapshot of each table."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, to_date

from footfall.functions.measures import row_count
from footfall.periods import between, start_of_day_before
from footfall.plans import audience, dashboards
from footfall.plans.charts import CHARTS
from footfall.plans.marts import MARTS
from footfall.session import releasing_scratch, run_concurrently
from footfall.storage.files import Folder, escape_glob, read_parquet
from footfall.storage.warehouse import Warehouse

type Query = Callable[[DataFrame, datetime], DataFrame]

_REFRESH = "refresh"


def _select_query(*columns: str) -> Query:
    return lambda df, _: df.selectExpr(*columns)


def _rolling_users(events: DataFrame, now: datetime) -> DataFrame:
    return audience.active_users(
        events, start_of_day_before(now, dashboards.MONTH).date()
    )


def _count_invalid_by_code(invalid: DataFrame, now: datetime) -> DataFrame:
    recent_df = between(
        invalid, "received_time", start_of_day_before(now, dashboards.WEEK)
    )
    by_code = recent_df.groupBy(to_date("received_time").alias("day"), "error_code")
    return by_code.agg(row_count("row_count")).orderBy("day", desc("row_count"))


_EVENTS = "prepared_events"

# Maps each shared result to (source table, query). Each is computed once and reused across panels.
SHARED_QUERIES: dict[str, tuple[str, Query]] = {
    "rolling_users": (_EVENTS, _rolling_users),
    "kpi_trend": ("kpi_daily", dashboards.kpi_trend),
    "top_pages": ("pages_daily", dashboards.top_pages_by_views),
    "user_segments": ("user_cohorts_daily", dashboards.user_segments),
}

# Maps each panel to (source table or shared result, query). The wau and mau panels keep their
# legacy behavior of showing daily active users; the rolling metrics are in dau_wau_mau.
PANELS: dict[str, tuple[str, Query]] = {
    "dau": ("kpi_trend", _select_query("day", "dau")),
    "wau": ("rolling_users", _select_query("day", "dau as wau")),
    "mau": ("rolling_users", _select_query("day", "dau as mau")),
    "dau_wau_mau": ("rolling_users", _select_query("*")),
    "ctr_by_day": (
        "kpi_trend",
        _select_query("day", "views", "clicks", "click_to_view_ratio"),
    ),
    "ctr_by_page": (
        "top_pages",
        _select_query("page_url", "total_views", "total_clicks", "ctr"),
    ),
    "ctr_heatmap": (_EVENTS, dashboards.ctr_heatmap),
    "conversion_by_day": (
        "kpi_trend",
        _select_query("day", "clicks", "purchases", "conversion_rate"),
    ),
    "funnel": (_EVENTS, dashboards.daily_funnel),
    "session_quality": ("session_quality_daily", dashboards.session_quality),
    "session_stats": (_EVENTS, dashboards.session_stats),
    "device_distribution": (_EVENTS, dashboards.device_distribution),
    "device_trend": (_EVENTS, dashboards.device_trend),
    "top_pages_by_views": (
        "top_pages",
        lambda pages, _: pages.filter(col("position") <= 10),
    ),
    "top_urls_by_users": (_EVENTS, dashboards.top_urls_by_users),
    "top_referrers": ("referrer_daily", dashboards.top_referrers),
    "direct_vs_referral": (_EVENTS, dashboards.direct_vs_referral),
    "new_vs_returning": (
        "user_segments",
        _select_query("day", "new_users", "returning_users", "new_share"),
    ),
    "activity_segments": (
        "user_segments",
        _select_query("day", "heavy_users", "medium_users", "light_users"),
    ),
    "last_hour": (_EVENTS, dashboards.last_hour_by_minute),
    "active_now": (_EVENTS, dashboards.active_now),
    "invalid_by_day": (
        "kpi_trend",
        _select_query("day", "events", "invalid_events", "invalid_share"),
    ),
    "invalid_by_code": ("invalid_events", _count_invalid_by_code),
    "click_elements": (_EVENTS, dashboards.top_click_elements),
    "click_grid": (_EVENTS, dashboards.click_grid),
    **{name: (chart.mart, chart.query) for name, chart in CHARTS.items()},
}


def _refresh_folder(warehouse: Warehouse, refresh_id: str) -> Folder:
    return warehouse.folder / f"dashboards/{refresh_id}"


@releasing_scratch()
def refresh_dashboards(
    warehouse: Warehouse, events: DataFrame, invalid: DataFrame, now: datetime
) -> Mapping[str, DataFrame]:
    """Write all panels to a new directory, publish it once complete, and return the panels.

    A DataFrame's file listing is fixed at creation, and all panels share the same DataFrames, so
    they read a consistent snapshot of each table regardless of concurrent appends.
    """
    spark = warehouse.spark
    tables = {name: warehouse[name].read() for name in MARTS}
    tables |= {_EVENTS: events, "invalid_events": invalid}
    refresh_id = warehouse.loads.next_id(_REFRESH)
    folder = _refresh_folder(warehouse, refresh_id)

    def materialize(name: str) -> DataFrame:
        source, query = (SHARED_QUERIES | PANELS)[name]
        df = query(tables[source], now)
        path = (folder / name).uri
        df.write.parquet(path, "overwrite")
        return read_parquet(spark, df.schema, path)

    dependent_panels = [
        name for name, (source, _) in PANELS.items() if source in SHARED_QUERIES
    ]
    for names in (
        [name for name in SHARED_QUERIES | PANELS if name not in dependent_panels],
        dependent_panels,
    ):
        tables |= zip(
            names,
            run_concurrently(spark, [partial(materialize, name) for name in names]),
        )
    warehouse.loads.complete(refresh_id)
    return {name: tables[name] for name in PANELS}


def read_panel(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a panel from the latest published refresh."""
    if not warehouse.loads.completed(_REFRESH):
        raise LookupError("the dashboards have not been refreshed yet")
    folder = _refresh_folder(warehouse, warehouse.loads.last_id(_REFRESH)) / name
    return warehouse.spark.read.parquet(escape_glob(folder.uri))
