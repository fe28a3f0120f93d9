"""Chart definitions and the metrics available from each data mart."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, trunc

from footfall.functions.times import week_start
from footfall.operators.ranking import top_rows
from footfall.operators.reshape import union_by_name
from footfall.periods import Days, filter_by_day_range

# Chart metrics available in each mart.
METRICS = {
    "kpi_daily": (
        "events",
        "users",
        "sessions",
        "views",
        "clicks",
        "purchases",
        "ctr",
        "conversion",
    ),
    "pages_daily": ("users", "views", "clicks"),
    "session_quality_daily": (
        "sessions",
        "avg_duration_sec",
        "avg_events_per_session",
        "bounce_rate",
    ),
    "referrer_daily": ("users", "events", "sessions"),
    "user_cohorts_daily": (
        "new_users",
        "returning_users",
        "heavy_users",
        "light_users",
    ),
}

# These roll up as the unweighted mean of their daily values. All others are counts and are summed.
AVERAGED_METRICS = {
    "ctr",
    "conversion",
    "avg_duration_sec",
    "avg_events_per_session",
    "bounce_rate",
}


def roll_up(
    mart: DataFrame, keys: Sequence[Column | str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate a mart's daily rows. Distinct counts are summed, so a user counts once per day."""
    aggs = [
        (avg(name) if name in AVERAGED_METRICS else F.sum(name)).alias(name)
        for name in metrics
    ]
    return mart.groupBy(*keys).agg(*aggs)


def weekly_metrics(mart: DataFrame, mart_name: str) -> DataFrame:
    """Aggregate a mart's chart metrics by week, with weeks starting on Monday."""
    return roll_up(mart, [week_start("day").alias("week_start")], METRICS[mart_name])


def monthly_page_and_referrer_metrics(
    pages: DataFrame, referrers: DataFrame
) -> DataFrame:
    """Aggregate chart metrics by month for each page and each referrer, in one table."""

    def roll_up_monthly(
        mart: DataFrame, name: str, dimension: str, member_col: str
    ) -> DataFrame:
        keys = [
            col(member_col).alias("member"),
            trunc("day", "month").alias("month_start"),
        ]
        return roll_up(mart, keys, METRICS[name]).select(
            lit(dimension).alias("dimension"), "*"
        )

    return union_by_name(
        [
            roll_up_monthly(pages, "pages_daily", "page", "page_url"),
            roll_up_monthly(referrers, "referrer_daily", "referrer", "referrer"),
        ]
    )


@dataclass(frozen=True)
class Chart:
    """A chart of one mart's metrics over the last ``days`` full days, by at most one dimension.

    If ``top`` is set, only the top N dimension members are shown, ranked by the first metric.
    """

    mart: str
    metrics: tuple[str, ...]
    dimension: str | None = "day"
    days: int = 30
    top: int | None = None

    def query(self, mart: DataFrame, now: datetime) -> DataFrame:
        recent = filter_by_day_range(
            mart, Days.ending(now.date() - timedelta(1), self.days), "day"
        )
        if self.dimension is None:
            return roll_up(recent, [], self.metrics)
        aggregated = roll_up(recent, [self.dimension], self.metrics)
        if self.top:
            return top_rows(
                aggregated, [desc(self.metrics[0]), self.dimension], self.top
            )
        return aggregated.orderBy(self.dimension)


CHARTS = {
    "chart_dau": Chart("kpi_daily", ("users",)),
    "chart_ctr": Chart("kpi_daily", ("ctr",)),
    "chart_conversion": Chart("kpi_daily", ("conversion",)),
    "chart_session_duration": Chart("session_quality_daily", ("avg_duration_sec",)),
    "chart_top_pages": Chart("pages_daily", ("views", "clicks"), "page_url", top=10),
    "chart_referrers": Chart("referrer_daily", ("events",), "referrer", top=10),
    "chart_new_vs_returning": Chart(
        "user_cohorts_daily", ("new_users", "returning_users")
    ),
    "chart_bounce_rate": Chart("session_quality_daily", ("bounce_rate",), None, days=7),
}


def build_chart_points(marts: Mapping[str, DataFrame], now: datetime) -> DataFrame:
    """Return all chart data in long format: one row per chart, dimension member and metric."""

    def build_points(name: str, chart: Chart) -> DataFrame:
        member = col(chart.dimension).cast("string") if chart.dimension else lit("")
        return (
            chart.query(marts[chart.mart], now)
            .withColumns({"chart": lit(name), "member": member})
            .unpivot(["chart", "member"], list(chart.metrics), "metric", "value")
            .withColumn("value", col("value").cast("double"))
        )

    return union_by_name(build_points(name, chart) for name, chart in CHARTS.items())
