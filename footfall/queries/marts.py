"""Queries for the daily marts, their rollups and the jobs that populate them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.jobs import marts as jobs
from footfall.operators.reshape import union_by_name
from footfall.periods import Days, is_on_days, filter_by_day_range
from footfall.plans import charts, marts, prepare, quality, routing
from footfall.queries import inputs, stored
from footfall.queries.inputs import AS_OF, BACKFILL, LAST_MERGE
from footfall.session import materialize, snapshot
from footfall.storage.warehouse import Warehouse

# The column summed to produce each mart's control total.
_TOTALS = {
    "kpi_daily": "events",
    "pages_daily": "views",
    "session_quality_daily": "sessions",
    "referrer_daily": "users",
    "user_cohorts_daily": "new_users",
}


def _build_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_scratch_warehouse(spark)
    warehouse.state.put(inputs.table(spark, data_dir, "etl_state"))
    events = snapshot(inputs.events(spark, data_dir).select(*marts.INPUT_COLUMNS))
    jobs.fill_marts(warehouse, events, inputs.invalid(spark, data_dir), AS_OF)
    return warehouse


def mart_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, audience, CTR, conversion and invalid rate."""
    return stored.mart(spark, data_dir, "kpi_daily").drop("calculated_at")


def mart_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, clicks, audience and payload size by day and path."""
    return stored.mart(spark, data_dir, "pages_daily").drop("calculated_at")


def mart_session_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session length, duration and bounce rate by day."""
    return stored.mart(spark, data_dir, "session_quality_daily").drop("calculated_at")


def mart_referrer_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic by day and referrer, with each referrer's share of the daily total."""
    return stored.mart(spark, data_dir, "referrer_daily").drop("calculated_at")


def mart_user_cohorts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and returning user counts and activity segments by day."""
    return stored.mart(spark, data_dir, "user_cohorts_daily").drop("calculated_at")


def mart_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges a mart run recomputes, both excluding and including partial days."""
    return marts.planned_ranges(inputs.events(spark, data_dir), AS_OF.date())


def fill_analytics_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all five marts and return their row counts, date ranges and totals."""
    warehouse = _build_warehouse_with_marts(spark, data_dir)
    return union_by_name(
        warehouse[name]
        .read()
        .agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            coalesce(F.sum(column), lit(0)).alias("total"),
        )
        for name, column in _TOTALS.items()
    )


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the eight overview charts from the stored marts."""
    warehouse = _build_warehouse_with_marts(spark, data_dir)
    return charts.build_chart_points(
        {name: warehouse[name].read() for name in marts.MARTS}, AS_OF
    )


def latest_kpi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of the KPI mart."""
    return quality.latest_mart_days(mart_kpi_daily(spark, data_dir))


def late_data_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute closed days affected by late-arriving data and return before and after counts."""
    warehouse = inputs.create_scratch_warehouse(spark)
    raw = inputs.raw(spark, data_dir)
    closed_days = Days(BACKFILL.first, LAST_MERGE.date() - timedelta(1))

    def build_mart_inputs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return prepare.prepare_events(routing.valid_events(df)), routing.invalid_events(
            df
        )

    initial_raw = raw.filter(col("received_time") <= LAST_MERGE)
    jobs.refresh_mart(
        warehouse, "kpi_daily", *build_mart_inputs(initial_raw), closed_days, LAST_MERGE
    )
    changed_days = jobs.find_changed_days(
        routing.valid_events(raw), LAST_MERGE, closed_days
    )
    is_changed = is_on_days("day", changed_days)

    def read_changed_rows() -> DataFrame:
        return warehouse["kpi_daily"].read().filter(is_changed)

    before = materialize(
        read_changed_rows().select("day", col("events").alias("events_before"))
    )
    jobs.recompute_kpi_days(warehouse, *build_mart_inputs(raw), changed_days, AS_OF)
    metrics = ("users", "sessions", "views", "clicks", "purchases")
    after = read_changed_rows().select(
        "day", col("events").alias("events_after"), *metrics
    )
    return before.join(after, "day", "full").fillna(0)


def metric_rollup_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPI mart's chart metrics by week."""
    events = inputs.events(spark, data_dir)
    invalid = inputs.invalid(spark, data_dir)
    return charts.weekly_metrics(
        marts.kpi_daily(events, invalid, BACKFILL), "kpi_daily"
    )


def metric_rollup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the session mart's chart metrics by week, skipping the unused medians."""
    histogram = marts.session_histogram(
        filter_by_day_range(inputs.events(spark, data_dir), BACKFILL)
    )
    return charts.weekly_metrics(
        marts.session_means(histogram), "session_quality_daily"
    )


def metric_rollup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the user mart's chart metrics by week."""
    mart = marts.user_cohorts_daily(inputs.events(spark, data_dir), BACKFILL)
    return charts.weekly_metrics(mart, "user_cohorts_daily")


def metric_rollup_pages_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the chart metrics for each page and each referrer by month."""
    events = inputs.events(spark, data_dir)
    return charts.monthly_page_and_referrer_metrics(
        marts.pages_daily(events, BACKFILL), marts.referrer_traffic(events, BACKFILL)
    )
