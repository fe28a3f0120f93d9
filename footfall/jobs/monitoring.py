"""Refresh the monitoring dashboard for a time range."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.times import HOUR
from footfall.periods import MICROSECOND, Days, between
from footfall.plans.board import Feeds, Windows, build_monitoring_points
from footfall.storage.warehouse import Warehouse

WINDOW_LENGTH = timedelta(minutes=1)


def refresh_monitoring_dashboard(
    warehouse: Warehouse,
    sources: Feeds,
    start: datetime | None = None,
    end: datetime | None = None,
    window_length: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Overwrite and return the data points for a time range, by default the last hour."""
    end = end or warehouse.clock()
    windows = Windows.covering(start or end - HOUR, end, window_length)
    table = warehouse["monitoring_points"]
    window_start = col("window_start")
    table.replace_days(
        build_monitoring_points(sources, windows),
        Days(windows.start.date(), (windows.end - MICROSECOND).date()),
        only=(window_start >= windows.start) & (window_start < windows.end),
    )
    return between(table.read(), "window_start", windows.start, windows.end).select(
        *table.columns
    )
