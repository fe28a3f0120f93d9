"""Data points for the monitoring dashboard: one value per window, panel and series.

Windows are epoch-aligned and never truncated, so their values do not depend on the query range.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, sequence

from footfall.functions.times import floor_time
from footfall.operators.reshape import explode_dimensions, union_by_name
from footfall.periods import EPOCH, between
from footfall.plans import monitoring


@dataclass(frozen=True)
class Feeds:
    """Dashboard inputs for the API servers and for one consumer group on one Kafka topic."""

    request_log: DataFrame
    scrapes: DataFrame
    messages: DataFrame
    commits: DataFrame
    consumer_group: str
    topic: str


@dataclass(frozen=True)
class Windows:
    start: datetime
    end: datetime
    length: timedelta

    @classmethod
    def covering(cls, start: datetime, end: datetime, length: timedelta) -> "Windows":
        if start >= end or length.microseconds or length <= timedelta(0):
            raise ValueError(
                "a board needs a range with an end, and windows of whole seconds"
            )
        return cls(
            start - (start - EPOCH) % length, end + (EPOCH - end) % length, length
        )

    def reached_by(self, time_col: str) -> Column:
        """Return a timestamp's window start. Timestamps before the range use the first window."""
        return greatest(floor_time(time_col, self.length), lit(self.start))

    def each_from(self, start: Column) -> Column:
        return explode(sequence(start, lit(self.end - self.length), lit(self.length)))


def _to_panel_points(
    df: DataFrame, panel: Column, series: str, value: str
) -> DataFrame:
    columns = [
        "window_start",
        panel,
        col(series).cast("string"),
        col(value).cast("double"),
    ]
    return df.select(*columns).toDF("window_start", "panel", "series", "value")


def _in_flight_requests(log: DataFrame, windows: Windows) -> DataFrame:
    """Compute peak in-flight requests, including earlier ones still open at the range start."""
    seconds_before = windows.start.timestamp() - col("request_time").cast("double")
    may_overlap = (seconds_before <= 0) | (col("duration_s") + 1 > seconds_before)
    requests = between(log, "request_time", end=windows.end).filter(may_overlap)
    peaks = monitoring.requests_in_flight(requests, windows.length, "window_start")
    return between(peaks, "window_start", windows.start)


def _servers_up(scrapes: DataFrame, windows: Windows) -> DataFrame:
    observed = (
        between(scrapes, "scrape_time", end=windows.end)
        .groupBy("api_host", windows.reached_by("scrape_time").alias("window_start"))
        .agg((F.max("scrape_time") >= windows.start).cast("int").alias("up"))
    )
    expected = (
        observed.groupBy("api_host")
        .agg(F.min("window_start").alias("first"))
        .select("api_host", windows.each_from(col("first")).alias("window_start"))
    )
    return expected.join(observed, expected.columns, "left").fillna(0)


def _consumer_lag(sources: Feeds, windows: Windows) -> DataFrame:
    """Compute consumer lag per partition at the end of each window, forward-filling offsets."""
    is_topic = col("topic") == sources.topic
    commits = sources.commits.filter(
        is_topic & (col("consumer_group") == sources.consumer_group)
    )

    def agg_by_window(df: DataFrame, time_col: str, expr: Column) -> DataFrame:
        window = windows.reached_by(time_col).alias("window_start")
        return (
            between(df, time_col, end=windows.end)
            .groupBy("kafka_partition", window)
            .agg(expr)
        )

    end_offset = (F.max("kafka_offset") + 1).alias("end_offset")
    end_offsets = agg_by_window(
        sources.messages.filter(is_topic), "broker_time", end_offset
    )
    committed = agg_by_window(
        commits, "commit_time", monitoring.latest_commit().alias("commit")
    )
    grid = committed.select("kafka_partition").distinct()
    grid = grid.withColumn("window_start", windows.each_from(lit(windows.start)))
    running = Window.partitionBy("kafka_partition").orderBy("window_start")
    lag = (
        F.max("end_offset").over(running)
        - F.max("commit").over(running)["committed_offset"]
    )
    offsets = grid.join(end_offsets, grid.columns, "left").join(
        committed, grid.columns, "left"
    )
    series = explode(array(col("kafka_partition").cast("string"), lit("total")))
    return (
        offsets.withColumn("lag", lag)
        .filter(col("lag").isNotNull())
        .withColumn("series", series)
        .groupBy("window_start", "series")
        .agg(F.sum("lag").alias("lag"))
    )


def build_monitoring_points(sources: Feeds, windows: Windows) -> DataFrame:
    """Compute request/error rates, latency, in-flight requests, server status and consumer lag."""
    log = between(sources.request_log, "request_time", windows.start, windows.end)
    rates = monitoring.request_rates(log, windows.length)
    percentiles = {f"p{n}": col(f"p{n}") for n in monitoring.LATENCY_PERCENTILES}
    latencies = monitoring.latency_quantiles(log, windows.length, "window_start")
    latencies = explode_dimensions(latencies, percentiles, "window_start")
    in_flight = _in_flight_requests(sources.request_log, windows)
    return union_by_name(
        [
            _to_panel_points(rates, col("dimension"), "member", "per_second"),
            _to_panel_points(latencies, lit("latency"), "dimension", "member"),
            _to_panel_points(in_flight, lit("in_flight"), "api_host", "peak_in_flight"),
            _to_panel_points(
                _servers_up(sources.scrapes, windows), lit("up"), "api_host", "up"
            ),
            _to_panel_points(
                _consumer_lag(sources, windows), lit("lag"), "series", "lag"
            ),
        ]
    )
