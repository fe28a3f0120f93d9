"""Service monitoring from the request log, scraped counters and consumer offsets."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    greatest,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from footfall.functions.measures import safe_divide, row_count, sums
from footfall.functions.text import or_empty
from footfall.functions.times import FIVE_MINUTES, HOUR, MINUTE, floor_time
from footfall.operators.reshape import explode_dimensions
from footfall.operators.sequences import with_previous

# Inclusive upper bounds of the latency buckets, in seconds. A final +Inf bucket is implicit.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10)
LATENCY_PERCENTILES = (50, 95, 99)

ENDPOINT = ("http_method", "http_path", "http_status")

SCRAPE_INTERVAL = timedelta(seconds=15)


def _deduplicate_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests on ID and ``columns``. ``seconds`` is null for untimed requests."""
    cleaned = request_log.withColumns(
        {
            "http_method": or_empty("http_method"),
            "http_path": or_empty("http_path"),
            "http_status": coalesce("http_status", lit(0)),
            "seconds": when(~isnan("duration_s"), col("duration_s")),
        }
    )
    return cleaned.select("request_id", *columns).distinct()


def _cumulative_counts() -> Column:
    """Return the cumulative count of timed requests for each latency bucket."""
    finite_bucket_counts = [
        count_if(col("seconds") <= bound) for bound in LATENCY_BOUNDS
    ]
    return array(*finite_bucket_counts, count("seconds")).alias("cumulative")


def latency_histogram(request_log: DataFrame) -> DataFrame:
    """Compute request counters and a cumulative latency histogram per method, path and status."""
    upper_bound = lit([*map(str, LATENCY_BOUNDS), "+Inf"])[col("bucket")].alias("le")
    return (
        _deduplicate_requests(request_log, *ENDPOINT, "seconds")
        .groupBy(*ENDPOINT)
        .agg(
            _cumulative_counts(),
            row_count("requests"),
            coalesce(F.sum("seconds"), lit(0.0)).alias("duration_sum"),
        )
        .select("*", posexplode("cumulative").alias("bucket", "bucket_count"))
        .select(*ENDPOINT, upper_bound, "bucket_count", "requests", "duration_sum")
    )


def bucket_quantile(cumulative_counts: Column, percentile: int) -> Column:
    """Estimate a percentile from cumulative counts by linear interpolation within its bucket.

    The +Inf bucket cannot be interpolated, so it falls back to the highest finite bound.
    """
    # Scale counts by 100 so that the rank stays an exact integer.
    rank = cumulative_counts[len(LATENCY_BOUNDS)] * percentile
    estimates = []
    for bucket, (lower, upper) in enumerate(pairwise((0, *LATENCY_BOUNDS))):
        lower_rank = cumulative_counts[bucket - 1] * 100 if bucket else lit(0)
        upper_rank = cumulative_counts[bucket] * 100
        fraction = try_divide(rank - lower_rank, upper_rank - lower_rank)
        estimates.append(when(upper_rank >= rank, lower + (upper - lower) * fraction))
    return coalesce(*estimates, lit(float(LATENCY_BOUNDS[-1])))


def latency_quantiles(
    request_log: DataFrame,
    window_size: timedelta = HOUR,
    window_col: str = "hour_start",
) -> DataFrame:
    """Estimate latency percentiles per window from the histogram, as a monitoring panel would."""
    histograms = (
        _deduplicate_requests(request_log, "request_time", "seconds")
        .filter(col("seconds").isNotNull())
        .groupBy(floor_time("request_time", window_size).alias(window_col))
        .agg(row_count("requests"), _cumulative_counts())
    )
    percentile_cols = [
        bucket_quantile(col("cumulative"), percentile).alias(f"p{percentile}")
        for percentile in LATENCY_PERCENTILES
    ]
    return histograms.select(window_col, "requests", *percentile_cols)


def request_rates(
    request_log: DataFrame, window_size: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute request rates per window: overall, by path, by status and by error class.

    A rate is the count divided by the window size in seconds, with no boundary extrapolation.
    """
    status = col("http_status")
    window_start = floor_time("request_time", window_size).alias("window_start")
    counts = (
        _deduplicate_requests(request_log, "request_time", "http_path", "http_status")
        .groupBy(window_start, "http_path", "http_status")
        .agg(row_count("requests"))
    )
    dimensions = {
        "total": lit(""),
        "path": col("http_path"),
        "status": status.cast("string"),
        "error": when(status.between(400, 499), "4xx").when(
            status.between(500, 599), "5xx"
        ),
    }
    return (
        explode_dimensions(counts, dimensions, "window_start", "requests")
        .filter(col("member").isNotNull())
        .groupBy("window_start", "dimension", "member")
        .agg(F.sum("requests").alias("requests"))
        .withColumn("per_second", col("requests") / window_size.total_seconds())
    )


def requests_in_flight(
    request_log: DataFrame, window_size: timedelta = MINUTE, window_col: str = "minute"
) -> DataFrame:
    """Compute peak concurrent requests per host for each window in which a request started.

    Each timed request emits +1 at its start and -1 at its end, at millisecond resolution.
    Running totals are computed within each window and then across windows, so each sort
    covers only one window's milliseconds or one host's windows.
    """
    start_ms = unix_millis("request_time")
    end_ms = start_ms + greatest(ceil(col("seconds") * 1000), lit(1))
    deltas = [
        struct(timestamp_millis(time_ms).alias("moment"), lit(delta).alias("step"))
        for time_ms, delta in ((start_ms, 1), (end_ms, -1))
    ]
    keys = ["api_host", window_col]
    window_stats = (
        _deduplicate_requests(request_log, "api_host", "request_time", "seconds")
        .filter(col("seconds") < float("inf"))
        .select("api_host", inline(array(*deltas)))
        .groupBy(
            "api_host", floor_time("moment", window_size).alias(window_col), "moment"
        )
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("started"))
        .withColumn(
            "rise", F.sum("step").over(Window.partitionBy(*keys).orderBy("moment"))
        )
        .groupBy(*keys)
        .agg(
            *sums("started", "step"),
            F.max("rise").alias("rise"),
            F.min("moment").alias("first"),
        )
    )
    in_flight_at_end = F.sum("step").over(
        Window.partitionBy("api_host").orderBy(window_col)
    )
    in_flight_at_start = in_flight_at_end - col("step")
    # The starting count holds until the window's first delta, so it can also be the peak.
    max_increase = greatest("rise", when(col("first") > col(window_col), 0))
    peaks = window_stats.select(
        *keys, "started", (in_flight_at_start + max_increase).alias("peak_in_flight")
    )
    return peaks.filter(col("started") > 0)


def availability(scrapes: DataFrame) -> DataFrame:
    """Count successful and missed scrapes per host and hour, inferring misses from gaps.

    Each gap is attributed to the hour in which it ends.
    """
    successful_scrapes = scrapes.select("api_host", "scrape_time").distinct()
    gap_sec = (unix_millis("scrape_time") - unix_millis("previous.scrape_time")) / 1000
    missed = greatest(
        F.round(gap_sec / SCRAPE_INTERVAL.seconds).cast("bigint") - 1, lit(0)
    )
    return (
        with_previous(
            successful_scrapes, ["api_host"], ["scrape_time"], ["scrape_time"]
        )
        .groupBy("api_host", date_trunc("hour", "scrape_time").alias("hour_start"))
        .agg(
            row_count("scrapes"),
            F.sum(missed).alias("missed"),
            F.max(gap_sec).alias("max_gap_sec"),
        )
        .withColumn(
            "availability", safe_divide("scrapes", col("scrapes") + col("missed"))
        )
    )


def counter_rates(scrapes: DataFrame) -> DataFrame:
    """Convert cumulative counters to rates per five-minute window, across hosts and methods.

    A decrease is treated as a counter reset, so the full current value counts as the increase.
    """
    series_keys = ["api_host", *ENDPOINT]
    value = col("requests_total")
    prev_value = col("previous.requests_total")
    samples = (
        scrapes.filter(value.isNotNull())
        .select(*series_keys, "scrape_time", value)
        .distinct()
    )
    is_reset = value < prev_value
    window_start = floor_time("scrape_time", FIVE_MINUTES).alias("window_start")
    return (
        with_previous(samples, series_keys, ["scrape_time"], ["requests_total"])
        .filter(prev_value.isNotNull())
        .groupBy(window_start, "http_path", "http_status")
        .agg(
            F.sum(when(is_reset, value).otherwise(value - prev_value)).alias(
                "increase"
            ),
            count_if(is_reset).alias("resets"),
        )
        .withColumn("per_second", col("increase") / FIVE_MINUTES.seconds)
    )


def latest_commit() -> Column:
    """Return the latest commit in a group, breaking ties by highest offset."""
    return F.max(struct("commit_time", "committed_offset"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag from its latest commit, even if it rewinds the offset."""
    partition_keys = ["topic", "kafka_partition"]
    end_offsets = messages.groupBy(*partition_keys).agg(
        (F.max("kafka_offset") + 1).alias("end_offset")
    )
    latest_offset = latest_commit()["committed_offset"]
    committed_offsets = commits.groupBy("consumer_group", *partition_keys).agg(
        latest_offset.alias("committed_offset")
    )
    lag = col("end_offset") - col("committed_offset")
    return committed_offsets.join(end_offsets, partition_keys).select(
        "consumer_group",
        *partition_keys,
        "end_offset",
        "committed_offset",
        lag.alias("partition_lag"),
        F.sum(lag)
        .over(Window.partitionBy("consumer_group", "topic"))
        .alias("total_lag"),
    )
