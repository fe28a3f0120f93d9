"""Traffic volume analysis: hourly counts, anomaly detection and heavy hitters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    date_trunc,
    get,
    hour,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from footfall.functions.measures import row_count, sums
from footfall.functions.text import or_empty, url_path
from footfall.functions.times import HOUR
from footfall.periods import Days, filter_by_day_range

BASELINE_DAYS = 28
# An hour is anomalous if it differs from its baseline by this factor plus this margin.
ANOMALY_FACTOR, ANOMALY_MARGIN = 3, 10

# Items tracked by a sketch for each candidate that could reach the threshold. This keeps the
# count error below a fifth of the threshold.
TRACKED_PER_CANDIDATE = 15
SUMMARY_GROUPS = 100


def hourly_events(events: DataFrame, days: Days) -> DataFrame:
    """Count ``events`` for every hour in ``days``, including hours with no events."""
    hours = events.sparkSession.range(0, (days.end - days.start) // HOUR, 1, 1).select(
        (lit(days.start) + col("id") * lit(HOUR)).alias("hour_start"),
        lit(0).alias("events"),
    )
    event_hours = filter_by_day_range(events, days).select(
        date_trunc("hour", "event_time"), lit(1)
    )
    return (
        hours.union(event_hours)
        .groupBy("hour_start")
        .agg(F.sum("events").alias("events"))
    )


def anomalous_hours(events: DataFrame, days: Days) -> DataFrame:
    """Classify each hour in ``days`` as a spike, a drop or normal.

    The baseline is the upper median of the same hour over the previous 28 days.
    """
    history = hourly_events(
        events, Days(days.first - timedelta(BASELINE_DAYS), days.last)
    )
    hour_window = Window.partitionBy(hour("hour_start")).orderBy("hour_start")
    prior_counts = collect_list("events").over(
        hour_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    count = col("events")
    baseline = col("baseline")
    anomaly_label = (
        when(count >= ANOMALY_FACTOR * baseline + ANOMALY_MARGIN, "spike")
        .when(baseline >= ANOMALY_FACTOR * count + ANOMALY_MARGIN, "drop")
        .otherwise("normal")
    )
    return (
        history.withColumn(
            "baseline", get(sort_array(prior_counts), BASELINE_DAYS // 2)
        )
        .filter(col("hour_start") >= days.start)
        .withColumn("verdict", anomaly_label)
    )


def heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which users, IPs and paths account for more than ``min_share`` of all raw rows.

    A single pass builds a frequent-items sketch per task and dimension. Only the sketches are
    shuffled, and they are merged in two stages. The threshold is 75% of ``min_share``, so
    estimation error cannot cause false negatives.
    """
    threshold = min_share * 0.75
    dimensions = {
        "user_id": col("user_id"),
        "ip": col("ip"),
        "page_path": url_path("page_url"),
    }
    max_candidates = int(1 / threshold) + 1
    max_tracked = lit(TRACKED_PER_CANDIDATE * max_candidates)

    def estimate_top_k(dimension: str) -> Column:
        merged = call_function("approx_top_k_combine", dimension, max_tracked)
        top_k = call_function("approx_top_k_estimate", merged, lit(max_candidates))
        return struct(lit(dimension).alias("dimension"), top_k.alias("top"))

    sketches = [
        call_function("approx_top_k_accumulate", or_empty(column), max_tracked).alias(
            dimension
        )
        for dimension, column in dimensions.items()
    ]
    return (
        raw.groupBy(spark_partition_id() % SUMMARY_GROUPS)
        .agg(row_count("total"), *sketches)
        .groupBy(lit("all"))
        .agg(*sums("total"), array(*map(estimate_top_k, dimensions)).alias("summaries"))
        .select("total", inline("summaries"))
        .select("total", "dimension", inline("top"))
        .filter((col("item") != "") & (col("count") > threshold * col("total")))
        .select(
            "dimension",
            col("item").alias("member"),
            col("count").alias("estimated_rows"),
        )
    )
