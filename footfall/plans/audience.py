"""Audience analytics: active users, retention cohorts and identity resolution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from footfall.functions.events import event_day
from footfall.functions.measures import safe_divide, row_count
from footfall.functions.times import week_start
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_summary
from footfall.periods import Days, between, start_of_day, filter_by_day_range
from footfall.session import materialize, snapshot

# Rolling window length in days for each active user metric.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
LOOKBACK = timedelta(max(ACTIVE_WINDOWS.values()) - 1)

# 2**14 registers: about 8 KB per day, with a standard error of 0.8%.
SKETCH_BITS = 14


def active_users(events: DataFrame, first_day: date) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users for days with events from ``first_day``.

    A user counts from each active day until the window expires or their next active day,
    whichever is first. Each user-day therefore emits a +1 delta and a later -1 delta, and a
    running sum over the dates gives the counts without duplicating rows across 30 windows.
    """
    user_days = (
        between(events, "event_time", start_of_day(first_day - LOOKBACK))
        .select("user_id", event_day())
        .distinct()
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )

    def build_delta(day: Column, **deltas: int) -> Column:
        columns = [lit(deltas.get(name, 0)).alias(name) for name in ACTIVE_WINDOWS]
        return struct(day.alias("day"), *columns)

    increment = build_delta(col("day"), **dict.fromkeys(ACTIVE_WINDOWS, 1))
    decrements = [
        build_delta(least("next_day", date_add("day", window_days)), **{name: -1})
        for name, window_days in ACTIVE_WINDOWS.items()
    ]
    daily_deltas = (
        user_days.select(inline(array(increment, *decrements)))
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ACTIVE_WINDOWS])
    )
    running_sums = [
        F.sum(name).over(Window.orderBy("day")).alias(name) for name in ACTIVE_WINDOWS
    ]
    return (
        daily_deltas.select("day", *running_sums)
        .filter((col("day") >= first_day) & (col("dau") > 0))
        .orderBy("day")
    )


def build_user_sketches(events: DataFrame, days: Days) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of user ids per day."""
    sketch = hll_sketch_agg("user_id", SKETCH_BITS).alias("user_sketch")
    return filter_by_day_range(events, days).groupBy(event_day()).agg(sketch)


def estimate_active_users(sketches: DataFrame, days: Days) -> DataFrame:
    """Estimate rolling active users for ``days`` by merging sketches, without scanning events."""
    age, sketch = col("age"), col("user_sketch")
    windowed_sketches = (
        filter_by_day_range(sketches, Days(days.first - LOOKBACK, days.last), "day")
        .withColumn("age", explode(sequence(lit(0), lit(LOOKBACK.days))))
        .withColumn("day", date_add("day", age))
        .filter(col("day").between(days.first, days.last))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < window_days, sketch))).alias(name)
        for name, window_days in ACTIVE_WINDOWS.items()
    ]
    return windowed_sketches.groupBy("day").agg(*estimates).filter(col("dau") > 0)


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    weeks = col("weeks")
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_activity = (
        events.groupBy("user_id")
        .agg(collect_set(week_start("event_time")).alias("weeks"))
        .select(array_min(weeks).alias("cohort_week"), explode(weeks).alias("week"))
        .groupBy("cohort_week", weeks_later)
        .agg(row_count("active_users"))
    )
    # Every member is active in week 0, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", safe_divide("active_users", "cohort_size")
    )


def identity_groups(events: DataFrame) -> DataFrame:
    """Group user ids that are transitively connected by shared devices.

    CSV rows store the device type in ``device_id``, so they add no edges. Each user of a device
    is linked to that device's smallest user id, which connects them without generating all pairs.
    """
    device = col("device_id")
    is_valid_device = (col("source") != "csv") & ~device.isin("", "unknown")
    valid_device_id = when(is_valid_device, device).alias("device_id")
    user_devices = snapshot(events.select("user_id", valid_device_id).distinct())
    owners = (
        user_devices.dropna().groupBy("device_id").agg(F.min("user_id").alias("owner"))
    )
    edges = join_summary(user_devices, owners, ["device_id"]).select(
        col("user_id").alias("source"), col("owner").alias("target")
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    # Attribute each device to its smallest user id so it is counted only once.
    users = materialize(
        user_devices.select("user_id", lit(0).alias("devices"))
        .union(owners.select("owner", lit(1)))
        .groupBy("user_id")
        .agg(F.sum("devices").alias("devices"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        row_count("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return join_summary(users, groups, ["component"]).select(
        "user_id", "group_id", "group_users", "group_devices"
    )
