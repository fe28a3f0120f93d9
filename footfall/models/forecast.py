"""A forecast of one week of hourly traffic: the trend of weekly totals times a seasonal profile."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_trunc,
    datediff,
    floor,
    greatest,
    hour,
    lit,
    weekday,
    when,
)

from footfall.functions.measures import safe_divide
from footfall.periods import Days, between
from footfall.plans.traffic import hourly_events

# Exponential decay per week, so events from clocks that are years behind have negligible weight.
WEEKLY_DECAY = 0.7


def weekly_forecast(
    events: DataFrame, first_day: date, decay: float = WEEKLY_DECAY
) -> DataFrame:
    """Forecast the 168 hours starting at ``first_day``, using all preceding weeks.

    ``actual`` is the observed count and ``naive`` the count a week earlier. Events are aggregated
    by hour first, so window partition sizes depend on the date range rather than on event volume.
    """
    horizon = Days(first_day, first_day + timedelta(6))
    past_events = between(events, "event_time", end=horizon.start)
    history = past_events.groupBy(date_trunc("hour", "event_time")).count()
    hourly_counts = hourly_events(events, horizon).union(history)
    week = col("week")
    count = col("events")
    all_rows = Window.partitionBy()
    weight = when(week < 0, F.pow(lit(decay), -week)).otherwise(0)

    def share(*keys: str) -> Column:
        weighted = F.sum(weight * count)
        return safe_divide(
            weighted.over(Window.partitionBy(*keys)), weighted.over(all_rows)
        )

    def weighted_mean(value: Column) -> Column:
        """Average over weeks with events. Empty weeks, e.g. before launch, carry no trend signal."""
        row_weight = weight * safe_divide(count, "total")
        return safe_divide(
            F.sum(row_weight * value).over(all_rows), F.sum(row_weight).over(all_rows)
        )

    # Fit a weighted least-squares line to the weekly totals and evaluate it at week 0.
    offset = week - col("middle")
    variance = weighted_mean(offset * offset)
    slope = when(
        variance > 1e-6, weighted_mean(offset * col("total")) / variance
    ).otherwise(0)
    level = greatest(weighted_mean(col("total")) - slope * col("middle"), lit(0.0))
    # Average the noisy hour-of-week share with the stable but coarse weekday x hour-of-day product.
    profile = (share("weekday", "hour") + share("weekday") * share("hour")) / 2
    hour_of_week_window = Window.partitionBy("weekday", "hour")
    naive = F.sum(when(week == -1, count).otherwise(0)).over(hour_of_week_window)
    return (
        hourly_counts.withColumn(
            "week", floor(datediff("hour_start", lit(first_day)) / 7)
        )
        .withColumns({"weekday": weekday("hour_start"), "hour": hour("hour_start")})
        .withColumn("total", F.sum(count).over(Window.partitionBy("week")))
        .withColumn("middle", weighted_mean(week))
        .withColumns({"naive": naive, "forecast": level * profile})
        .filter(week == 0)
        .select("hour_start", count.alias("actual"), "naive", "forecast")
        .orderBy("hour_start")
    )
