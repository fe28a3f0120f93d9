"""Populate the daily marts."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, to_date, when

from footfall.functions.events import delivery_key, event_day
from footfall.operators.joins import prefilter
from footfall.periods import Days, is_on_days, filter_by_day_range
from footfall.plans import audience, marts
from footfall.session import releasing_scratch, run_concurrently
from footfall.storage.warehouse import Warehouse

MARTS_JOB = "fill_analytics_marts"


def refresh_mart(
    warehouse: Warehouse,
    name: str,
    events: DataFrame,
    invalid: DataFrame,
    days: Days,
    now: datetime,
) -> None:
    """Recompute one mart for ``days``. Days without events are removed; older days are kept."""
    rows = marts.MARTS[name](events, invalid, days).withColumn(
        "calculated_at", lit(now)
    )
    warehouse[name].replace_days(rows, days)


@releasing_scratch()
def fill_marts(
    warehouse: Warehouse,
    events: DataFrame,
    invalid: DataFrame,
    now: datetime,
    backfill_days: int = marts.BACKFILL_DAYS,
    full_days_only: bool = False,
    names: Iterable[str] = tuple(marts.MARTS),
) -> Days | None:
    """Recompute the marts over the backfill range to pick up late-arriving events.

    Returns the recomputed range, clipped to the first prepared day, or None if it is empty.
    """
    warehouse.state.open(MARTS_JOB)
    backfill = marts.backfill_range(now.date(), backfill_days, full_days_only)
    (first_day,) = events.agg(to_date(F.min("event_time"))).first()
    days = None
    if first_day is not None and first_day <= backfill.last:
        days = Days(max(first_day, backfill.first), backfill.last)
        refreshes = [
            partial(refresh_mart, warehouse, name, events, invalid, days, now)
            for name in names
        ]
        run_concurrently(warehouse.spark, refreshes)
    warehouse.state.set(MARTS_JOB, now)
    return days


def find_changed_days(valid: DataFrame, since: datetime, days: Days) -> list[date]:
    """Return the ``days`` where rows cleaned after ``since`` added, removed or replaced an event."""
    version = struct("ingest_seq", event_day())
    is_existing = col("cleaned_time") <= since
    keyed = valid.withColumn("dedup_key", delivery_key())
    new_rows = keyed.filter(~is_existing)
    changed = (
        new_rows.unionByName(
            prefilter(keyed.filter(is_existing), new_rows.select("dedup_key"))
        )
        .groupBy("dedup_key")
        .agg(
            F.max(when(is_existing, version)).alias("before"),
            F.max(version).alias("after"),
        )
        .filter(~col("before").eqNullSafe(col("after")))
        .select(explode(array("before.day", "after.day")).alias("day"))
    )
    return sorted(
        day for (day,) in filter_by_day_range(changed, days, "day").distinct().collect()
    )


def recompute_kpi_days(
    warehouse: Warehouse,
    events: DataFrame,
    invalid: DataFrame,
    days: list[date],
    now: datetime,
) -> None:
    """Overwrite the KPIs for the given days only, removing days that no longer have events."""
    if days:
        day_events = events.filter(is_on_days("event_time", days))
        rows = marts.kpi_daily(day_events, invalid, Days(min(days), max(days)))
        warehouse["kpi_daily"].replace_days(
            rows.withColumn("calculated_at", lit(now)), days
        )


def refresh_user_sketches(warehouse: Warehouse, events: DataFrame, days: Days) -> None:
    """Rebuild the daily user sketches needed for the rolling counts of ``days``."""
    sketch_days = Days(days.first - audience.LOOKBACK, days.last)
    warehouse["user_sketches_daily"].replace_days(
        audience.build_user_sketches(events, sketch_days), sketch_days
    )
