"""Erase the events of users who have made a right-to-be-forgotten request."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from footfall.functions.events import delivery_key, event_day
from footfall.functions.measures import sums
from footfall.operators.joins import matching, semi_join_many_keys
from footfall.operators.reshape import explode_dimensions, union_by_name
from footfall.periods import Days, is_on_days, filter_by_day_range
from footfall.plans import audience, marts, prepare
from footfall.session import run_concurrently, snapshot
from footfall.storage.marks import MARKED, RowBitmap
from footfall.storage.warehouse import Warehouse

EVENT_TABLES = ("raw_events", "valid_events", "invalid_events", "prepared_events")

_IDENTITY_COLUMNS = ("user_id", "session_id")
_SKETCHES = "user_sketches_daily"
_DAILY_TABLES = {
    **marts.MARTS,
    _SKETCHES: lambda events, _, days: audience.build_user_sketches(events, days),
}


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Delete all events whose ``user_id`` is in ``users``, and any rows sharing their dedup key.

    Physically deletes the rows from all four event tables and refreshes the five-minute metrics
    and daily tables. Returns the erased and retained row counts per table and month.

    Derived tables are updated first, and rows containing the user IDs are deleted last. A retry
    can therefore find the remaining work in the tables, without persisting the list of users.
    """
    users = snapshot(users.select("user_id").filter(col("user_id") != "").distinct())
    for name in (*EVENT_TABLES, *_DAILY_TABLES):
        warehouse[name].finish_rewrite()
    raw, valid, invalid, prepared = (warehouse[name] for name in EVENT_TABLES)
    key = delivery_key().alias("dedup_key")

    # Raw rows expire first, so the raw table alone may not contain every dedup key.
    user_keys = union_by_name(
        table.read().select("user_id", key) for table in (raw, valid, invalid)
    )
    dedup_keys = snapshot(matching(user_keys, users).select("dedup_key").distinct())
    lookups = [
        partial(table.find, dedup_keys, [key]) for table in (raw, valid, invalid)
    ]
    lookups.append(partial(prepared.find, dedup_keys))
    bitmaps = dict(zip(EVENT_TABLES, run_concurrently(warehouse.spark, lookups)))
    counts = snapshot(
        union_by_name(
            _build_erasure_report(warehouse, name, bitmaps[name])
            for name in EVENT_TABLES
        )
    )
    totals = sums("rows_erased", "rows_kept", "users_kept")
    report = counts.groupBy("table_name", "stored_month").agg(*totals)
    if dedup_keys.isEmpty():
        return report

    marked_invalid, _ = bitmaps["invalid_events"].split(invalid.read())
    flagged = marked_invalid.join(
        users.withColumn("is_named", lit(True)), "user_id", "left"
    )
    quarantined = snapshot(flagged.select("ingest_seq", "event_time", key, "is_named"))
    erased_windows = counts.filter(col("window").isNotNull()).select("window.*")
    _refresh_derived_tables(warehouse, bitmaps, erased_windows, quarantined)
    indirect_matches = quarantined.filter(col("is_named").isNull()).select("ingest_seq")
    initial_deletes = [
        partial(prepared.remove_marked, bitmaps["prepared_events"]),
        partial(invalid.remove, indirect_matches),
    ]
    run_concurrently(warehouse.spark, initial_deletes)
    valid.remove_marked(bitmaps["valid_events"])
    # The quarantine files may have been rewritten, so look the rows up again.
    invalid.remove(quarantined.select("dedup_key").distinct(), on=[key])
    raw.remove_marked(bitmaps["raw_events"])
    return report


def _build_erasure_report(
    warehouse: Warehouse, name: str, bitmap: RowBitmap
) -> DataFrame:
    """Count erased and retained rows per month, grouping erased prepared events by ``window``."""
    table = warehouse[name]
    month = col(table.layout.period_column).alias("stored_month")
    group_cols = [lit(name).alias("table_name"), month]
    if name == "prepared_events":
        group_cols.append(
            when(col(MARKED), struct(*prepare.session_window_key())).alias("window")
        )
    is_retained = ~col(MARKED)
    return (
        bitmap.on(table.read())
        .groupBy(*group_cols)
        .agg(
            count_if(MARKED).alias("rows_erased"),
            count_if(is_retained).alias("rows_kept"),
            count_distinct(when(is_retained, nullif("user_id", lit("")))).alias(
                "users_kept"
            ),
        )
    )


def _refresh_derived_tables(
    warehouse: Warehouse,
    bitmaps: Mapping[str, RowBitmap],
    erased_windows: DataFrame,
    quarantined: DataFrame,
) -> None:
    """Recompute the affected windows and days, excluding the rows marked for deletion.

    ``erased_windows`` holds the marked events' windows; ``quarantined`` the marked invalid rows.
    """
    _, events = bitmaps["prepared_events"].split(warehouse["prepared_events"].read())
    _, invalid = bitmaps["invalid_events"].split(warehouse["invalid_events"].read())

    # Find the affected users' and sessions' remaining events in one scan, one row per matching ID.
    id_cols = {column: col(column) for column in _IDENTITY_COLUMNS}
    exploded = explode_dimensions(
        events, id_cols, *_IDENTITY_COLUMNS, "event_time", "event_type", "page_path"
    )
    related = snapshot(
        semi_join_many_keys(
            exploded, explode_dimensions(erased_windows, id_cols).distinct()
        ).drop("member")
    )

    # A day is also affected if it becomes, or stops being, a user's or session's first day.
    affected_dfs = [
        erased_windows.withColumnRenamed("window_start", "event_time"),
        quarantined,
        related,
    ]
    days = union_by_name(df.select(event_day()) for df in affected_dfs).distinct()

    def refresh_windows() -> None:
        if not (metrics := warehouse["session_metrics_5m"]).is_new():
            user_events = related.filter(col("dimension") == "user_id")
            affected_events = semi_join_many_keys(
                user_events, erased_windows, on=prepare.session_window_key()
            )
            metrics.change(
                prepare.session_metrics(affected_events), retired=erased_windows
            )

    def refresh_days(name: str, stored_range: Days, affected_days: list[date]) -> None:
        if affected_days and not (table := warehouse[name]).is_new():
            # Sessions are clipped to the stored date range. The other tables do not depend on it.
            day_range = (
                stored_range
                if name == "session_quality_daily"
                else Days(affected_days[0], affected_days[-1])
            )
            rows = _DAILY_TABLES[name](events, invalid, day_range).filter(
                is_on_days("day", affected_days)
            )
            table.replace_days(
                rows.withColumn("calculated_at", lit(warehouse.clock())), affected_days
            )

    refreshes = [refresh_windows]
    for names in (marts.MARTS, [_SKETCHES]):
        stored_days = union_by_name(
            warehouse[name].read().select("day") for name in names
        )
        first_day, last_day = stored_days.agg(F.min("day"), F.max("day")).first()
        if first_day:
            stored_range = Days(first_day, last_day)
            affected_days = sorted(
                day
                for (day,) in filter_by_day_range(days, stored_range, "day").collect()
            )
            refreshes += [
                partial(refresh_days, name, stored_range, affected_days)
                for name in names
            ]
    run_concurrently(warehouse.spark, refreshes)
