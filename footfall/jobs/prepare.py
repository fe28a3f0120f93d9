"""Build and incrementally update the prepared table and the five-minute tables."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    sort_array,
    unix_seconds,
)

from footfall.functions.measures import sums
from footfall.functions.times import FIVE_MINUTES, month_of
from footfall.periods import MICROSECOND
from footfall.plans import prepare
from footfall.schemas import WINDOW_KEY
from footfall.session import materialize, snapshot
from footfall.storage.merge import VersionMerge
from footfall.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PREPARE_JOB = "dedup_prepare_agg"

# Defer the newest rows to the next run, in case an ingestion job's clock lags behind this job's.
SAFETY_LAG = timedelta(seconds=10)

# Up to this fraction of all rows, reshuffling the sparse rows is preferred to another full scan.
MAX_SPARSE_ROW_FRACTION = 0.05

# Columns required by the five-minute metrics, in addition to event_time.
_COUNTED_COLUMNS = ("session_id", "user_id", "event_type", "page_path")


def rebuild_prepared(warehouse: Warehouse, valid: DataFrame) -> None:
    """Rebuild the prepared table from all valid rows.

    Duplicate deliveries and rows in sparse months are repartitioned before writing.
    If there are few sparse rows, a single scan selects both.
    """
    table = warehouse["prepared_events"]
    dense_months = table.dense_periods_of(valid)
    is_dense = table.layout.lies_in(dense_months)
    is_unshuffled = ~col(prepare.SHUFFLED)
    if 1 - sum(dense_months.values()) <= MAX_SPARSE_ROW_FRACTION:
        table.replace_all(
            prepare.prepare_full_width_events(valid, strays=~is_dense),
            bulk=is_unshuffled,
        )
    else:
        table.replace_all(
            prepare.prepare_full_width_events(valid), bulk=is_unshuffled & is_dense
        )


def rebuild_session_metrics(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the five-minute metrics from all prepared events."""
    warehouse["session_metrics_5m"].replace_all(prepare.session_metrics(events))


def plan_merge(warehouse: Warehouse, valid: DataFrame) -> VersionMerge:
    """Plan the upsert of new valid rows into the prepared table."""
    table = warehouse.create("prepared_events")
    events = prepare.prepare_events(valid)
    return VersionMerge(table, events, "ingest_seq", remembered=_COUNTED_COLUMNS)


def _window_pruning_filters(windows: DataFrame) -> tuple[list[str], Column]:
    """Return the months covered by ``windows`` and an event-time predicate for data skipping.

    Bounds are computed per month, so an outlier timestamp cannot widen the other months' ranges.
    """
    start = unix_seconds("window_start")
    bounds = [
        F.min(start).alias("start"),
        (F.max(start) + FIVE_MINUTES.seconds).alias("end"),
    ]
    ranges = (
        windows.groupBy(month_of("window_start").alias("month"))
        .agg(*bounds)
        .dropna()
        .collect()
    )
    range_template = (
        "event_time >= timestamp_seconds({}) AND event_time < timestamp_seconds({})"
    )
    predicate = " OR ".join(range_template.format(row.start, row.end) for row in ranges)
    return [row.month for row in ranges], expr(predicate or "false")


def _refresh_session_metrics(
    warehouse: Warehouse, merge: VersionMerge, incoming: DataFrame
) -> None:
    """Recompute the post-merge metrics for windows that gain or lose an event.

    Every ``incoming`` row invalidates its window, duplicates included, since an interrupted run
    may have counted a version that is now superseded.
    """
    prepared = warehouse["prepared_events"]
    metrics = warehouse.create("session_metrics_5m")
    if prepared.is_new() and metrics.is_new():
        metrics.change(prepare.session_metrics(merge.offered))
        return
    key = prepare.session_window_key()
    affected_windows = snapshot(
        incoming.select(*key).union(merge.displaced.select(*key)).distinct()
    )
    months, time_filter = _window_pruning_filters(affected_windows)
    events = merge.preview(
        prepared.read_for(affected_windows, months, on=key).filter(time_filter)
    )
    affected_events = (
        events.select(*key, "event_time", "event_type", "page_path")
        .join(affected_windows, list(WINDOW_KEY), "left_semi")
        .drop("window_start")
    )
    metrics.change(
        prepare.session_metrics(affected_events),
        retired=affected_windows,
        months=months,
    )


def _find_ready_loads(
    warehouse: Warehouse, watermark: datetime, upper_bound: datetime
) -> tuple[set[str], datetime]:
    """Return the completed loads that may have rows after the watermark, and a safe end time.

    The end time is ``upper_bound``, capped just before the timestamp of any load still in progress.
    """
    ready_load_ids = set()
    for timestamp, load_id in warehouse.loads.begun_after(watermark):
        if warehouse.loads.is_complete(load_id):
            ready_load_ids.add(load_id)
        elif timestamp <= upper_bound:
            log.warning(
                "the watermark waits for load %s, which began at %s", load_id, timestamp
            )
            upper_bound = timestamp - MICROSECOND
    return ready_load_ids, upper_bound


def prepare_increment(
    warehouse: Warehouse,
    now: datetime,
    safety_lag: timedelta = SAFETY_LAG,
    valid: DataFrame | None = None,
) -> DataFrame:
    """Merge the valid rows cleaned since the last run into the prepared table and its metrics.

    Reads the warehouse's valid table unless ``valid`` is given. Returns the increment's latest
    event per dedup key, with the ``stored_version`` it was compared against.

    Metrics are written first because the merge deletes superseded events, which are the only
    record of the windows they belonged to. The watermark advances last, so a retry can finish
    the work after a failure at any step.
    """
    watermark = warehouse.state.open(PREPARE_JOB)
    load_ids, end = _find_ready_loads(warehouse, watermark, now - safety_lag)
    valid = warehouse["valid_events"].read_load(*load_ids) if valid is None else valid
    incoming = valid.filter(
        (col("cleaned_time") > watermark) & (col("cleaned_time") <= end)
    )
    merge = plan_merge(warehouse, incoming)
    _refresh_session_metrics(warehouse, merge, incoming)
    merge.apply()
    warehouse.state.set(PREPARE_JOB, max(watermark, end))
    return merge.changes


def merge_partial_counters(warehouse: Warehouse, partials: DataFrame) -> None:
    """Add the partial counters of one or more runs to the stored five-minute sums.

    Each stored row tracks the runs it includes, so retries and out-of-order merges cannot
    double-count. ``partials`` is read several times, so materialize it if it is expensive.
    """
    table = warehouse["session_counters_5m"]
    key = list(WINDOW_KEY)
    counter_cols = [name for name in table.columns if name not in (*key, "runs")]
    totals = [
        *sums(*counter_cols),
        sort_array(flatten(collect_list("runs"))).alias("runs"),
    ]
    incoming = partials.withColumn("runs", array("run"))
    if table.is_new():
        table.change(incoming.groupBy(*key).agg(*totals))
        return
    candidates = table.read_for(partials.select(*key), table.periods_of(partials))
    existing = materialize(
        candidates.join(partials, key, "left_semi").select(*table.columns)
    )
    merged_runs = existing.select(*key, explode("runs").alias("run"))
    unmerged = incoming.join(merged_runs, [*key, "run"], "left_anti").select(
        *table.columns
    )
    table.change(existing.union(unmerged).groupBy(*key).agg(*totals), retired=existing)
