"""Streaming aggregate tables whose counts stay exact despite late or duplicate messages.

Each new message increments the counters for its key. Distinct counts are tracked as members, such
as (day, user) pairs. Members not seen in an earlier batch are counted and appended to a log that is
partitioned by day, so a batch reads only the days it touches. Partial aggregation before each
shuffle limits skew from hot users or days.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import EVENT_TYPES, event_day, is_valid
from footfall.functions.measures import safe_divide
from footfall.functions.text import url_path
from footfall.functions.times import MINUTE, floor_time
from footfall.operators.reshape import explode_dimensions
from footfall.plans.prepare import session_window_key
from footfall.session import snapshot
from footfall.storage.merge import MergedTable
from footfall.storage.table import TableLayout, AppendTable, Table
from footfall.storage.warehouse import Warehouse
from footfall.streaming.runner import MicroBatch, for_each_batch, select_unseen_events

# Alert when an hour has at least this many messages and its invalid share exceeds the threshold.
ALERT_MIN_MESSAGES, ALERT_INVALID_SHARE = 10, 0.25

ACTIVE_WINDOW_MINUTES = 5

_INVALID = "invalid"


@dataclass(frozen=True)
class _CounterSpec:
    """Defines how a table aggregates the messages that match the ``wanted`` filter.

    Each message produces one row whose ``dimension`` is its event type, or "invalid". A valid
    message also produces a row for each value in ``members`` not yet seen for its key. ``spread``
    can explode rows across additional keys.
    """

    wanted: Column
    keys: Sequence[Column]
    counters: Mapping[str, Column]
    members: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)
    spread: Callable[[DataFrame], DataFrame] = lambda df: df


def _count(*dimensions: str) -> Column:
    return count_if(col("dimension").isin(*dimensions))


def _count_batch(table: Table, spec: _CounterSpec, batch: MicroBatch) -> None:
    key_cols = table.layout.key
    batch.tidy(table)
    dimension = (
        when(is_valid(), col("event_type")).otherwise(_INVALID).alias("dimension")
    )
    member_cols = [
        when(is_valid(), value).alias(name) for name, value in spec.members.items()
    ]
    batch = select_unseen_events(
        table, batch, spec.wanted, [*spec.keys, dimension, *member_cols]
    )
    events = spec.spread(batch.rows)
    dimension_rows = events.select(*key_cols, "dimension")
    if spec.members:
        members = explode_dimensions(
            events, {name: col(name) for name in spec.members}, *key_cols
        )
        time_col = table.layout.time_column
        layout = TableLayout(
            members.schema, time_col, tuple(members.columns), daily=True
        )
        new_members = batch.first_sightings(
            AppendTable(table.folder / "_members", layout), members.dropna()
        )
        dimension_rows = dimension_rows.union(
            new_members.select(*dimension_rows.columns)
        )
    aggregates = [counter.alias(name) for name, counter in spec.counters.items()]
    _upsert_counters(
        table,
        dimension_rows.groupBy(*key_cols).agg(*aggregates),
        batch.load_id,
        dict(spec.derived),
    )


def _apply_increments(
    existing: DataFrame, increments: DataFrame, key_cols: list[str], load_id: str
) -> DataFrame:
    """Add a batch's increments to existing rows, skipping rows updated by an earlier attempt."""
    is_existing = col("last_batch").isNotNull()
    already_applied = F.max("last_batch") == load_id
    totals = [
        when(already_applied, F.sum(when(is_existing, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in increments.columns
        if name not in key_cols
    ]
    last_batch = when(bool_and(is_existing), F.max("last_batch")).otherwise(load_id)
    return (
        existing.select(*increments.columns, "last_batch")
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*totals, last_batch.alias("last_batch"))
    )


def _upsert_counters(
    table: Table, increments: DataFrame, load_id: str, derived: dict[str, Column]
) -> None:
    key_cols = list(table.layout.key)
    table.finish_rewrite()
    if table.is_new():
        table.replace_all(
            increments.withColumns({"last_batch": lit(load_id), **derived})
        )
        return
    increments = snapshot(increments)
    months = table.periods_of(increments)
    if isinstance(table, MergedTable):
        candidates = table.read_for(increments.select(*key_cols), months)
        existing = snapshot(candidates.join(increments, key_cols, "left_semi"))
        table.change(
            _apply_increments(existing, increments, key_cols, load_id).withColumns(
                derived
            ),
            existing,
        )
    else:
        totals = _apply_increments(table.read(months), increments, key_cols, load_id)
        table.replace_periods(totals.withColumns(derived), months)


def keep_session_metrics(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_session_metrics_5m``: session activity per five-minute event-time window."""
    spec = _CounterSpec(
        wanted=is_valid(),
        keys=session_window_key(),
        members={"page": url_path("page_url")},
        counters={
            "events_count": _count(*EVENT_TYPES),
            **{f"{event_type}s": _count(event_type) for event_type in EVENT_TYPES},
            "uniq_pages": _count("page"),
        },
    )
    process_batch = partial(_count_batch, warehouse["live_session_metrics_5m"], spec)
    return for_each_batch(messages, process_batch, checkpoint, every)


def keep_daily_kpis(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_kpi_daily``. A day with only invalid messages has a row with 0 events."""
    dimensions = ("user", "session", "view", "click", "purchase")
    spec = _CounterSpec(
        wanted=lit(True),
        keys=[event_day()],
        members={"user": col("user_id"), "session": col("session_id")},
        counters={
            "events": _count(*EVENT_TYPES),
            **{f"{dimension}s": _count(dimension) for dimension in dimensions},
            "invalid_events": _count(_INVALID),
        },
        derived={
            "ctr": safe_divide("clicks", "views"),
            "conversion": safe_divide("purchases", "views"),
        },
    )
    process_batch = partial(_count_batch, warehouse["live_kpi_daily"], spec)
    return for_each_batch(messages, process_batch, checkpoint, every)


def keep_invalid_alerts(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``invalid_alerts``: the invalid share and alert flag per topic and arrival hour."""
    invalid_share = safe_divide("invalid_messages", "messages")
    spec = _CounterSpec(
        wanted=lit(True),
        keys=[date_trunc("hour", "received_time").alias("hour_start")],
        counters={"messages": count("*"), "invalid_messages": _count(_INVALID)},
        derived={
            "invalid_share": invalid_share,
            "alert": (col("messages") >= ALERT_MIN_MESSAGES)
            & (invalid_share > ALERT_INVALID_SHARE),
        },
    )
    process_batch = partial(_count_batch, warehouse["invalid_alerts"], spec)
    return for_each_batch(messages, process_batch, checkpoint, every)


def keep_active_users(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_active_users``: activity in five-minute windows that slide every minute."""
    first_end, last_end = (
        col("minute") + lit(MINUTE * n) for n in (1, ACTIVE_WINDOW_MINUTES)
    )
    window_ends = explode(sequence(first_end, last_end, lit(MINUTE)))
    spec = _CounterSpec(
        wanted=is_valid(),
        keys=[floor_time("event_time", MINUTE).alias("minute")],
        spread=lambda events: events.withColumn("window_end", window_ends),
        members={"user": col("user_id"), "session": col("session_id")},
        counters={
            "active_users": _count("user"),
            "active_sessions": _count("session"),
            "events": _count(*EVENT_TYPES),
        },
    )
    process_batch = partial(_count_batch, warehouse["live_active_users"], spec)
    return for_each_batch(messages, process_batch, checkpoint, every)
