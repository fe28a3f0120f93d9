"""Streams whose results can be revised by late messages: visits and clicks before purchases.

Session windows and stream-stream outer joins require a watermark, which drops late messages.
Instead, each batch is appended to a compact log, and the affected results are recomputed from the
surrounding daily partitions of that log. Both steps are idempotent.
"""

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import is_valid
from footfall.operators.joins import matching, prefilter
from footfall.plans import visits
from footfall.session import snapshot
from footfall.storage.warehouse import Warehouse
from footfall.streaming.runner import MicroBatch, for_each_batch, select_unseen_events


def _padded_bounds(
    start_col: str, end_col: str, margin: timedelta
) -> tuple[Column, Column]:
    return col(start_col) - lit(margin), col(end_col) + lit(margin)


def _get_affected_months(batch_months: Iterable[str], days: Iterable[str]) -> set[str]:
    """Return the months in which a visit overlapping any of ``batch_months`` could end.

    A visit can only extend into a month if it has a partial visit on that month's first day.
    """
    affected_months = set(batch_months)
    for month in sorted(day[:-2] for day in days if day.endswith("01")):
        previous_month = int(month) - (89 if month.endswith("01") else 1)
        if f"{previous_month:06d}" in affected_months:
            affected_months.add(month)
    return affected_months


def _update_visits(warehouse: Warehouse, batch: MicroBatch) -> None:
    partial_visits = warehouse["visit_pieces"]
    table = warehouse["visits"]
    columns = ["event_type", "event_time", "user_id", "session_id"]
    new_partials = snapshot(
        visits.visit_pieces(
            select_unseen_events(table, batch, is_valid(), columns).rows
        )
    )
    batch.tidy(partial_visits, table)
    partial_visits.write_load(new_partials, batch.load_id)
    if table.is_new():
        table.change(visits.merge_partial_visits(new_partials))
        return

    earliest, latest = _padded_bounds("visit_start", "visit_end", visits.VISIT_GAP)
    user_bounds = new_partials.groupBy(
        col("user_id").alias("user"), to_date("visit_start")
    ).agg(F.min(earliest).alias("earliest"), F.max(latest).alias("latest"))
    same_user = col("user_id") == col("user")
    overlaps = (col("visit_end") >= col("earliest")) & (
        col("visit_start") <= col("latest")
    )
    months = _get_affected_months(
        table.periods_of(new_partials, earliest, latest), partial_visits.periods()
    )
    existing_visits = table.read_for(new_partials.select("user_id"), months)
    affected_visits = snapshot(
        existing_visits.join(user_bounds, same_user & overlaps, "left_semi")
    )

    visit_days = affected_visits.select(
        col("user_id").alias("user"),
        col("visit_start").alias("earliest"),
        col("visit_end").alias("latest"),
        explode(sequence(to_date("visit_start"), to_date("visit_end"))).alias("day"),
    )
    candidates = partial_visits.read_others(
        batch.load_id, partial_visits.periods_of(visit_days, col("day"))
    )
    in_visit = same_user & (to_date("visit_start") == col("day")) & overlaps
    old_partials = prefilter(candidates, new_partials.select("user_id")).join(
        visit_days, in_visit, "left_semi"
    )
    table.change(
        visits.merge_partial_visits(
            old_partials.select(*new_partials.columns).union(new_partials)
        ),
        retired=affected_visits,
    )


def keep_visits(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``visits``: sessionize each user's messages, splitting on gaps over 30 minutes."""
    return for_each_batch(
        messages, partial(_update_visits, warehouse), checkpoint, every
    )


def _update_purchase_clicks(warehouse: Warehouse, batch: MicroBatch) -> None:
    actions = warehouse["session_actions"]
    table = warehouse["purchase_clicks"]
    is_action = is_valid() & col("event_type").isin("click", "purchase")
    batch = select_unseen_events(
        table, batch, is_action, ["session_id", "event_type", "event_time"]
    )
    new_actions = batch.rows.select(*actions.columns)
    batch.tidy(actions, table)
    actions.write_load(new_actions, batch.load_id)
    if table.is_new():
        table.change(
            visits.clicks_before_purchases(visits.assign_time_slots(actions.contents()))
        )
        return
    # A new action affects results through the next slot, and its own slot needs the previous one.
    days = actions.periods_of(
        new_actions,
        *_padded_bounds("event_time", "event_time", 2 * visits.CLICK_WINDOW),
    )
    candidates = visits.assign_time_slots(actions.read(days).select(*actions.columns))
    affected_actions = matching(
        candidates,
        visits.assign_time_slots(new_actions).select("session_id", "slot").distinct(),
    )
    purchases = snapshot(visits.clicks_before_purchases(affected_actions))
    table.change(purchases, retired=purchases)


def keep_purchase_clicks(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``purchase_clicks``: each purchase with same-session clicks in the prior 30 minutes."""
    return for_each_batch(
        messages, partial(_update_purchase_clicks, warehouse), checkpoint, every
    )
