"""Gap-based sessionization and lookback aggregation, without pairwise event joins."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lag, lit, unix_micros, when

from footfall.functions.measures import distinct_sessions, row_count, sums, type_counts
from footfall.functions.times import period_index
from footfall.operators.sequences import with_running
from footfall.schemas import MESSAGE_KEY

VISIT_GAP = timedelta(minutes=30)
CLICK_WINDOW = timedelta(minutes=30)


def visit_pieces(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial visits by user, session and 30-minute bucket.

    No gap within a bucket is long enough to end a visit.
    """
    half_hour = period_index("event_time", VISIT_GAP).alias("half_hour")
    partial_visits = events.groupBy("user_id", "session_id", half_hour).agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        row_count(),
        *type_counts("purchase"),
    )
    return partial_visits.drop("half_hour")


def merge_partial_visits(partial_visits: DataFrame) -> DataFrame:
    """Merge each user's partial visits, starting a new visit after a gap of over 30 minutes.

    Only one row per user and 30-minute bucket is sorted, regardless of the user's event volume.
    """
    keys = ["user_id", "half_hour"]
    bucketed = partial_visits.withColumn(
        "half_hour", period_index("visit_start", VISIT_GAP)
    )
    user_window = Window.partitionBy("user_id").orderBy("half_hour")
    is_same_visit = col("first") <= lag("last").over(user_window) + lit(VISIT_GAP)
    visit_starts = (
        bucketed.groupBy(*keys)
        .agg(F.min("visit_start").alias("first"), F.max("visit_end").alias("last"))
        .withColumn("opening", when(is_same_visit, None).otherwise(col("first")))
        .select(*keys, F.max("opening").over(user_window).alias("visit_start"))
    )
    return (
        bucketed.drop("visit_start")
        .join(visit_starts, keys)
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("visit_end").alias("visit_end"),
            *sums("events", "purchases"),
            distinct_sessions("session_ids"),
        )
    )


def assign_time_slots(events: DataFrame) -> DataFrame:
    """Assign purchases and clicks to a 30-minute ``slot``, copying each click into the next slot.

    The copy is flagged as ``carried``, and its ``moment`` is shifted forward by 30 minutes to the
    latest time at which a purchase can count it. Each slot can then be processed independently.
    """
    carry_flags = when(col("event_type") == "click", lit([False, True])).otherwise(
        lit([False])
    )
    time = col("event_time")
    return (
        events.withColumn("carried", explode(carry_flags))
        .withColumn(
            "moment", when(col("carried"), time + lit(CLICK_WINDOW)).otherwise(time)
        )
        .withColumn("slot", period_index("moment", CLICK_WINDOW))
    )


def clicks_before_purchases(slotted_events: DataFrame) -> DataFrame:
    """Aggregate same-session clicks in the 30 minutes before each purchase, bounds inclusive.

    Within a slot, these are the original clicks at or before the purchase and the carried clicks
    at or after it. Each purchase is copied into both groups, so running aggregates can compute
    the result in linear time.
    """
    is_click = col("event_type") == "click"
    micros = unix_micros("moment")
    carry_flags = when(is_click, array("carried")).otherwise(lit([False, True]))
    exploded = slotted_events.withColumn("carried", explode(carry_flags)).withColumn(
        "place", when(col("carried"), -micros).otherwise(micros)
    )
    click_time = when(is_click, col("event_time"))
    measures = {
        "clicks": (F.sum, is_click.cast("int")),
        "first_click_time": (F.min, click_time),
        "last_click_time": (F.max, click_time),
    }
    # On ties, a click sorts before a purchase and is therefore included in its aggregates.
    order_by = ["place", "event_type", *MESSAGE_KEY]
    return (
        with_running(exploded, ["session_id", "slot", "carried"], order_by, **measures)
        .filter(~is_click)
        .groupBy(*MESSAGE_KEY, "session_id", col("event_time").alias("purchase_time"))
        .agg(
            *[aggregate(name).alias(name) for name, (aggregate, _) in measures.items()]
        )
    )
