"""Purchase propensity: predict at a session's first event whether it will contain a purchase."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_replace,
    to_date,
    when,
)

from footfall.functions.events import device_class, event_day
from footfall.functions.measures import row_count, type_counts
from footfall.models.training import fit_classifier, with_score
from footfall.plans.sessions import in_event_order
from footfall.session import materialize

FEATURES = (
    "entry_type",
    "entry_page",
    "entry_site",
    "device",
    "past_purchases",
    "past_activity",
)
REG_PARAM = 1e-4


def _normalize_numbers(text: Column) -> Column:
    """Replace numbers with 0, so pages or sites that differ only by a number share a category."""
    return regexp_replace(text, r"\d+", "0")


def _log2_bucket(count_col: str) -> Column:
    """Bucket a count into the categories 0, 1, 2 to 3, 4 to 7 and so on."""
    return ceil(log2(coalesce(count_col, lit(0)) + 1)).cast("string")


def build_session_features(events: DataFrame) -> DataFrame:
    """Build one row per session with its first user, ``start_time``, ``first_purchase`` and features.

    Features use only the first event and its user's activity on earlier days, which prevents
    leakage from later events. ``events`` is read twice.
    """
    first = col("first")
    is_purchase = col("event_type") == "purchase"
    event_struct = in_event_order(
        "user_id", "event_type", "page_path", "referrer", "user_agent"
    )
    sessions = events.groupBy("session_id").agg(
        F.min(event_struct).alias("first"),
        F.min(when(is_purchase, col("event_time"))).alias("first_purchase"),
    )
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        events.groupBy("user_id", event_day())
        .agg(row_count(), *type_counts("purchase"))
        .select(
            "user_id",
            "day",
            *[
                F.sum(name).over(prior_days_window).alias(name)
                for name in ("events", "purchases")
            ],
        )
    )
    referrer_host = regexp_extract(lower(first["referrer"]), r"^[a-z]+://([^/?#]*)", 1)
    return (
        sessions.withColumns(
            {"user_id": first["user_id"], "day": to_date(first["event_time"])}
        )
        .join(history, ["user_id", "day"])
        .select(
            "session_id",
            "user_id",
            first["event_time"].alias("start_time"),
            "first_purchase",
            first["event_type"].alias("entry_type"),
            _normalize_numbers(first["page_path"]).alias("entry_page"),
            _normalize_numbers(referrer_host).alias("entry_site"),
            device_class(first["user_agent"]).alias("device"),
            _log2_bucket("purchases").alias("past_purchases"),
            _log2_bucket("events").alias("past_activity"),
        )
    )


def train(sessions: DataFrame, cutoff: datetime) -> PipelineModel:
    """Train on sessions that start before ``cutoff``, ignoring purchases at or after it."""
    purchased = coalesce(col("first_purchase") < cutoff, lit(False))
    training_set = sessions.filter(col("start_time") < cutoff).withColumn(
        "purchased", purchased
    )
    return fit_classifier(training_set, FEATURES, "purchased", REG_PARAM)


def score_sessions(
    model: PipelineModel, sessions: DataFrame, since: datetime
) -> DataFrame:
    """Return the score and actual outcome of each session that starts at or after ``since``."""
    return with_score(model, sessions.filter(col("start_time") >= since)).select(
        "session_id",
        "user_id",
        col("first_purchase").isNotNull().alias("purchased"),
        "score",
    )


def train_and_score(
    events: DataFrame, cutoff: datetime, model_location: str
) -> DataFrame:
    """Train on data before ``cutoff``, save the model, and score the remaining sessions."""
    sessions = materialize(build_session_features(events))
    model = train(sessions, cutoff)
    model.save(model_location)
    return score_sessions(model, sessions, cutoff)
