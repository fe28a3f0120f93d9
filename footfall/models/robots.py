"""Bot detection for sessions and users.

Some robots declare themselves in their user agent. Their sessions are the positive examples for a
naive Bayes model that uses only timing and navigation features, and then detects robots that spoof
a browser. These are rare enough among the negative examples not to bias the human class.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
    try_divide,
    unix_millis,
    when,
)

from footfall.functions.events import EVENT_ORDER
from footfall.functions.measures import row_count
from footfall.operators.joins import join_summary
from footfall.operators.sequences import with_previous
from footfall.plans.sessions import in_event_order
from footfall.session import materialize

# Matches the keywords and contact URLs that automated clients use to identify themselves.
BOT_USER_AGENT_PATTERN = r"(?i)bot\b|crawler|spider|probe|headless|\+https?://"

# Gaps between events below this threshold count as short. Humans rarely sustain that rate.
SHORT_GAP_SECONDS = 3

# Maps each feature's count column to the column holding its number of trials.
FEATURE_DENOMINATORS = {
    "hasty": "pauses",
    "moves": "pauses",
    "views": "events",
    "referred": "entries",
}

THRESHOLD = 0.5


@dataclass(frozen=True)
class RobotModel:
    """Naive Bayes parameters: the prior odds of a robot session and per-class feature rates."""

    odds: float
    robot_rates: dict[str, float]
    human_rates: dict[str, float]

    def score(self) -> Column:
        """Return the probability that a session is automated. Every event adds to the evidence."""
        log_odds = lit(log(self.odds))
        for feature, denominator in FEATURE_DENOMINATORS.items():
            p_robot = self.robot_rates[feature]
            p_human = self.human_rates[feature]
            hits = col(feature)
            misses = col(denominator) - col(feature)
            log_odds += hits * log(p_robot / p_human) + misses * log(
                (1 - p_robot) / (1 - p_human)
            )
        return F.round(1 / (1 + exp(-log_odds)), 6)


def build_session_features(events: DataFrame) -> DataFrame:
    """Build one row per session with its first user, ``declared`` flag and feature counts."""
    projected = events.select(
        "session_id",
        *EVENT_ORDER,
        "user_id",
        (col("event_type") == "view").alias("is_view"),
        F.hash("page_path").alias("page"),
        (col("referrer") != "").cast("int").alias("referred"),
        col("user_agent").rlike(BOT_USER_AGENT_PATTERN).alias("declared"),
    )
    gap_seconds = (
        unix_millis("event_time") - unix_millis("previous.event_time")
    ) / 1000
    first_event = F.min(in_event_order("user_id", "referred"))
    return (
        with_previous(projected, ["session_id"], EVENT_ORDER, ["event_time", "page"])
        .groupBy("session_id")
        .agg(
            first_event["user_id"].alias("user_id"),
            (2 * count_if("declared") > count("*")).alias("declared"),
            row_count(),
            count_if("is_view").alias("views"),
            count(gap_seconds).alias("pauses"),
            count_if(gap_seconds < SHORT_GAP_SECONDS).alias("hasty"),
            count_if(col("page") != col("previous.page")).alias("moves"),
            lit(1).alias("entries"),
            first_event["referred"].alias("referred"),
        )
    )


def train(sessions: DataFrame) -> RobotModel:
    """Train on session features, weighting sessions equally so that a long one cannot dominate.

    Per-class rates are smoothed towards the overall rates, less so as the class gains examples.
    """

    def class_rates(in_class: Column) -> Column:
        def smoothed_rate(feature: str) -> Column:
            rate = try_divide(feature, FEATURE_DENOMINATORS[feature])
            prior = (coalesce(F.sum(rate), lit(0)) + 1) / (count(rate) + 2)
            in_class_rate = when(in_class, rate)
            return (coalesce(F.sum(in_class_rate), lit(0)) + prior) / (
                count(in_class_rate) + 1
            )

        return struct(
            *[smoothed_rate(feature).alias(feature) for feature in FEATURE_DENOMINATORS]
        )

    declared = col("declared")
    odds = (count_if(declared) + 1) / (count_if(~declared) + 2)
    odds, robot, human = sessions.agg(
        odds, class_rates(declared), class_rates(~declared)
    ).first()
    return RobotModel(odds, robot.asDict(), human.asDict())


def classify_sessions(model: RobotModel, sessions: DataFrame) -> DataFrame:
    """Flag declared or predicted robot sessions, and users with most of their events in them.

    A single-event session has no timing or navigation signal, so it is flagged only if declared.
    """
    is_predicted_robot = (col("score") >= THRESHOLD) & (col("events") > 1)
    classified = sessions.select(
        "session_id", "user_id", "events", "declared", model.score().alias("score")
    ).withColumn("robot_session", col("declared") | is_predicted_robot)
    robot_events = F.sum(when(col("robot_session"), col("events")).otherwise(0))
    users = classified.groupBy("user_id").agg(
        (2 * robot_events > F.sum("events")).alias("robot_user")
    )
    return join_summary(classified, users, ["user_id"]).select(
        *classified.columns, "robot_user"
    )


def detect_robots(events: DataFrame) -> DataFrame:
    """Train with declared robots as the positive examples, then classify every session."""
    sessions = materialize(build_session_features(events))
    return classify_sessions(train(sessions), sessions)


def without_robots(events: DataFrame, classifications: DataFrame) -> DataFrame:
    """Filter events for the marts, dropping robot sessions and all sessions of robot users."""
    robot_sessions = classifications.filter(col("robot_session") | col("robot_user"))
    return events.join(robot_sessions.select("session_id"), "session_id", "left_anti")
