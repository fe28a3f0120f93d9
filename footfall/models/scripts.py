"""Detection of scripted sessions that imitate humans, trained on audit labels.

Scripts follow several patterns: rapid requests, regular intervals, or crawling the catalogue with a
fixed stride. A random forest can separate these distinct patterns. It uses only behavioural
features, since scripts share accounts, devices and user agents with humans.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    log1p,
    max_by,
    pmod,
    regexp_extract,
    stddev,
    unix_millis,
    when,
    xxhash64,
)

from footfall.functions.measures import row_count
from footfall.functions.text import or_empty, url_path
from footfall.models.training import counted, with_score
from footfall.operators.sequences import with_previous
from footfall.session import materialize

THRESHOLD = 0.5

# One in this many sessions is held out of training for evaluation.
HELD_OUT_STRIDE = 5


def build_session_features(events: DataFrame) -> DataFrame:
    """Build per-session timing and navigation features, to one decimal. -1 means too few events."""
    path = url_path(or_empty("page_url"))
    item_id = regexp_extract(path, r"/item/(\d{1,9})$", 1).try_cast("int")
    order = ["event_time", "audit_seq"]
    projected = events.select("session_no", *order, "event_type", F.hash(path), item_id)
    projected = projected.toDF(*projected.columns[:-2], "page", "item")

    gap_seconds = (
        unix_millis("event_time") - unix_millis("previous.event_time")
    ) / 1000
    log_gap = log1p(gap_seconds)
    log_stride = log(F.abs(col("item") - col("previous.item")))
    features = {
        "mean_pause": avg(log_gap),
        "pause_spread": stddev(log_gap),
        "shortest_pause": F.min(log_gap),
        "longest_pause": F.max(log_gap),
        "mean_stride": avg(log_stride),
        "stride_spread": stddev(log_stride),
        "moves": avg((col("page") != col("previous.page")).cast("int")),
        "items": count("item") / count("*"),
        "hour": hour(F.min("event_time")),
    } | {
        f"{event_type}s": count_if(col("event_type") == event_type) / count("*")
        for event_type in ("click", "purchase", "login")
    }
    rounded = [
        coalesce(F.round(features[name], 1), lit(-1)).alias(name) for name in features
    ]
    lagged = with_previous(
        projected, ["session_no"], order, ["event_time", "page", "item"]
    )
    return lagged.groupBy("session_no").agg(row_count(), *rounded)


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each session's latest robot or human ``verdict``, ignoring unsure and null ones."""
    labelled = reviews.filter(col("verdict").isin("robot", "human"))
    return labelled.groupBy("session_no").agg(
        max_by("verdict", "review_id").alias("verdict")
    )


def score_sessions(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Train on the labelled sessions that are not ``held_out``, and ``score`` every session.

    Unless the training set contains both classes, no model is fitted and all scores are null.
    """
    session_features = build_session_features(events)
    feature_cols = session_features.columns[1:]
    held_out = pmod(xxhash64("session_no"), lit(HELD_OUT_STRIDE)) == 0
    label = (col("verdict") == "robot").cast("double")
    sessions = materialize(
        session_features.join(
            latest_review_labels(reviews), "session_no", "left"
        ).withColumns({"held_out": held_out, "label": when(~held_out, label)})
    )
    examples = counted(sessions.dropna(subset="label"), [*feature_cols, "label"])
    scored = sessions.withColumn("score", lit(None).cast("double"))
    if examples.select("label").distinct().count() == 2:
        forest = RandomForestClassifier(
            weightCol="weight", numTrees=30, maxDepth=7, seed=1
        )
        stages = [VectorAssembler(inputCols=feature_cols, outputCol="features"), forest]
        scored = with_score(Pipeline(stages=stages).fit(examples), sessions)
    is_robot = (col("score") >= THRESHOLD).alias("robot")
    return scored.select(
        "session_no", "events", "verdict", "held_out", "score", is_robot
    )
