"""User behaviour queries: sessions, funnels, navigation, audience and ML models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import EVENT_ORDER
from footfall.jobs.marts import refresh_user_sketches
from footfall.models import (
    forecast,
    propensity,
    recommendations,
    robots,
    scripts,
    segments,
)
from footfall.periods import Days, between, start_of_day
from footfall.plans import audience, experiments, navigation, sessions, traffic
from footfall.queries import inputs
from footfall.queries.inputs import AS_OF, BACKFILL, TRAINING_END
from footfall.session import snapshot

_YESTERDAY = AS_OF.date() - timedelta(1)
ANOMALY_DAYS = Days.ending(_YESTERDAY, 15 * 7)
FORECAST_WEEK = Days.ending(_YESTERDAY, 7)
TEST_SALT = "demo-test:"


def _materialize_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize event sort keys, type and ``columns`` so that deduplication runs only once."""
    return snapshot(
        inputs.events(spark, data_dir).select(*EVENT_ORDER, "event_type", *columns)
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return sessions.session_facts(inputs.events(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel from view to click to purchase, enforcing event order."""
    return sessions.ordered_funnel(inputs.events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last external referrer within seven days."""
    return sessions.purchase_attribution(inputs.events(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and purchases per landing URL campaign."""
    return sessions.campaign_performance(inputs.events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily session duration percentiles."""
    return sessions.estimated_duration_quantiles(
        inputs.events(spark, data_dir), BACKFILL
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transitions with their share and the dwell time on the source page."""
    return navigation.page_transitions(inputs.events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the observed navigation graph."""
    return navigation.page_importance(inputs.events(spark, data_dir))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit reaches a purchase from each page."""
    return navigation.purchase_probability(
        _materialize_events(spark, data_dir, "session_id", "page_path")
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention, with cohorts defined by first-seen week."""
    return audience.retention_cohorts(inputs.events(spark, data_dir))


def approx_dau_wau_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate rolling active user counts."""
    warehouse = inputs.create_scratch_warehouse(spark)
    refresh_user_sketches(warehouse, inputs.events(spark, data_dir), BACKFILL)
    return audience.estimate_active_users(
        warehouse["user_sketches_daily"].read(), BACKFILL
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked directly or transitively by shared devices."""
    return audience.identity_groups(inputs.events(spark, data_dir))


def traffic_anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour of the last 15 full weeks against its hour-of-day baseline."""
    return traffic.anomalous_hours(inputs.events(spark, data_dir), ANOMALY_DAYS)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, IPs and paths account for more than 1% of raw traffic."""
    return traffic.heavy_hitters(inputs.raw(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last full week from earlier weeks and return predictions with actuals."""
    return forecast.weekly_forecast(inputs.events(spark, data_dir), FORECAST_WEEK.first)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the purchase propensity model, and return scores for held-out sessions."""
    input_columns = ("session_id", "user_id", "page_path", "referrer", "user_agent")
    events = _materialize_events(spark, data_dir, *input_columns)
    return propensity.train_and_score(
        events, start_of_day(TRAINING_END), inputs.new_scratch_path(spark)
    )


def user_behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five activity segments."""
    return segments.segment_users(inputs.events(spark, data_dir))


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen item pages per user, based on views in the training period."""
    training = between(
        inputs.events(spark, data_dir), "event_time", end=start_of_day(TRAINING_END)
    )
    return recommendations.recommend(recommendations.item_views(training))


def robot_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot detector and return session scores with session- and user-level predictions."""
    return robots.detect_robots(inputs.events(spark, data_dir))


def scripted_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scripted-session detector on the audit labels and score each audited session."""
    tables = (
        inputs.table(spark, data_dir, name)
        for name in ("audit_events", "session_reviews")
    )
    return scripts.score_sessions(*tables)


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four metrics across user-level A/B test arms, with the error of each difference."""
    return experiments.compute_ab_test_results(
        inputs.events(spark, data_dir), TEST_SALT
    )
