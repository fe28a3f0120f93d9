"""Evaluate the models on held-out data, which must not leak into training."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from footfall import queries
from footfall.models import forecast, recommendations, robots
from footfall.periods import start_of_day
from footfall.queries import inputs
from footfall.queries.behaviour import FORECAST_WEEK
from tests.support import (
    at,
    create_prepared_events_df,
    make_raw_event,
    submit_concurrently,
    run_sql,
)

MODELS = (
    "purchase_propensity",
    "page_recommendations",
    "user_behavior_segments",
    "hourly_traffic_forecast",
    "scripted_session_scores",
)
SPLIT_TIME = start_of_day(inputs.TRAINING_END)


@pytest.fixture(scope="module")
def result(spark, large_dir, odd_dir):
    def run_query(name: str, dump_dir: str) -> list:
        return queries.find(name)(spark, dump_dir).collect()

    cases = [(name, dump_dir) for dump_dir in (large_dir, odd_dir) for name in MODELS]
    futures = submit_concurrently({case: partial(run_query, *case) for case in cases})
    return lambda name, dump_dir=large_dir: futures[name, dump_dir].result()


def compute_auc(rows) -> float:
    """Return the ROC AUC of the session purchase scores, counting ties as 0.5."""
    positives = np.array([row.score for row in rows if row.purchased])[:, None]
    negatives = np.array([row.score for row in rows if not row.purchased])
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_forecast_follows_trend_and_uses_older_history(spark):
    def weeks_ago(weeks: int, hours: int = 0):
        return FORECAST_WEEK.start - timedelta(weeks=weeks) + timedelta(hours=hours)

    times = [weeks_ago(weeks) for weeks in range(1, 20) for _ in range(21 - weeks)]
    times += [weeks_ago(20, hours=30), at("1970-01-01")]
    events = create_prepared_events_df(
        spark, [make_raw_event(seq, time) for seq, time in enumerate(times)]
    )
    forecast_df = forecast.weekly_forecast(events, FORECAST_WEEK.first)
    hourly = [row.forecast for row in forecast_df.collect()]
    assert (
        sum(hourly) == pytest.approx(21)
        and hourly[0] > 20
        and hourly[30] > 0 == hourly[50]
    )


def test_isolated_user_group_gets_co_viewed_items_before_popular_items(spark):
    histories = {
        f"crowd-{n}": [f"hit-{(n + k) % 60}" for k in range(30)] for n in range(60)
    }
    histories |= {"one": ["a", "b", "c"], "two": ["a", "b", "c", "d"], "three": ["a"]}
    views = [
        (user, f"/item/{item}") for user, items in histories.items() for item in items
    ]
    rows = [
        make_raw_event(seq, user_id=user, page_url=url)
        for seq, (user, url) in enumerate(views)
    ]
    recs_df = recommendations.recommend(
        recommendations.item_views(create_prepared_events_df(spark, rows))
    )
    items = [
        item for _, item in sorted(group_by_user(recs_df.collect())["three"].items())
    ]
    assert items == [f"/item/{name}" for name in ("b", "c", "d", "hit-0", "hit-1")]


def get_viewed_items(dump_dir: str, comparison: str) -> dict[str, set[str]]:
    sql = f"""
        SELECT user_id, list(page_path) FROM prepared
        WHERE event_type = 'view' AND starts_with(page_path, '/item/')
            AND day {comparison} DATE '{inputs.TRAINING_END}'
        GROUP BY user_id
    """
    return {user: set(items) for user, items in run_sql(dump_dir, sql)}


def group_by_user(rows) -> dict[str, dict[int, str]]:
    items_by_user = defaultdict(dict)
    for user, position, item in rows:
        items_by_user[user][position] = item
    return items_by_user


@pytest.mark.parametrize(
    "agent, found", [("MadeUpBot/1.0", {"named", "posing"}), (None, set())]
)
def test_flags_only_sessions_that_behave_like_declared_robots(spark, agent, found):
    def make_session(
        user: str, index: int, gap_secs: int, pages: int, **overrides
    ) -> list[dict]:
        base = {"user_id": user, "session_id": f"{user}-{index}", **overrides}
        times = [SPLIT_TIME + timedelta(seconds=gap_secs * step) for step in range(12)]
        return [
            base | {"time": time, "page_url": f"/{n % pages}"}
            for n, time in enumerate(times)
        ]

    sessions = [make_session(f"person-{i}", 0, 40, 1, referrer="/") for i in range(30)]
    sessions += [make_session("named", i, 1, 12, user_agent=agent) for i in range(3)]
    sessions += [
        make_session("posing", 0, 0, 12),
        make_session("brief", 0, 1, 1, referrer=None)[:1],
    ]
    rows = [make_raw_event(seq, **row) for seq, row in enumerate(chain(*sessions))]
    predictions = robots.detect_robots(create_prepared_events_df(spark, rows)).collect()
    assert len(predictions) == len(sessions)
    assert {
        row.user_id for row in predictions if row.robot_session and row.robot_user
    } == found


def test_detects_robots_with_spoofed_user_agents(spark, large_dir):
    events = inputs.events(spark, large_dir)
    features = robots.build_session_features(events).collect()
    robot_ids = {row.session_id for row in features if row.declared}
    # Give about half the sessions a fake browser user agent to hide their labels from the model.
    is_masked = xxhash64("session_id") % 2 == 0
    user_agent = when(is_masked, "Browser").otherwise(col("user_agent"))
    predictions = robots.detect_robots(events.withColumn("user_agent", user_agent))

    masked = predictions.filter(is_masked).collect()
    assert (
        np.mean([row.robot_session for row in masked if row.session_id in robot_ids])
        >= 0.8
    )
    assert (
        np.mean(
            [row.robot_session for row in masked if row.session_id not in robot_ids]
        )
        <= 0.01
    )
    assert (
        robots.without_robots(events, predictions).filter("user_id = '1000'").isEmpty()
    )
