"""Tests comparing each mart and the A/B test results with hand-computed values."""

from datetime import date
from hashlib import sha256
from itertools import count, islice

import pytest

from footfall import schemas
from footfall.periods import Days
from footfall.plans import experiments, marts, routing
from tests.support import (
    assert_same_rows,
    create_prepared_events_df,
    frame,
    make_raw_event,
)

FIRST = date(2025, 6, 20)
SECOND = date(2025, 6, 21)

# Time, user, session, type, URL, referrer and properties.
EVENTS = [
    ("2025-06-01 09:00:00", "bo", "old", "view", "/", "", "{}"),
    ("2025-06-20 10:00:00", "al", "a", "view", "/?q=1", "ads", "{}"),
    ("2025-06-20 10:00:10", "al", "a", "view", "/", "", '{"é":1}'),
    ("2025-06-20 10:00:20", "al", "a", "click", "/", "", "{}"),
    ("2025-06-20 10:00:30", "al", "a", "view", "/cart", "", "{}"),
    ("2025-06-20 10:01:40", "al", "a", "purchase", "/cart", "", "{}"),
    ("2025-06-20 12:00:00", "bo", "b", "view", "/", "ads", ""),
    ("2025-06-21 00:00:00", "al", "c", "click", "/", "", "{}"),
    ("2025-06-21 00:00:07", "al", "c", "logout", "/", "", "{}"),
    ("2025-06-20 13:00:00", "", "x", "view", "/", "", "{}"),
    ("2025-06-20 13:00:00", "al", "x", "scroll", "/", "", "{}"),
]

# Values follow the column order of each mart's table.
EXPECTED = {
    "kpi_daily": [
        (FIRST, 6, 2, 2, 4, 1, 1, 0.25, 0.25, 2, 0.25, 3.0),
        (SECOND, 2, 1, 1, 0, 1, 0, 0.0, 0.0, 0, 0.0, 2.0),
    ],
    "pages_daily": [
        (FIRST, "/", 3, 1, 2, 2, 1 / 3, 2.75),
        (FIRST, "/cart", 1, 0, 1, 1, 0.0, 2.0),
        (SECOND, "/", 0, 1, 1, 1, 0.0, 2.0),
    ],
    "session_quality_daily": [
        (FIRST, 2, 3.0, 5.0, 50.0, 100.0, 0.5),
        (SECOND, 1, 2.0, 2.0, 7.0, 7.0, 0.0),
    ],
    "referrer_daily": [
        (FIRST, "ads", 2, 2, 2, 2, 0, 0.0, 1 / 3),
        (FIRST, "(direct)", 4, 1, 1, 2, 1, 0.5, 2 / 3),
        (SECOND, "(direct)", 2, 1, 1, 0, 1, 0.0, 1.0),
    ],
    "user_cohorts_daily": [(FIRST, 1, 1, 0.5, 1, 0, 1), (SECOND, 0, 1, 0.0, 0, 1, 0)],
}


@pytest.mark.parametrize("name", marts.MARTS)
def test_mart_matches_hand_computed_values(spark, warehouse, name):
    fields = (
        "time",
        "user_id",
        "session_id",
        "event_type",
        "page_url",
        "referrer",
        "props_json",
    )
    rows = [
        make_raw_event(seq, **dict(zip(fields, event)))
        for seq, event in enumerate(EVENTS)
    ]
    invalid_df = routing.invalid_events(frame(spark, rows, schemas.RAW_EVENTS))
    mart_df = marts.MARTS[name](
        create_prepared_events_df(spark, rows), invalid_df, Days(FIRST, SECOND)
    )
    assert_same_rows(mart_df.select(warehouse[name].columns[:-1]), EXPECTED[name])


def test_ratio_standard_error_is_computed_at_user_level(spark):
    def find_user_ids(in_control: bool) -> list[str]:
        ids = map(str, count())
        arm_ids = (
            uid
            for uid in ids
            if (sha256(uid.encode()).hexdigest()[0] <= "7") == in_control
        )
        return list(islice(arm_ids, 2))

    clicks_and_views = zip(
        find_user_ids(True) + find_user_ids(False), [(0, 2), (2, 2), (2, 1), (6, 3)]
    )
    events = [
        (user, event_type)
        for user, (c, v) in clicks_and_views
        for event_type in ["click"] * c + ["view"] * v
    ]
    rows = [
        make_raw_event(seq, user_id=user, event_type=event_type)
        for seq, (user, event_type) in enumerate(events)
    ]
    results_df = experiments.compute_ab_test_results(
        create_prepared_events_df(spark, rows), salt=""
    ).filter("metric = 'ctr'")
    # Control variance: 2/1 * ((0 - 1)^2 + (2 - 1)^2) / 4^2 = 1/4. Treatment variance is zero
    # because both users have the same ratio as their arm.
    assert_same_rows(results_df, [("ctr", 2, 2, 0.5, 2.0, 1.5, 0.5, True)])
