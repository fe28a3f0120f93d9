"""Incremental runs produce the same tables as a full rebuild."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from footfall.jobs import prepare as jobs
from footfall.jobs.compaction import compact_table
from footfall.operators import joins
from footfall.plans import prepare
from footfall.queries import inputs
from footfall.session import materialize
from footfall.storage.table import Table
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    make_raw_event,
    stored,
    create_valid_events_df,
)

AFTER_ALL_EVENTS = at("2027-01-01")


@pytest.fixture(scope="module")
def valid(spark, odd_dir):
    return inputs.valid(spark, odd_dir)


def test_watermark_does_not_advance_past_in_progress_load(spark, warehouse):
    load_ts = NOW - timedelta(minutes=20)
    warehouse.loads.begin("slow", load_ts)
    jobs.prepare_increment(warehouse, NOW)
    assert warehouse.state.find(jobs.PREPARE_JOB) < load_ts

    warehouse["valid_events"].write_load(
        create_valid_events_df(spark, [make_raw_event(1, load_ts)]), "slow"
    )
    warehouse.loads.complete("slow")
    jobs.prepare_increment(warehouse, NOW)
    assert stored(warehouse, "prepared_events", "ingest_seq") == [(1,)]
    assert warehouse.state.find(jobs.PREPARE_JOB) == NOW - jobs.SAFETY_LAG


@pytest.mark.parametrize("broadcast_limit", [0, joins.MAX_BROADCAST_KEYS])
def test_preparing_subset_matches_filtering_full_result(
    valid, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    predicate = col("event_time") >= at("2025-06-23")
    expected = prepare.prepare_events(valid).filter(predicate).collect()
    assert_same_rows(prepare.prepare_filtered_events(valid, predicate), expected)
