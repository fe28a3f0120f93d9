"""Tests for the mart load, dashboard refresh, retention and export jobs."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, unix_seconds

from footfall import schemas
from footfall.jobs import dashboards, exports, landing, retention
from footfall.jobs.marts import MARTS_JOB, fill_marts
from footfall.jobs.objects import load_new_objects
from footfall.periods import EPOCH, Days
from footfall.plans.marts import MARTS
from footfall.queries import inputs
from footfall.sources.bucket import Bucket
from footfall.storage.bookkeeping import LoadLog
from footfall.storage.table import Table
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    list_data_files,
    connect_duckdb,
    create_prepared_events_df,
    frame,
    make_table_matcher,
    make_raw_event,
    stopping,
    stored,
)

# Maps each hand-written panel to the SQL statement that returns its columns.
PANEL_STATEMENTS = {
    "dau": "dash_kpi_trend",
    "dau_wau_mau": "dau_wau_mau",
    "ctr_by_day": "dash_kpi_trend",
    "ctr_by_page": "dash_top_pages_views",
    "ctr_heatmap": "dash_ctr_heatmap",
    "conversion_by_day": "dash_kpi_trend",
    "funnel": "dash_funnel_daily",
    "session_quality": "dash_session_quality",
    "session_stats": "dash_session_stats",
    "device_distribution": "device_distribution",
    "device_trend": "dash_device_trend",
    "top_urls_by_users": "dash_top_urls_users",
    "top_referrers": "dash_top_referrers",
    "direct_vs_referral": "dash_direct_vs_referral",
    "new_vs_returning": "dash_user_segments",
    "activity_segments": "dash_user_segments",
    "active_now": "dash_active_now",
    "invalid_by_day": "dash_kpi_trend",
    "click_elements": "dash_click_elements",
    "click_grid": "click_heatmap_xy",
}


@pytest.fixture
def no_invalid(warehouse):
    return warehouse["invalid_events"].read()


def create_events_for_days(spark, *days: str):
    rows = [
        make_raw_event(seq, day, session_id=f"s-{seq}") for seq, day in enumerate(days)
    ]
    return create_prepared_events_df(spark, rows)


def test_fill_marts_overwrites_date_range_and_preserves_older_days(
    spark, warehouse, no_invalid
):
    initial_df = create_events_for_days(spark, "2025-06-10", "2025-06-28", "2025-06-29")
    assert fill_marts(warehouse, initial_df, no_invalid, NOW) == Days(
        date(2025, 6, 10), NOW.date()
    )

    new_df = create_events_for_days(
        spark, "2025-06-01", "2025-06-29", "2025-06-29", "2025-06-30", "2025-07-01"
    )
    tomorrow = at("2025-07-01 01:15")
    with stopping(Table, "replace_days", make_table_matcher("pages_daily")):
        fill_marts(
            warehouse,
            new_df,
            no_invalid,
            tomorrow,
            backfill_days=3,
            full_days_only=True,
        )
    assert warehouse.state.find(MARTS_JOB) == NOW
    fill_marts(
        warehouse, new_df, no_invalid, tomorrow, backfill_days=3, full_days_only=True
    )

    expected_days = [(date(2025, 6, day),) for day in (10, 29, 30)]
    assert all(stored(warehouse, name, "day") == expected_days for name in MARTS)
    kpi_df = (
        warehouse["kpi_daily"].read().select(F.day("day"), "events", "calculated_at")
    )
    assert_same_rows(kpi_df, [(10, 1, NOW), (29, 2, tomorrow), (30, 1, tomorrow)])
    assert warehouse.state.find(MARTS_JOB) == tomorrow


@pytest.mark.parametrize("days", [(), ("2025-07-02",)])
def test_fill_marts_with_no_work_only_advances_watermark(
    spark, warehouse, no_invalid, days
):
    assert warehouse.state.open(MARTS_JOB) == EPOCH
    assert (
        fill_marts(warehouse, create_events_for_days(spark, *days), no_invalid, NOW)
        is None
    )
    assert warehouse.state.find(MARTS_JOB) == NOW
    assert all(warehouse[name].is_new() for name in MARTS)


def test_interrupted_refresh_publishes_nothing(
    spark, warehouse, no_invalid, monkeypatch
):
    monkeypatch.setattr(dashboards, "PANELS", {"funnel": dashboards.PANELS["funnel"]})
    with pytest.raises(LookupError):
        dashboards.read_panel(warehouse, "funnel")
    dashboards.refresh_dashboards(
        warehouse, create_events_for_days(spark, "2025-06-20"), no_invalid, NOW
    )
    with stopping(LoadLog, "complete"):
        dashboards.refresh_dashboards(
            warehouse, create_events_for_days(spark, "2025-06-21"), no_invalid, NOW
        )
    assert dashboards.read_panel(warehouse, "funnel").first().day == date(2025, 6, 20)


def test_purge_deletes_only_expired_rows_from_storage(spark, warehouse, tmp_path):
    times = [
        "2025-04-01",
        "2025-05-31 12:00",
        "2025-05-31 12:00:01",
        "2025-06-20",
        "2026-01-01",
    ]
    rows = [make_raw_event(seq, time) for seq, time in enumerate(times)]
    rows.append(make_raw_event(5, "2025-04-01", received_time=NOW, user_id=""))
    landing.import_raw(warehouse, frame(spark, rows, schemas.RAW_EVENTS))
    raw_dir = tmp_path / "warehouse/raw_events"
    june_files = list_data_files(raw_dir / "event_month=202506")

    report_df = retention.purge_expired_rows(warehouse, NOW).filter(
        "table_name = 'raw_events'"
    )
    assert report_df.agg(F.sum("rows_kept"), F.sum("rows_dropped")).first() == (3, 3)
    on_disk = connect_duckdb(str(tmp_path)).execute(
        f"SELECT ingest_seq FROM '{raw_dir}/**/*.parquet'"
    )
    assert_same_rows(on_disk.fetchall(), [(2,), (3,), (4,)])
    assert stored(warehouse, "invalid_events", "ingest_seq") == [(5,)]
    assert list_data_files(raw_dir / "event_month=202506") == june_files

    files_after_purge = list_data_files(raw_dir)
    assert (
        retention.purge_expired_rows(warehouse, NOW)
        .filter("rows_dropped > 0")
        .isEmpty()
    )
    assert list_data_files(raw_dir) == files_after_purge


def test_interrupted_purge_preserves_unexpired_rows(spark, warehouse, tmp_path):
    rows = [make_raw_event(0, "2025-05-01"), make_raw_event(1, "2025-05-31 18:00")]
    landing.import_raw(warehouse, frame(spark, rows, schemas.RAW_EVENTS))
    with stopping(Table, "_apply"):
        retention.purge_expired_rows(warehouse, NOW)
    assert stored(warehouse, "raw_events", "ingest_seq") == [(1,)]

    retention.purge_expired_rows(warehouse, NOW)
    may_partition = tmp_path / "warehouse/raw_events/event_month=202505"
    assert_same_rows(
        spark.read.parquet(str(may_partition)).select("ingest_seq"), [(1,)]
    )


def test_csv_export_round_trip_preserves_fields(spark, warehouse, odd_dir, tmp_path):
    events_df = inputs.events(spark, odd_dir)
    export_dir = tmp_path / "export"
    exports.export_csv(events_df, str(export_dir))
    report = load_new_objects(warehouse, Bucket(str(export_dir)), "run")
    assert (report.malformed_objects, report.rows) == (0, events_df.count())

    string_cols = (
        "user_id",
        "session_id",
        "device_id",
        "page_url",
        "referrer",
        "user_agent",
        "ip",
    )
    props = nullif(nullif("props_json", lit("")), lit("{}"))
    cols = [
        *string_cols,
        props,
        unix_seconds("event_time"),
        unix_seconds("received_time"),
    ]
    assert_same_rows(
        warehouse["raw_events"].read().select(cols), events_df.select(cols).collect()
    )


def test_csv_export_caps_rows_per_file_and_writes_headers(spark, sample_dir, tmp_path):
    exports.export_csv(
        inputs.events(spark, sample_dir).coalesce(1), str(tmp_path / "export")
    )
    row_counts = []
    for path in (tmp_path / "export").glob("events_contract_v1_*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == schemas.CSV_RECORD.fieldNames()
        row_counts.append(len(records))
    assert (
        max(row_counts) == 5_000
        and sum(row_counts) == inputs.events(spark, sample_dir).count()
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    events_df = create_events_for_days(spark, "2025-06-20")
    exports.export_masked(events_df, str(tmp_path / "masked"), "made-up salt")
    assert [path.name for path in (tmp_path / "masked").glob("*=*")] == [
        "event_month=202506"
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_masked(events_df, str(tmp_path / "masked"), "made-up salt")
