"""Tests for user erasure, table compaction and dashboard refresh, including interrupted runs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from footfall import schemas
from footfall.jobs import landing, marts, prepare
from footfall.jobs.compaction import compact_table
from footfall.jobs.erasure import erase_users
from footfall.jobs.monitoring import refresh_monitoring_dashboard
from footfall.plans.board import Feeds
from footfall.plans.marts import MARTS
from footfall.plans.prepare import prepare_events
from footfall.plans.routing import valid_events
from footfall.queries import inputs
from footfall.session import run_concurrently
from footfall.storage.files import Folder
from footfall.storage.table import Table
from footfall.storage.warehouse import Warehouse
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    list_data_files,
    frame,
    make_raw_event,
    create_raw_parquet_df,
    count_scanned_rows,
    count_shuffled_rows,
    run_statement,
    stopping,
    stored,
    create_valid_events_df,
)


def build_warehouse_from_raw(raw_df, location) -> Warehouse:
    warehouse = Warehouse(raw_df.sparkSession, str(location), clock=lambda: NOW)
    landing.import_raw(warehouse, raw_df)
    prepare.prepare_increment(warehouse, at("2027-01-01"))
    events_df, invalid_df = (
        warehouse[name].read() for name in ("prepared_events", "invalid_events")
    )
    marts.fill_marts(warehouse, events_df, invalid_df, NOW)
    return warehouse


def test_erasure_does_not_shuffle_retained_rows(spark, warehouse):
    rows = [
        make_raw_event(seq, user_id="u" if seq % 1_000 else "gone")
        for seq in range(5_000)
    ]
    landing.import_raw(warehouse, frame(spark, rows, schemas.RAW_EVENTS))
    prepare.rebuild_prepared(warehouse, warehouse["valid_events"].read())
    users_df = spark.range(1).select(lit("gone").alias("user_id"))
    assert count_shuffled_rows(spark, lambda: erase_users(warehouse, users_df)) < 1_000
    for name in ("raw_events", "valid_events", "prepared_events"):
        assert stored(warehouse, name, "ingest_seq") == [
            (n,) for n in range(5_000) if n % 1_000
        ]


def test_import_computes_monthly_counts_once_for_all_tables(spark, warehouse, tmp_path):
    rows = [
        make_raw_event(seq, "2025-06-20" if seq % 1_000 else "2024-01-05")
        for seq in range(12_000)
    ]
    edge_cases = [
        make_raw_event(-1, event_time=None),
        make_raw_event(-2, received_time=None, user_id=None),
    ]
    raw_df = create_raw_parquet_df(spark, tmp_path, rows + edge_cases)
    # Expect eight scans: two before writing, five for the writes and one to count the written rows.
    assert count_scanned_rows(
        spark, lambda: landing.import_raw(warehouse, raw_df)
    ) < 8.5 * len(rows)
    assert stored(warehouse, "valid_events", "ingest_seq") == [
        (seq,) for seq in range(-1, 12_000)
    ]
    assert stored(warehouse, "invalid_events", "ingest_seq") == [(-2,)]


def test_import_shuffles_only_small_month_partitions(spark, warehouse, tmp_path):
    rows = [
        make_raw_event(seq, "2025-06-20" if seq % 1_000 else "2024-01-05")
        for seq in range(24_000)
    ]
    raw_df = frame(spark, rows, schemas.RAW_EVENTS).coalesce(2).localCheckpoint()
    assert (
        count_shuffled_rows(spark, lambda: landing.import_raw(warehouse, raw_df))
        < 1_000
    )
    for name in ("raw_events", "valid_events"):
        assert stored(warehouse, name, "ingest_seq") == [
            (seq,) for seq in range(24_000)
        ]
        assert (
            len(list_data_files(tmp_path / "warehouse" / name / "event_month=202401"))
            == 1
        )


def test_rebuild_shuffles_full_rows_only_for_duplicates(spark, warehouse):
    rows = [make_raw_event(seq, event_id=f"id-{seq % 24_000}") for seq in range(24_100)]
    valid_df = (
        create_valid_events_df(spark, [*rows, rows[-1]]).coalesce(1).localCheckpoint()
    )
    # Counting rows per key shuffles each key once.
    assert (
        count_shuffled_rows(
            spark, lambda: prepare.rebuild_prepared(warehouse, valid_df)
        )
        < 25_000
    )
    table = warehouse["prepared_events"]
    expected_df = prepare_events(valid_df).select(table.columns)
    assert sorted(table.contents().collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("strays, scans", [(10, 4), (5_000, 5)])
def test_rebuild_rescans_for_outlier_months_only_when_they_have_many_rows(
    spark, warehouse, tmp_path, strays, scans
):
    rows = [
        make_raw_event(seq, "2024-01-05" if seq < strays else "2025-06-20")
        for seq in range(16_000)
    ]
    edge_cases = [
        make_raw_event(16_000, event_id="id-0"),
        make_raw_event(16_001, "2024-01-05", event_id="id-15000"),
        make_raw_event(16_002, event_time=None, referrer=None),
        make_raw_event(16_003, event_id=None),
        make_raw_event(16_004, "2024-01-05", event_id=None),
    ]
    valid_df = valid_events(
        create_raw_parquet_df(spark, tmp_path, [*rows, *edge_cases, rows[1], rows[-1]])
    )
    scanned_row_count = count_scanned_rows(
        spark, lambda: prepare.rebuild_prepared(warehouse, valid_df)
    )
    assert round(scanned_row_count / len(rows)) == scans
    table = warehouse["prepared_events"]
    assert_same_rows(
        table.contents(), prepare_events(valid_df).select(table.columns).collect()
    )
    assert (
        len(list_data_files(tmp_path / "warehouse/prepared_events/event_month=202401"))
        == 1
    )


def test_compaction_preserves_rows_and_writes_sorted_files_near_target_size(
    spark, warehouse, sample_dir, tmp_path
):
    raw_df = inputs.raw(spark, sample_dir)
    target_bytes = 150_000
    table = warehouse["raw_events"]
    table_dir = tmp_path / "warehouse/raw_events"
    for load_index in range(4):
        table.write_load(
            raw_df.filter(pmod(F.hash("ingest_seq"), lit(4)) == load_index),
            f"l{load_index}",
        )
        warehouse.loads.complete(f"l{load_index}")
    with stopping(Folder, "move", lambda _, path, __: "202505" in path):
        compact_table(warehouse, "raw_events", target_bytes)
    assert table.read().count() == raw_df.count()

    compact_table(warehouse, "raw_events", target_bytes)
    assert_same_rows(table.contents(), raw_df.collect())
    for partition_dir in table_dir.glob("event_month=*"):
        sizes = [file.stat().st_size for file in partition_dir.rglob("*.parquet")]
        assert (
            len(sizes) <= 1 + 2 * sum(sizes) / target_bytes
            and max(sizes) <= 1.5 * target_bytes
        )
    for file in (files := list_data_files(table_dir)):
        rows = pq.ParquetFile(table_dir / file).read().to_pylist()
        sort_keys = [
            (r["event_time"], r["user_id"] or "", r["session_id"] or "") for r in rows
        ]
        assert sort_keys == sorted(sort_keys)
    compact_table(warehouse, "raw_events", target_bytes)
    assert list_data_files(table_dir) == files


def test_compaction_skips_incomplete_or_unprepared_loads(spark, warehouse):
    def land_load(load_id: str) -> None:
        landing.land(
            warehouse,
            frame(spark, [make_raw_event(ord(load_id))], schemas.RAW_EVENTS),
            load_id,
        )

    land_load("a")
    warehouse.loads.complete("a")
    land_load("b")
    for name in ("raw_events", "valid_events"):
        compact_table(warehouse, name)
    land_load("b")
    warehouse.loads.complete("b")
    assert stored(warehouse, "raw_events", "load_id") == [("b",), ("compacted",)]
    assert prepare.prepare_increment(warehouse, NOW + timedelta(1)).count() == 2


def test_dashboard_points_are_independent_of_refresh_range(
    spark, warehouse, sample_dir
):
    names = ("request_log", "counter_scrapes", "kafka_messages", "offset_commits")
    tables = [inputs.table(spark, sample_dir, name) for name in names]
    sources = Feeds(*tables, inputs.CONSUMER_GROUP, inputs.TOPIC)
    refresh_monitoring_dashboard(
        warehouse, sources, at("2025-06-30 11:00"), at("2025-06-30 11:40:30")
    )
    second_refresh_df = refresh_monitoring_dashboard(
        warehouse, sources, at("2025-06-30 11:20:30")
    )
    assert_same_rows(
        second_refresh_df.agg(F.min("window_start")), [(at("2025-06-30 11:20"),)]
    )
    expected = run_statement(sample_dir, "monitoring_board_refresh")
    assert_same_rows(warehouse["monitoring_points"].contents(), expected)
