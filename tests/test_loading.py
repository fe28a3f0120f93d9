"""Ingestion from each source is idempotent across reruns and mid-load failures."""

import pytest

from footfall import schemas
from footfall.jobs import landing
from footfall.jobs.full_run import Inlets, run_all
from footfall.jobs.intake import IntakeReport, load_requests
from footfall.jobs.landing import RouteCounts
from footfall.jobs.objects import ObjectReport, load_and_reconcile, load_new_objects
from footfall.sources.bucket import Bucket, classify_objects
from footfall.sources.topic import read_message_files
from footfall.storage.bookkeeping import LoadLog
from footfall.storage.table import AppendTable, Table
from footfall.storage.warehouse import Warehouse
from tests.odd_dump import csv_text, make_event_json
from tests.support import (
    NOW,
    assert_same_rows,
    frame,
    make_table_matcher,
    make_raw_event,
    stopping,
    stored,
)


@pytest.fixture
def requests(spark):
    # The last body is synthetic and deliberately truncated.
    bodies = [
        f"[{make_event_json(user_id='a')},{make_event_json(user_id='')}]",
        f"[{make_event_json(user_id='b')},{make_event_json(type='scroll')}]",
        "[{",
    ]
    rows = [
        {"request_id": request_id, "received_time": NOW, "request_body": body}
        for request_id, body in enumerate(bodies)
    ]
    return frame(spark, rows, schemas.INTAKE_REQUESTS)


@pytest.fixture
def bucket(tmp_path):
    bucket_dir = tmp_path / "bucket"
    bucket_dir.mkdir()
    (bucket_dir / key("a")).write_text(csv_text([{"user_id": "x"}, {"user_id": ""}]))
    (bucket_dir / key("b")).write_text(csv_text([{"user_id": "y"}]))
    # Append a synthetic record with the wrong number of columns.
    (bucket_dir / key("short")).write_text(csv_text([{}]) + "too,short\n")
    (bucket_dir / "notes.csv").write_text(csv_text([{}]))
    return bucket_dir


def key(name: str) -> str:
    return f"events_contract_v1_{name}.csv"


def assert_requests_are_loaded(warehouse):
    assert stored(warehouse, "raw_events", "user_id", "source") == [
        ("", "http"),
        ("a", "http"),
    ]
    assert stored(warehouse, "valid_events", "user_id", "event_month") == [
        ("a", "202506")
    ]
    assert stored(warehouse, "invalid_events", "error_message") == [
        ("missing_user_id; ",)
    ]
    rejection_reasons = stored(warehouse, "intake_verdicts", "request_id", "refusal")
    assert rejection_reasons == [
        (0, None),
        (1, "invalid event_type"),
        (2, "malformed body"),
    ]


def test_requests_are_validated_and_loaded_once(warehouse, requests):
    assert load_requests(warehouse, requests.filter("request_id = 0")) == IntakeReport(
        1, 0, 2, 2
    )
    assert load_requests(warehouse, requests) == IntakeReport(2, 2, 2, 0)
    assert load_requests(warehouse, requests) == IntakeReport(0, 0, 0, 0)
    assert_requests_are_loaded(warehouse)
    assert stored(warehouse, "intake_verdicts", "request_id", "refused_body")[2] == (
        2,
        "[{",
    )


@pytest.mark.parametrize("table", ["valid_events", "intake_verdicts"])
def test_interrupted_intake_load_completes_on_retry(warehouse, requests, table):
    with stopping(AppendTable, "write_load", make_table_matcher(table)):
        load_requests(warehouse, requests)
    assert load_requests(warehouse, requests) == IntakeReport(3, 2, 4, 2)
    assert_requests_are_loaded(warehouse)


def get_landed_records(warehouse) -> list[tuple]:
    return stored(
        warehouse, "raw_events", "source_object", "source_row_number", "user_id"
    )


def test_objects_load_once_and_malformed_objects_load_after_fix(warehouse, bucket):
    assert load_new_objects(warehouse, Bucket(str(bucket)), "one") == ObjectReport(
        2, 1, 3
    )
    assert stored(warehouse, "ingested_objects", "object_key") == [
        (key("a"),),
        (key("b"),),
    ]
    assert stored(warehouse, "rejected_objects", "object_key") == [(key("short"),)]

    (bucket / key("a")).write_text(csv_text([{"user_id": "changed"}]))
    (bucket / key("short")).write_text(csv_text([{"user_id": "z"}]))
    assert load_new_objects(warehouse, Bucket(str(bucket)), "two") == ObjectReport(
        1, 0, 1
    )
    assert load_new_objects(warehouse, Bucket(str(bucket)), "three") == ObjectReport()
    runs = stored(warehouse, "valid_events", "user_id", "ingest_run_id")
    assert runs == [("x", "one"), ("y", "one"), ("z", "two")]


def test_retry_after_failure_preserves_row_numbers(warehouse, bucket):
    expected = [(key("a"), 0, "x"), (key("a"), 1, ""), (key("b"), 0, "y")]
    with stopping(AppendTable, "write_load", make_table_matcher("ingested_objects")):
        load_new_objects(warehouse, Bucket(str(bucket)), "one")
    assert get_landed_records(warehouse) == expected
    with stopping(LoadLog, "complete"):
        load_new_objects(warehouse, Bucket(str(bucket)), "two")
    load_new_objects(warehouse, Bucket(str(bucket)), "three")
    assert get_landed_records(warehouse) == expected
    assert warehouse["ingested_objects"].read().count() == 2


def test_backlog_is_split_into_loads_with_increasing_ingest_seq(
    warehouse, bucket, monkeypatch
):
    monkeypatch.setattr("footfall.jobs.objects.OBJECTS_PER_LOAD", 1)
    assert load_new_objects(warehouse, Bucket(str(bucket)), "one") == ObjectReport(
        2, 1, 3
    )
    ordered_rows = stored(warehouse, "raw_events", "ingest_seq", "user_id")
    assert [user for _, user in ordered_rows] == ["x", "", "y"]


def test_files_under_prefix_are_loaded_or_reported_despite_unusual_names(
    warehouse, tmp_path
):
    names = [
        "x/_a.csv",
        "x/.b.csv",
        "x/y/z/deep.csv",
        "2025-06-30T12:00:00.csv",
        "50% [é]*.csv",
    ]
    contents = dict.fromkeys([*names, "x/other.txt"], csv_text([{}])) | {"x/0.csv": ""}
    for name, text in contents.items():
        (tmp_path / "drop" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / name).write_text(text)

    def load_prefix(prefix: str) -> dict[str, str]:
        report = load_and_reconcile(
            warehouse, Bucket(f"{tmp_path}/drop", prefix=prefix), "run"
        )
        return dict(report.select("object_key", "outcome").collect())

    assert load_prefix("missing/") == {}
    assert load_prefix("x/y") == {"x/y/z/deep.csv": "loaded"}
    expected = dict.fromkeys(names, "loaded") | {
        "x/y/z/deep.csv": "skipped",
        "x/0.csv": "empty",
    }
    assert load_prefix("") == expected
    assert [name for name, *_ in get_landed_records(warehouse)] == sorted(names)


def test_inventory_provides_etags_and_missing_file_does_not_fail_load(
    spark, warehouse, bucket
):
    etags = {key("a"): "first", key("b"): None, key("lost"): "third"}
    rows = [
        {"object_key": name, "bucket_name": "drop", "etag": tag}
        for name, tag in etags.items()
    ]
    inventory = frame(spark, rows, schemas.CSV_OBJECTS)
    report = load_new_objects(
        warehouse, Bucket(str(bucket), inventory=inventory), "run"
    )
    assert report == ObjectReport(2, 1, 3)
    [(rejection_reason,)] = stored(warehouse, "rejected_objects", "problem")
    assert rejection_reason.startswith("unreadable")
    statuses = classify_objects(inventory, warehouse["ingested_objects"].read())
    expected = [("loaded", False), ("loaded", False), ("new", False)]
    assert_same_rows(statuses.select("status", "etag_changed"), expected)


@pytest.mark.parametrize("task_bits", [0, 1])
def test_load_reserves_more_sequence_blocks_on_overflow(
    spark, tmp_path, monkeypatch, task_bits
):
    monkeypatch.setattr(landing, "BLOCK_BITS", 5)
    monkeypatch.setattr(landing, "_TASK_BITS", task_bits)
    test_spark = spark.newSession()
    test_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", bool(task_bits)
    )
    warehouse = Warehouse(test_spark, str(tmp_path))
    for load_id in ("a", "b"):
        rows = [
            make_raw_event(n, f"2025-0{n % 4 + 1}-01", user_id=load_id)
            for n in range(40)
        ]
        landing.land(warehouse, frame(test_spark, rows, schemas.RAW_EVENTS), load_id)
    raw_rows = stored(warehouse, "raw_events", "ingest_seq", "user_id")
    assert [user for _, user in raw_rows] == ["a"] * 40 + ["b"] * 40 and len(
        dict(raw_rows)
    ) == 80


def test_routing_and_replay_are_idempotent(spark, warehouse):
    rows = [
        make_raw_event(1),
        make_raw_event(2, event_type="Page_View"),
        make_raw_event(3, user_id=None),
    ]
    raw_df = frame(spark, rows, schemas.RAW_EVENTS)
    assert [landing.import_raw(warehouse, raw_df) for _ in range(2)] == [
        RouteCounts(1, 2)
    ] * 2
    assert [landing.replay_invalid(warehouse).count() for _ in range(2)] == [1, 0]
    valid_rows = stored(warehouse, "valid_events", "ingest_seq", "event_type")
    assert valid_rows == [(1, "view"), (2, "view")]
    assert stored(warehouse, "invalid_events", "ingest_seq") == [(2,), (3,)]


def test_new_rows_get_higher_ingest_seq_than_imported_rows(spark, warehouse, requests):
    landing.import_raw(
        warehouse, frame(spark, [make_raw_event(10**13)], schemas.RAW_EVENTS)
    )
    load_requests(warehouse, requests)
    ingest_seqs = stored(warehouse, "raw_events", "ingest_seq")
    assert ingest_seqs[0] == (10**13,) and len(set(ingest_seqs)) == 3
