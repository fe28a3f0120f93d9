"""Streaming output is independent of micro-batch boundaries and restarts.

All messages and files in these tests, including the malformed ones, are synthetic.
"""

from functools import partial
from pathlib import Path

import pytest

from footfall import schemas
from footfall.sources.bucket import Bucket, read_object_stream
from footfall.sources.topic import read_message_files
from footfall.storage.merge import MergedTable
from footfall.storage.table import AppendTable
from footfall.storage.warehouse import Warehouse
from footfall.streaming import counters, groups, landing, runner, visits
from tests.odd_dump import csv_text, message
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    frame,
    make_table_matcher,
    read_rows,
    submit_concurrently,
    stopping,
    stored,
    write_messages,
)

# Maps each query name to the stream that must reproduce its result and that stream's output table.
STREAMS = {
    "stream_gap_sessions": (visits.keep_visits, "visits"),
    "stream_click_purchase_join": (visits.keep_purchase_clicks, "purchase_clicks"),
    "stream_session_metrics_5m": (
        counters.keep_session_metrics,
        "live_session_metrics_5m",
    ),
    "stream_kpi_daily": (counters.keep_daily_kpis, "live_kpi_daily"),
    "stream_active_users": (counters.keep_active_users, "live_active_users"),
    "stream_invalid_alerts": (counters.keep_invalid_alerts, "invalid_alerts"),
    "stream_dedup_messages": (landing.store_first_copies, "unique_messages"),
}


def run_stream_to_completion(
    start_stream, warehouse: Warehouse, base_dir: Path
) -> None:
    messages = read_message_files(
        warehouse.spark, str(base_dir / "topic"), max_files_per_batch=1
    )
    start_stream(warehouse, messages, str(base_dir / "checkpoint")).awaitTermination()


def delete_last_checkpoint_commit(base_dir: Path) -> None:
    """Delete the last commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = base_dir / "checkpoint/commits"
    last_id = max(
        (path.name for path in commits_dir.glob("[0-9]*") if path.name.isdigit()),
        key=int,
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == last_id:
            path.unlink()


@pytest.fixture(scope="module")
def kept_tables(spark, odd_dir, tmp_path_factory):
    messages = read_rows(odd_dir, "kafka_messages")

    def run_stream(name: str, base_dir: Path) -> list:
        start_stream, table = STREAMS[name]
        warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        write_messages(base_dir / "topic", messages[:300])
        run_stream_to_completion(start_stream, warehouse, base_dir)
        delete_last_checkpoint_commit(base_dir)
        write_messages(base_dir / "topic", messages[300:-15])
        run_stream_to_completion(start_stream, warehouse, base_dir)
        delete_last_checkpoint_commit(base_dir)
        write_messages(base_dir / "topic", messages[-15:])
        write_messages(base_dir / "topic", messages[:40])
        run_stream_to_completion(start_stream, warehouse, base_dir)
        df = warehouse[table].contents().drop("last_batch")
        return (df.filter("events > 0") if table == "live_kpi_daily" else df).collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
        runs = {
            name: partial(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }
        yield submit_concurrently(runs)


def test_landing_tables_are_consistent_after_failure_between_writes(
    warehouse, tmp_path
):
    event_time = at("2025-06-20 10:00")
    write_messages(
        tmp_path / "topic", [message(0, event_time), message(1, event_time, url="")]
    )
    with stopping(AppendTable, "write_load", make_table_matcher("invalid_events")):
        run_stream_to_completion(landing.land_messages, warehouse, tmp_path)
    write_messages(
        tmp_path / "topic", [message(2, event_time) | {"raw_payload": "ping"}]
    )
    run_stream_to_completion(landing.land_messages, warehouse, tmp_path)
    delete_last_checkpoint_commit(tmp_path)
    run_stream_to_completion(landing.land_messages, warehouse, tmp_path)

    assert stored(warehouse, "raw_events", "source_offset") == [(0,), (1,), (2,)]
    assert stored(warehouse, "valid_events", "source_offset") == [(0,)]
    quarantined = stored(warehouse, "invalid_events", "source_offset", "raw_payload")
    assert [offset for offset, _ in quarantined] == [1, 2] and quarantined[1][
        1
    ] == "ping"


def test_late_message_merges_two_visits_after_restart(warehouse, tmp_path):
    first, late, last = map(
        at, ("2025-05-31 23:30", "2025-06-01 00:00", "2025-06-01 00:30")
    )
    write_messages(
        tmp_path / "topic", [message(0, first), message(1, last, session_id="t")]
    )
    run_stream_to_completion(visits.keep_visits, warehouse, tmp_path)
    assert stored(warehouse, "visits", "events") == [(1,), (1,)]

    write_messages(tmp_path / "topic", [message(2, late, type="purchase")])
    with stopping(MergedTable, "change"):
        run_stream_to_completion(visits.keep_visits, warehouse, tmp_path)
    run_stream_to_completion(visits.keep_visits, warehouse, tmp_path)
    assert_same_rows(warehouse["visits"].contents(), [("u", first, last, 3, 1, 2)])


def test_batch_uses_no_state_store_and_reads_only_affected_partitions(spark, tmp_path):
    def count_rows(name: str) -> int:
        (start_stream, table), base_dir = STREAMS[name], tmp_path / name
        warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        base_dir.mkdir()
        write_messages(
            base_dir / "topic", [message(0, at("2025-06-10 12:00"), type="purchase")]
        )
        run_stream_to_completion(start_stream, warehouse, base_dir)
        backups = {
            file: file.read_bytes()
            for file in base_dir.rglob("stored_day=*/*/*.parquet")
        }
        for file in backups:
            file.write_bytes(b"damaged for the test")
        other_days = [at("2025-06-05 12:00"), at("2025-06-20 12:00")]
        next_batch = [
            message(n, time, type="purchase") for n, time in enumerate(other_days, 1)
        ]
        write_messages(base_dir / "topic", next_batch)
        run_stream_to_completion(start_stream, warehouse, base_dir)
        for file, content in backups.items():
            file.write_bytes(content)
        assert backups and not (base_dir / "checkpoint/state").exists()
        return warehouse[table].read().count()

    futures = submit_concurrently({name: partial(count_rows, name) for name in STREAMS})
    expected = dict.fromkeys(STREAMS, 3) | {"stream_active_users": 15}
    assert {name: future.result() for name, future in futures.items()} == expected


def test_consumer_group_resumes_from_offsets_and_commits_after_writes(
    spark, warehouse, tmp_path
):
    def commit(partition: int, offset: int, day: str, group: str = "ingest") -> dict:
        values = group, "events", partition, offset, at(day)
        return dict(zip(schemas.OFFSET_COMMITS.names, values))

    commits = [
        commit(0, 9, "2025-06-01"),
        commit(0, 3, "2030-01-01"),
        commit(1, 50, "2025-06-01"),
    ]
    commits += [commit(2, 99, "2025-06-01", "other"), commit(3, 99, "2025-06-01")]
    warehouse["offset_commits"].write_load(
        frame(spark, commits, schemas.OFFSET_COMMITS), "given"
    )
    group = groups.ConsumerGroup("ingest", "events", start_offsets={3: 7})

    def resume(
        checkpoint: str = "checkpoint", consumer_group: groups.ConsumerGroup = group
    ) -> dict:
        messages = read_message_files(
            spark, str(tmp_path / "topic"), max_files_per_batch=1
        )
        query = groups.land_backlog(
            warehouse, consumer_group, messages, str(tmp_path / checkpoint)
        )
        query.awaitTermination()
        return get_offsets()

    def get_offsets() -> dict:
        offsets_df = groups.get_committed_offsets(
            warehouse["offset_commits"].read(), group
        )
        return dict(offsets_df.drop("commit_time").collect())

    first_batch = [
        message(offset, NOW, partition) for partition in range(4) for offset in (2, 8)
    ]
    write_messages(
        tmp_path / "topic", [*first_batch, message(5, NOW) | {"topic": "other"}]
    )
    with stopping(AppendTable, "write_load", make_table_matcher("valid_events")):
        resume()
    assert get_offsets() == {0: 3, 1: 50, 3: 7}
    assert resume() == {0: 9, 1: 50, 2: 9, 3: 9}

    write_messages(tmp_path / "topic", [message(4, NOW)])
    assert (
        resume()
        == resume("anew", groups.ConsumerGroup("ingest", "events"))
        == get_offsets()
    )
    landed = stored(warehouse, "valid_events", "source_partition", "source_offset")
    assert landed == [(0, 4), (0, 8), (2, 2), (2, 8), (3, 8)] and get_offsets()[0] == 9


def test_streams_handle_extreme_timestamps(spark, tmp_path):
    # Synthetic timestamps that mimic the sentinel values of unset date fields.
    times = ["2025-06-20 10:00:00", "0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59Z"]
    messages = [
        message(n, NOW, type="purchase", created_at=time)
        for n, time in enumerate(times)
    ]

    def count_rows(name: str) -> int:
        start_stream, table = STREAMS[name]
        warehouse = Warehouse(spark, str(tmp_path / name / "warehouse"))
        (tmp_path / name).mkdir()
        for batch in (messages[:1], messages[1:]):
            write_messages(tmp_path / name / "topic", batch)
            run_stream_to_completion(start_stream, warehouse, tmp_path / name)
        return warehouse[table].read().count()

    expected = dict.fromkeys(STREAMS, 3) | {
        "stream_active_users": 15,
        "stream_invalid_alerts": 1,
    }
    futures = submit_concurrently({name: partial(count_rows, name) for name in STREAMS})
    assert {name: future.result() for name, future in futures.items()} == expected


def test_object_stream_loads_each_object_once(spark, warehouse, tmp_path):
    bucket_dir = tmp_path / "bucket"
    bucket_dir.mkdir()

    def write_and_ingest(name: str, text: str) -> None:
        (bucket_dir / f"events_contract_v1_{name}.csv").write_text(text)
        objects = read_object_stream(spark, Bucket(str(bucket_dir)))
        landing.land_arriving_objects(
            warehouse, objects, str(tmp_path / "seen")
        ).awaitTermination()

    with stopping(AppendTable, "write_load", make_table_matcher("valid_events")):
        write_and_ingest("a", csv_text([{"user_id": "a"}]))
    write_and_ingest("narrow", "event_id\n1\n")
    write_and_ingest("b", csv_text([{"user_id": "b"}]))
    assert stored(warehouse, "raw_events", "user_id") == [("a",), ("b",)]
    assert stored(warehouse, "valid_events", "user_id") == [("a",), ("b",)]
    [(key, rejection_reason)] = stored(
        warehouse, "rejected_objects", "object_key", "problem"
    )
    assert key.endswith("narrow.csv") and rejection_reason.startswith(
        "missing columns: event_type"
    )
