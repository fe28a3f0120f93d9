"""Tests comparing the ingestion queries with a pure Python reference implementation."""

import re
from functools import partial

import pytest

from footfall import queries, schemas
from footfall.queries.inputs import BACKFILL
from footfall.sources import bucket, topic
from tests import brute_force, odd_dump
from tests.brute_force import normalize_json
from tests.support import (
    NOW,
    assert_same_rows,
    frame,
    naive,
    read_rows,
    submit_concurrently,
)

QUERIES = (
    "warehouse_end_to_end",
    "http_intake_load",
    "http_batch_verdict",
    "intake_event_errors",
    "intake_field_usage",
    "intake_canonical_payload",
    "kafka_stream_ingest",
    "csv_object_ingest",
    "csv_raw_payload",
    "csv_bucket_load_report",
    "stream_csv_folder",
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def dump(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, dump):
    def run_query(name: str) -> list[dict]:
        return [row.asDict() for row in queries.find(name)(spark, dump).collect()]

    futures = submit_concurrently({name: partial(run_query, name) for name in QUERIES})
    return lambda name: futures[name].result()


def values(rows) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def normalize_events(events) -> list[tuple]:
    """Drop the generated ``event_id`` and normalize ``props_json`` for comparison."""
    normalized = (
        event | {"props_json": normalize_json(event["props_json"])} for event in events
    )
    return [
        tuple(value for name, value in row.items() if name != "event_id")
        for row in normalized
    ]


def get_posted_events(data_dir: str) -> list[tuple[int, int, dict]]:
    return [
        (request["request_id"], pos, event)
        for request in read_rows(data_dir, "intake_requests")
        for pos, event in enumerate(brute_force.validate_request_events(request))
    ]


def get_new_records(data_dir: str) -> list[dict]:
    objects = read_rows(data_dir, "csv_objects")
    manifest = read_rows(data_dir, "ingested_objects")
    return list(brute_force.objects_to_events(objects, manifest, NOW))


def test_kafka_options_include_group_id_starting_offsets_and_client_options():
    assert topic.kafka_options("broker", "events")["startingOffsets"] == "earliest"
    client_options = {"security.protocol": "SSL"}
    assert topic.kafka_options(
        "broker", "events", "ingest", {1: 70}, 3, 500, client_options
    ) == {
        "subscribe": "events",
        "startingOffsets": '{"events": {"0": -2, "1": 70, "2": -2}}',
        "maxRecordsPerPartition": "250000",
        "maxOffsetsPerTrigger": "500",
        "kafka.bootstrap.servers": "broker",
        "kafka.group.id": "ingest",
        "kafka.security.protocol": "SSL",
    }


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records = [("é".encode(), "t", 2, 7, NOW), (None, "t", 2, 8, NOW)]
    messages_df = topic.from_kafka_records(spark.createDataFrame(records, schema))
    assert messages_df.dtypes == frame(spark, [], schemas.KAFKA_MESSAGES).dtypes
    assert_same_rows(
        messages_df, [("t", 2, 7, naive(NOW), "é"), ("t", 2, 8, naive(NOW), None)]
    )


def test_reads_large_csv_with_long_fields_and_bom_without_truncation(spark):
    long_text = 'a "quoted", broken\nline ' * 20_000
    records = [{"user_id": str(i)} for i in range(5_000)] + [
        {"element_text": long_text}
    ]
    csv_object = {
        "object_key": "k",
        "csv_text": "\N{BYTE ORDER MARK}" + odd_dump.csv_text(records),
    }
    validated_df = bucket.validate_objects(
        frame(spark, [csv_object], schemas.CSV_OBJECTS)
    )
    rows = bucket.explode_records(validated_df).collect()
    assert [row.source_row_number for row in rows] == list(range(5_001))
    assert all(row.user_id == str(row.source_row_number) for row in rows[:-1])
    assert rows[-1].element_text == long_text
