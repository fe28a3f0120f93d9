"""Tests that ingestion preserves numeric literals and timestamps. All payloads are synthetic."""

from hashlib import sha256

from pyspark.sql.functions import col, explode, lit

from footfall import schemas
from footfall.functions.times import parse_client_time
from footfall.sources import intake, topic
from tests.odd_dump import message, make_event_json
from tests.support import NOW, assert_same_rows, at, frame

NUMBERS = [
    "12345678.5",
    "1e3",
    "1E+3",
    "-0",
    "0.10",
    "1e400",
    "12345678901234567890.12",
    "-7",
]
PAYLOAD = f'{{"n":[{",".join(NUMBERS)}],"text":"1.5 \\"2.5\\" }}{{","last":2.50}}'


def check_request_bodies(spark, bodies: list[str]):
    rows = [
        {"request_id": i, "received_time": NOW, "request_body": body}
        for i, body in enumerate(bodies)
    ]
    return intake.validate_requests(frame(spark, rows, schemas.INTAKE_REQUESTS))


def parse_message_payloads(spark, payloads: list[str]):
    rows = [
        message(offset, NOW) | {"raw_payload": text}
        for offset, text in enumerate(payloads)
    ]
    return topic.messages_to_events(frame(spark, rows, schemas.KAFKA_MESSAGES))


def test_http_events_preserve_numeric_literals(spark):
    template = make_event_json(user_id="USER", payload="PAYLOAD").replace(
        '"PAYLOAD"', PAYLOAD
    )
    events = [template.replace('"USER"', number) for number in NUMBERS]
    accepted_df = intake.accepted_events(
        check_request_bodies(spark, [f"[{','.join(events)}]", " ".join(events)])
    )
    assert_same_rows(
        accepted_df.select("user_id", "props_json"), [(n, PAYLOAD) for n in NUMBERS] * 2
    )
    assert all(
        row.raw_payload.endswith(f'"payload":{PAYLOAD}}}')
        for row in accepted_df.collect()
    )


def test_kafka_properties_preserve_numeric_literals(spark):
    events_df = parse_message_payloads(
        spark, [f'{{"props":{value}}}' for value in (PAYLOAD, "1e3")]
    )
    assert_same_rows(events_df.select("props_json"), [(PAYLOAD,), ("1e3",)])


def test_payload_cannot_spoof_end_of_input_sentinel(spark):
    event = make_event_json()
    guesses = ["", sha256(event.encode()).hexdigest()[:32]]
    sentinels = [
        '{"end of text 5f0c1e":""}',
        *(f'{{"seal":"{guess}"}}' for guess in guesses),
    ]
    valid = [
        make_event_json(referrer=text) for text in ("end of text 5f0c1e", *sentinels)
    ]
    malformed = [f"[{event},{sentinel}] junk ]" for sentinel in sentinels] + [
        "{1.5:2}",
        '{"a":01.5}',
    ]
    responses_df = intake.build_responses(
        check_request_bodies(spark, valid + malformed)
    ).select("request_id", "malformed")
    assert_same_rows(
        responses_df, enumerate([False] * len(valid) + [True] * len(malformed))
    )

    events_df = parse_message_payloads(
        spark, [f"{event},{sentinel}] junk" for sentinel in sentinels]
    )
    assert_same_rows(events_df.select("user_id"), [("",)] * len(sentinels))


def test_timestamp_without_seconds_accepts_timezone(spark):
    cases = {
        "2025-06-20T10:00": at("2025-06-20 10:00"),
        "2025-06-20T10:00Z": at("2025-06-20 10:00"),
        "2025-06-20T10:00+02:00": at("2025-06-20 08:00"),
        "2025-06-20 10:00-0530": at("2025-06-20 15:30"),
        "2025-06-20T10:00.5Z": None,
    }
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert_same_rows(
        input_df.select("text", parse_client_time(col("text"))), cases.items()
    )
