"""A small synthetic dataset of edge cases, including deliberately malformed text."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from footfall import schemas
from footfall.jobs.prepare import PREPARE_JOB
from footfall.queries.inputs import SCHEMAS
from tests.support import NOW, create_arrow_table, at, make_raw_event

USERS = ["hot"] * 9 + [
    "a",
    "A",
    "a ",
    " ",
    "007",
    "7",
    "é",
    "𝒳",
    "�",
    "b",
    "c",
    "d",
    "e",
]
EVENT_TYPES = (
    ["view"] * 8 + ["click"] * 6 + ["purchase"] * 3 + ["signup", "login", "logout"]
)
INVALID_EVENT_TYPES = [
    "View",
    "PAGE_VIEW",
    "sign_in",
    "register",
    " click",
    "clic\N{KELVIN SIGN}",
    "",
    None,
]
URLS = [
    *[
        "/",
        "/a",
        "/A",
        "/a/",
        "/a#top",
        "?only=query",
        "/a?x=1?y=2",
        "/é?q=%zz",
        " ",
        "PURCHASE",
    ],
    *[f"/item/{number}" for number in range(9)],
    *[
        f"/?utm_campaign={name}"
        for name in ("a+b", "a%20b", "%C3%A9", "50%", "%+1", "%FF", "")
    ],
    *[
        "/?x=1&utm_campaign=late&utm_campaign=later",
        "/?xutm_campaign=no",
        '/say,"hi"\r\n',
    ],
]
REFERRERS = [
    "",
    None,
    " ",
    "(direct)",
    "/a",
    "https://one.test/",
    "http://two.test",
    "HTTP://X",
]
USER_AGENTS = [
    "Android",
    "Android Tablet",
    "iPad",
    "iPad Mobile",
    "mobile",
    "a\rb\\",
    "\t",
    "",
    None,
]
IP_ADDRESSES = [
    "192.0.2.7",
    "999.0.2.17",
    "192.0.2",
    "192.0.2.7\n",
    "2001:db8::1",
    "١.٢.٣.٤",
    None,
]
PROPS = [
    '{"event_title":"tap","element_id":"#a","x":49,"y":50}',
    '{"element_id":"#b","x":-1,"y":-50,"x":7,"element_id":"#second"}',
    '{"element_id":"#a","x":2147483647,"y":-2147483648}',
    '{"element_id":7,"x":2147483648,"y":"12"}',
    '{"element_id":"","x":1.0,"y":1e2,"event_title":null}',
    ' { "element_id" : "s\\"é\\\\" , "x" : 3 , "on" : true } ',
    '{"nested":{"x":5,"x":6},"list":[1],"a/b":false}',
    *[
        '{"x":1} tail',
        '{"x":1},{"x":2}',
        '{"x":1}]',
        "{'x':1}",
        '{"x":',
        "[1]",
        "{}",
        "",
        None,
    ],
]
DURATIONS = [0.0, 0.005, 0.0051, 0.1, 2.5, 10.0, 11.0, 400.0, float("nan"), None]
CLIENT_TIME_FORMATS = [
    "{:%Y-%m-%dT%H:%M:%S}Z",
    "{:%Y-%m-%d %H:%M:%S}",
    "{:%Y-%m-%dT%H:%M:%S}.999999Z",
    "{:%Y-%m-%dT%H:%M:%S}.5+03:00",
    "{:%Y-%m-%dT%H:%M:%S}-00:30",
]
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        *(
            "1970-01-01",
            "2025-03-03",
            "2025-05-31",
            "2025-05-31 12:00",
            "2025-06-01",
            "2025-06-09",
        ),
        *(
            "2025-06-16",
            "2025-06-23",
            "2025-06-30",
            "2025-06-30 11:00",
            "2025-06-30 11:30",
        ),
        *("2025-06-30 11:55", "2025-06-30 11:59:50", "2025-07-01", "2026-01-01"),
    )
]
TIME_OFFSETS = [timedelta(microseconds=micros) for micros in (-1, 0, 0, 1, 999_500)] + [
    timedelta(minutes=5),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=-7),
]


def _generate_raw_events(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        return max(
            rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS),
            BOUNDARY_TIMESTAMPS[0],
        )

    def sample_value(valid: list, invalid: list):
        return rng.choice(invalid if rng.random() < 0.08 else valid)

    rows = []
    kafka_fields = {"source_topic": "t", "source_partition": 1}
    for seq in rng.sample(range(10_000), 900):
        # A small key space produces many duplicates; one hot key gets about a third of the rows.
        key = 0 if rng.random() < 0.3 else rng.randrange(500)
        source_fields = rng.choice(
            [
                {"source": "http", "event_id": f"id-{key}"},
                {"source": "kafka", "source_offset": key, **kafka_fields},
                {
                    "source": "csv",
                    "source_object": f"{key % 7}.csv",
                    "source_row_number": key,
                },
            ]
        )
        user = sample_value(USERS, ["", None])
        rows.append(
            make_raw_event(
                seq,
                random_timestamp(),
                received_time=random_timestamp(),
                user_id=user,
                session_id=sample_value(
                    [f"s-{user}", f"s-{user}", f"s-{seq % 150}"], ["", None]
                ),
                device_id=rng.choice(
                    [f"d-{user}"] * 60 + ["unknown"] * 9 + ["", None, "a"]
                ),
                event_type=sample_value(EVENT_TYPES, INVALID_EVENT_TYPES),
                page_url=sample_value(URLS, ["", None]),
                referrer=rng.choice(REFERRERS),
                user_agent=rng.choice(USER_AGENTS),
                ip=rng.choice(IP_ADDRESSES),
                props_json=rng.choice(PROPS),
                ingest_run_id=rng.choice(["run-1", "run-2"]),
                **source_fields,
            )
        )
    # Add a chain of 20 users linked by shared devices, and an ID starting with a comment character.
    edges = [(f"chain-{i // 2 * 7 % 20}", f"shared-{(i + 1) // 2}") for i in range(40)]
    rows += [
        make_raw_event(20_000 + seq, user_id=user, device_id=device)
        for seq, (user, device) in enumerate(edges)
    ]
    return [*rows, make_raw_event(30_000, event_id="#1")]


def _generate_client_time(rng: random.Random, ts: datetime) -> str:
    formatted = [fmt.format(ts) for fmt in CLIENT_TIME_FORMATS] + [
        str(int(ts.timestamp()))
    ]
    return rng.choice(formatted * 3 + ["n/a", "2025", "2025-02-30T00:00:00Z"])


def make_event_json(**overrides) -> str:
    """Return a valid HTTP event as JSON. Override a field with ``...`` to omit it."""
    fields = {
        "type": "view",
        "session_id": "s",
        "user_id": "u",
        "created_at": "2025-06-20T10:00:00Z",
        "url": "/",
        "user_agent": "Browser",
        "ip": "192.0.2.1",
        "device_type": "desktop",
        "payload": {"x": 1},
    } | overrides
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def _generate_intake_requests(rng: random.Random) -> list[dict]:
    base = make_event_json()
    valid = [
        *(
            make_event_json(type=name)
            for name in ("PAGE_VIEW", "Sign_Up", "sign_in", "sign_out")
        ),
        *(
            make_event_json(payload=value)
            for value in ([1, {"a": "}{"}], ' \t{"a": 1}\r\n', "{}")
        ),
        *(
            make_event_json(user_id=value)
            for value in (7, -7, 1.5, True, None, ..., 10**25)
        ),
        *(
            make_event_json(
                created_at=_generate_client_time(rng, NOW - timedelta(hours=9))
            )
            for _ in range(12)
        ),
        *(make_event_json(device_id=value) for value in ("", None, 5)),
        make_event_json(
            event_type="click", type="junk", page_url="/first", device_id="d"
        ),
        make_event_json(
            event_type="", page_url="", referrer='a"b\\c\n\t/é🙂} {', event_id="theirs"
        ),
        '{"session_id":"stale","ip":"",' + base[1:],
    ]
    invalid = [
        *(
            make_event_json(type=name)
            for name in ("view ", "clic\N{KELVIN SIGN}", None, 3)
        ),
        *(
            make_event_json(payload=value)
            for value in (..., None, " \t", "{", "[1}", "words", 5)
        ),
        *(
            make_event_json(**{name: ""})
            for name in ("session_id", "url", "ip", "device_type")
        ),
        make_event_json(zone="z", Type="t", é="e"),
        make_event_json(**{"": None}),
        base[:-1] + ',"ip":null}',
        "{}",
    ]
    malformed = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "type=view",
            "[1]",
            "[null]",
            f"[{base},1]",
        ),
        *(f"[[{base}]]", f"[{base}", f"[{base},]", f"[{base}] x", f"[{base}][{base}]"),
        *(
            f"{base} x",
            f"{base},{base}",
            f"{base}{base[:-1]}",
            f"{base}[{base}]",
            f"{base}]",
        ),
        *(
            f"[{base}{base}]",
            '{"payload":[{}{}]}',
            "{'type':'view'}",
            '{"user_id":NaN}',
        ),
    ]
    bodies = [
        *valid,
        *invalid,
        *malformed,
        "[]",
        "[ \n]",
        f" [\n {base} ,\n {base}\n]\n",
    ]
    for _ in range(40):
        events = rng.choices(
            rng.choice([valid, valid + invalid]), k=rng.randrange(1, 12)
        )
        bodies.append(
            rng.choice([f"[{','.join(events)}]", "".join(events), " \r\n".join(events)])
        )
    bodies.append(f"[{','.join(invalid[:1] + [make_event_json(extra=1)] * 7)}]")
    return [
        {
            "request_id": i,
            "received_time": rng.choice(BOUNDARY_TIMESTAMPS[3:]),
            "request_body": body,
        }
        for i, body in enumerate(bodies)
    ]


def message(offset: int, event_time: datetime, partition: int = 0, **overrides) -> dict:
    """Build a valid Kafka message containing a view event at ``event_time``."""
    fields = {"type": "view", "url": "/", "session_id": "s", "user_id": "u"}
    payload = fields | {"created_at": f"{event_time:%Y-%m-%dT%H:%M:%S.%f}Z"} | overrides
    return {
        "topic": "events",
        "kafka_partition": partition,
        "kafka_offset": offset,
        "broker_time": event_time,
        "raw_payload": json.dumps(payload),
    }


def _generate_kafka_messages(rng: random.Random) -> list[dict]:
    overrides = [
        {},
        {"props": {"b": 's"é', "a": [1, {"s": "s"}]}, "props_json": "old"},
        {"props": "text", "device_id": 5, "referrer": None},
        {"props_json": '{\\"x\\":1}', "payload": {"y": 2}},
        {"props_json": "", "ip": "192.0.2.1", "user_agent": "Browser"},
        *({"user_id": value} for value in (7, "7", -7, 7.5, 7.0, 10**45, None, True)),
        *({"props": value} for value in (None, 1.0, [], True)),
        {"props_json": '{\\\\"x\\\\":1}'},
        {"type": "page_view"},
        {"url": 5, "session_id": ""},
    ]
    rows = []
    for offset in range(500):
        # Ten-minute steps produce gaps of exactly 30 minutes, and the range spans a month boundary.
        event_time = at("2025-05-31 18:00") + timedelta(minutes=10 * rng.randrange(70))
        fields = {
            "type": rng.choice(EVENT_TYPES),
            "url": rng.choice(URLS),
            "user_id": rng.choice(USERS),
            "session_id": rng.choice(["hot", "hot", "s", "S", "t"]),
            "created_at": _generate_client_time(rng, event_time),
        }
        rows.append(
            message(
                offset // 2, event_time, offset % 2, **fields | rng.choice(overrides)
            )
        )
    base = rows[0]["raw_payload"]
    bad_payloads = [
        None,
        "",
        "ping",
        "[]",
        f"[{base}]",
        base[:-1],
        f"{base} x",
        base * 2,
    ]
    bad_payloads.append(
        '{"user_id":"first","type":"click","more":{"x":1,"x":2},' + base[1:]
    )
    rows += [
        message(900 + i, at("2025-06-05 01:00"))
        | {"raw_payload": text, "topic": "other"}
        for i, text in enumerate(bad_payloads * 2)
    ]
    rows += rng.choices(rows, k=60) + [rows[3]] * 100
    rng.shuffle(rows)
    return rows


def csv_text(
    records: list[dict], columns: list[str] | None = None, line_end: str = "\n"
) -> str:
    """Serialize records as CSV with a header. Missing fields default to a valid view event."""
    columns = columns or schemas.CSV_RECORD.fieldNames()
    defaults = {
        "event_type": "view",
        "created_at": "2025-06-20T10:00:00Z",
        "received_at": "2025-06-20T10:00:01Z",
        "session_id": "s",
        "user_id": "u",
        "url": "/",
    }

    def format_row(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    rows = [columns] + [
        [(defaults | record).get(name, "") for name in columns] for record in records
    ]
    return "".join(map(format_row, rows))


def _generate_csv_objects(rng: random.Random) -> list[dict]:
    columns = schemas.CSV_RECORD.fieldNames()
    texts = [
        'say "hi", please',
        "two\nlines",
        "two\r\nlines",
        "back\\",
        '\\"',
        " é🙂 ",
        '"',
        "",
    ]
    event_ids = ["0A1B2C3D-0000-4000-8000-00000000000F", "0a1b2c3d", "", "#1"]

    def make_records(count: int) -> list[dict]:
        return [
            {
                "event_id": rng.choice(event_ids),
                "event_type": rng.choice(EVENT_TYPES + INVALID_EVENT_TYPES[:3]),
                "created_at": _generate_client_time(
                    rng, NOW - timedelta(days=rng.randrange(40))
                ),
                "received_at": rng.choice(["2025-06-20T10:00:01Z", "n/a", ""]),
                "user_id": rng.choice([*USERS, ""]),
                "url": rng.choice(URLS),
                "element_text": rng.choice(texts),
                "payload_json": rng.choice(PROPS) or "",
            }
            for _ in range(count)
        ]

    contents = {
        "plain": csv_text(make_records(30)),
        "crlf (1)": csv_text(make_records(9), line_end="\r\n"),
        "open-end[1]": csv_text(make_records(4) + [{}]).removesuffix("\n"),
        "reversed%20é": csv_text(make_records(9), columns[::-1]),
        "extra": csv_text(make_records(3), ["note", *columns]),
        "folder/inside": csv_text(make_records(2)),
        "loaded": csv_text(make_records(2)),
        "elsewhere": csv_text(make_records(2)),
        "header-only": csv_text([]),
        "narrow": csv_text(make_records(3), columns[:-1]),
        "short": csv_text(make_records(3)) + "a,b\n",
        "long": csv_text(make_records(3)) + "," * 15 + "\n",
        "empty": "",
        "null": None,
    }
    edge_case_names = (
        "x/_a",
        "x/.b",
        "2025-06-30T12:00:00",
        "y//z",
        "/../up",
        "very long " * 60,
    )
    contents |= dict.fromkeys(edge_case_names, contents["extra"])
    contents_by_key = {
        f"events_contract_v1_{name}.csv": text for name, text in contents.items()
    }
    ignored_keys = [
        fmt % "events_contract_v1_a" for fmt in ("old/%s.csv", "%s.CSV", "%s.csv.gz")
    ]
    contents_by_key |= dict.fromkeys(
        [*ignored_keys, "", "old/", "../up"], contents["plain"]
    )
    metadata = {"bucket_name": "event-drop", "last_modified": NOW}
    return [
        {
            "object_key": key,
            "etag": rng.choice(["new", None]),
            "csv_text": text,
            **metadata,
        }
        for key, text in contents_by_key.items()
    ]


def _generate_ingested_objects() -> list[dict]:
    entries = [
        ("events_contract_v1_loaded.csv", "csv", "event-drop", "old"),
        ("events_contract_v1_loaded.csv", "csv", "event-drop", None),
        ("events_contract_v1_elsewhere.csv", "csv", "other-bucket", "new"),
        ("events_contract_v1_elsewhere.csv", "json", "event-drop", "new"),
        ("events_contract_v1_a.CSV", "csv", "event-drop", "old"),
        *[(f"{number}.csv", "csv", "event-drop", "e") for number in (0, 1, 1, 9)],
    ]
    columns = ("object_key", "source", "bucket_name", "etag")
    return [
        dict(zip(columns, entry), ingested_at=BOUNDARY_TIMESTAMPS[i])
        for i, entry in enumerate(entries)
    ]


def _generate_request_log(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": i,
            "request_time": rng.choice(BOUNDARY_TIMESTAMPS[8:12])
            + rng.choice(TIME_OFFSETS),
            "api_host": "api",
            "http_method": rng.choice(["POST", "", None]),
            "http_path": rng.choice(["/events", "/Events", "", None]),
            "http_status": rng.choice([200, 399, 400, 499, 500, 599, 600, 0, None]),
            "duration_s": rng.choice(DURATIONS),
        }
        for i in range(300)
    ]
    return rows + rng.choices(rows, k=50)


def _generate_counter_scrapes(rng: random.Random) -> list[dict]:
    rows = [
        {
            "scrape_time": at("2025-06-30 06:00") + timedelta(minutes=minute),
            "api_host": host,
            "http_method": "POST",
            "http_path": "/events",
            "http_status": status,
            "requests_total": rng.choice([None, 0, minute, minute, 2**40 + minute]),
        }
        for host, status in [("one", 200), ("two", 200), ("two", 500)]
        for minute in rng.sample(range(360), 25)
    ]
    return rows + rng.choices(rows, k=20)


def _generate_offset_commits(rng: random.Random) -> list[dict]:
    return [
        {
            "consumer_group": rng.choice(["ingest", "Ingest"]),
            "topic": rng.choice(["events", "other", "silent"]),
            "kafka_partition": rng.randrange(3),
            "committed_offset": rng.randrange(1000),
            "commit_time": rng.choice(BOUNDARY_TIMESTAMPS[8:11]),
        }
        for _ in range(80)
    ]


def _generate_audit_events(rng: random.Random) -> list[dict]:
    return [
        {
            "audit_seq": seq,
            "session_no": rng.randrange(40),
            "event_time": rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS),
            "event_type": rng.choice([*EVENT_TYPES, None]),
            "page_url": rng.choice([*URLS, None, "/item/" + "9" * 30]),
        }
        for seq in range(120)
    ]


def _generate_session_reviews(rng: random.Random) -> list[dict]:
    verdicts = rng.choices(["robot", "human", "unsure", None], k=60)
    return [
        {
            "review_id": i,
            "session_no": rng.randrange(50),
            "reviewed_at": NOW,
            "verdict": verdict,
        }
        for i, verdict in enumerate(verdicts)
    ]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    watermarks = [
        (PREPARE_JOB, "2025-06-23"),
        (PREPARE_JOB, "2025-06-01"),
        ("other", "2025-01-01"),
    ]
    return {
        "raw_events": _generate_raw_events(rng),
        "intake_requests": _generate_intake_requests(rng),
        "kafka_messages": _generate_kafka_messages(rng),
        "csv_objects": _generate_csv_objects(rng),
        "ingested_objects": _generate_ingested_objects(),
        "etl_state": [
            {"job_name": job, "last_ts": at(time)} for job, time in watermarks
        ],
        "request_log": _generate_request_log(rng),
        "counter_scrapes": _generate_counter_scrapes(rng),
        "offset_commits": _generate_offset_commits(rng),
        "audit_events": _generate_audit_events(rng),
        "session_reviews": _generate_session_reviews(rng),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
