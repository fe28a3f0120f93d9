"""Python reference implementations of the ingestion rules and PageRank, to verify the Spark jobs."""

import csv
import io
import json
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

import numpy as np

from footfall import schemas
from footfall.functions.events import EVENT_TYPES, TYPE_ALIASES
from footfall.sources.intake import ALLOWED_FIELDS, CANONICAL_FIELDS

WHITESPACE = " \t\r\n"
CSV_COLUMNS = schemas.CSV_RECORD.fieldNames()


def _reject_constant(constant: str):
    raise ValueError(constant)


_LAST_WINS_DECODER = json.JSONDecoder(parse_constant=_reject_constant)
_FIRST_WINS_DECODER = json.JSONDecoder(
    parse_constant=_reject_constant,
    object_pairs_hook=lambda pairs: dict(reversed(pairs)),
)


def to_compact_json(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def normalize_json(text: str) -> str:
    """Return canonical JSON for comparison, or the text unchanged if it is not valid JSON."""
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def parse_client_time(text: str, fallback: datetime) -> datetime:
    if re.fullmatch(r"[0-9]{10}", text):
        return datetime.fromtimestamp(int(text), UTC)
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return fallback
    timestamp = timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_posted_events(body: str | None) -> list[dict[str, str]] | None:
    """Parse a request body into events with string values. Return None if it is malformed."""
    remaining = (body or "").strip(WHITESPACE)
    values = []
    try:
        while remaining:
            value, end = _LAST_WINS_DECODER.raw_decode(remaining)
            values.append(value)
            remaining = remaining[end:].lstrip(WHITESPACE)
    except ValueError:
        return None
    events = values[0] if len(values) == 1 and isinstance(values[0], list) else values
    if not values or not all(isinstance(event, dict) for event in events):
        return None

    def to_string(value) -> str:
        return (
            value
            if isinstance(value, str)
            else "" if value is None else to_compact_json(value)
        )

    return [
        {name: to_string(value) for name, value in event.items()} for event in events
    ]


def validate_event(fields: dict[str, str]) -> dict:
    event = {name: fields.get(name, "") for name in ALLOWED_FIELDS}
    raw_type = (event["event_type"] or event["type"]).encode().lower().decode()
    event["event_type"] = next(
        (
            canonical
            for canonical, aliases in TYPE_ALIASES.items()
            if raw_type in aliases
        ),
        raw_type,
    )
    event["url"] = event["page_url"] or event["url"]
    event["device_id"] = fields.get("device_id", "unknown")
    payload = event["payload"] = event["payload"].strip(WHITESPACE)
    event["enclosed"] = payload[:1] + payload[-1:] in ("{}", "[]")
    unknown_field = min(set(fields) - set(ALLOWED_FIELDS), key=str.encode, default=None)
    required = ("session_id", "created_at", "user_agent", "ip", "device_type", "url")
    checks = [
        (unknown_field is not None, "unknown_field", f"unknown field: {unknown_field}"),
        (event["event_type"] not in EVENT_TYPES, "bad_type", "invalid event_type"),
        (not payload, "missing_payload", "missing required field: payload"),
        (not event["enclosed"], "bad_payload", "payload must be a JSON object"),
        (
            not all(event[name] for name in required),
            "missing_required",
            "missing required fields",
        ),
    ]
    error, message = next(
        ((code, reason) for failed, code, reason in checks if failed), ("", "")
    )
    json_prefix = (
        to_compact_json({name: event[name] for name in CANONICAL_FIELDS})[:-1]
        + ',"payload":'
    )
    return event | {
        "unknown_field": unknown_field,
        "error": error,
        "message": message,
        "head": json_prefix,
    }


def validate_request_events(request: dict) -> list[dict]:
    return [
        validate_event(fields)
        for fields in parse_posted_events(request["request_body"]) or []
    ]


def verdict(request: dict) -> tuple:
    events = validate_request_events(request)
    messages = []
    for event in events:
        if event["error"] == "unknown_field" or (event["error"] and not messages):
            messages.append(event["message"])
    malformed = parse_posted_events(request["request_body"]) is None
    status, accepted = (400, 0) if messages else (200, len(events))
    return (
        request["request_id"],
        malformed,
        status,
        len(events),
        accepted,
        "; ".join(messages[:5]),
    )


def _build_event(
    event_time: datetime, received_time: datetime, fields: dict, **overrides: str
) -> dict:
    names = ("user_id", "session_id", "device_id", "event_type", "page_url", "referrer")
    string_fields = {
        name: (fields | overrides)[name]
        for name in (*names, "user_agent", "ip", "props_json")
    }
    return {"event_time": event_time, "received_time": received_time, **string_fields}


def requests_to_events(requests: list[dict]) -> Iterator[dict]:
    for request in requests:
        events, received_time = (
            validate_request_events(request),
            request["received_time"],
        )
        if not any(event["error"] for event in events):
            for pos, event in enumerate(events):
                yield {"request_id": request["request_id"], "pos": pos} | _build_event(
                    parse_client_time(event["created_at"], received_time),
                    received_time,
                    event,
                    page_url=event["url"],
                    props_json=event["payload"],
                )


def _members(text: str | None) -> dict:
    try:
        value = _FIRST_WINS_DECODER.decode(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def extract_properties(props_json: str) -> tuple[str, str, int, int]:
    get_property = _members(props_json).get
    strings = [
        v if type(v) is str else ""
        for v in map(get_property, ("event_title", "element_id"))
    ]
    coordinates = [
        v if type(v) is int and -(2**31) <= v < 2**31 else 0
        for v in map(get_property, "xy")
    ]
    return *strings, *coordinates


def message_to_event(message: dict) -> dict:
    fields = _members(message["raw_payload"])

    def get_string(name: str) -> str:
        value = fields.get(name)
        return (
            str(value)
            if type(value) is str or (name, type(value)) == ("user_id", int)
            else ""
        )

    unescaped = re.sub(r'\\+"', '"', get_string("props_json"))
    props = to_compact_json(fields["props"]) if "props" in fields else unescaped
    passthrough_fields = (
        "user_id",
        "session_id",
        "device_id",
        "referrer",
        "user_agent",
        "ip",
    )
    event = _build_event(
        parse_client_time(get_string("created_at"), message["broker_time"]),
        message["broker_time"],
        {name: get_string(name) for name in passthrough_fields},
        event_type=get_string("type"),
        page_url=get_string("url"),
        props_json=props or "{}",
    )
    source_metadata = {
        "source_topic": message["topic"],
        "source_partition": message["kafka_partition"],
        "source_offset": message["kafka_offset"],
    }
    return source_metadata | event | {"raw_payload": message["raw_payload"] or ""}


def parse_csv_object(text: str | None) -> list[dict[str, str]] | None:
    """Parse a CSV object into records. Return None if rows are ragged or columns are missing."""
    header, *rows = list(csv.reader(io.StringIO(text or "", newline=""))) or [[]]
    if any(len(row) != len(header) for row in rows) or not set(CSV_COLUMNS) <= set(
        header
    ):
        return None
    return [{name: row[header.index(name)] for name in CSV_COLUMNS} for row in rows]


def iter_csv_records(objects: list[dict]) -> Iterator[tuple[str, int, dict[str, str]]]:
    """Yield the object key, row number and fields of each record in eligible, valid CSV objects."""
    for obj in objects:
        key = obj["object_key"]
        if key.startswith("events_contract_v1_") and key.endswith(".csv"):
            for row_number, fields in enumerate(
                parse_csv_object(obj["csv_text"]) or []
            ):
                yield key, row_number, fields | {
                    "payload_json": fields["payload_json"] or "{}"
                }


def objects_to_events(
    objects: list[dict], manifest: list[dict], now: datetime
) -> Iterator[dict]:
    ingested_keys = {
        (row["bucket_name"], row["object_key"])
        for row in manifest
        if row["source"] == "csv"
    }
    new_objects = [
        row
        for row in objects
        if (row["bucket_name"], row["object_key"]) not in ingested_keys
    ]
    for key, row_number, fields in iter_csv_records(new_objects):
        yield {"source_object": key, "source_row_number": row_number} | _build_event(
            parse_client_time(fields["created_at"], now),
            parse_client_time(fields["received_at"], now),
            fields,
            device_id=fields["device_type"],
            page_url=fields["url"],
            props_json=fields["payload_json"],
        )


def is_valid(event: dict) -> bool:
    has_required_fields = event["user_id"] and event["session_id"] and event["page_url"]
    return bool(has_required_fields) and event["event_type"] in EVENT_TYPES


def page_rank(
    nodes: list[str], weights: Mapping[tuple[str, str], int]
) -> dict[str, float]:
    """Compute converged PageRank scores with damping 0.85 by solving the linear system."""
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )
