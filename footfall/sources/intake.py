"""HTTP source: JSON batches that are validated per event and accepted all-or-nothing.

Each request is one row, so its events are validated within that row with no grouping or joins.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    flatten,
    forall,
    get,
    length,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from footfall import schemas
from footfall.functions.events import EVENT_TYPES, resolve_type_alias
from footfall.functions.json_text import is_enclosed, parse_json_objects, trim_json
from footfall.functions.text import (
    ascii_lower,
    if_empty,
    deterministic_uuid,
    or_empty,
    literal_map,
)
from footfall.functions.times import parse_client_time
from footfall.operators.reshape import explode_positions, spread
from footfall.sources.landing import as_raw_events
from footfall.storage.files import read_parquet

# Field names allowed in a posted event.
ALLOWED_FIELDS = (
    "event_id",
    "event_type",
    "type",
    "created_at",
    "received_at",
    "session_id",
    "user_id",
    "ip",
    "url",
    "page_url",
    "referrer",
    "device_type",
    "user_agent",
    "payload",
    "props_json",
    "payload_json",
    "device_id",
)

# Fields that must be non-empty, in addition to the event type and payload.
REQUIRED_FIELDS = ("session_id", "created_at", "url", "user_agent", "ip", "device_type")

# Fields of the canonical JSON, in order. The payload is appended last.
CANONICAL_FIELDS = (
    "event_type",
    "created_at",
    "session_id",
    "user_id",
    "ip",
    "url",
    "referrer",
    "device_type",
    "user_agent",
)

# Client-facing message for each error code. For unknown fields, the field name is appended.
ERROR_MESSAGES = {
    "unknown_field": "unknown field: ",
    "bad_type": "invalid event_type",
    "missing_payload": "missing required field: payload",
    "bad_payload": "payload must be a JSON object",
    "missing_required": "missing required fields",
}
MAX_MESSAGES = 5


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the request bodies that the endpoint has stored as Parquet."""
    return spread(read_parquet(spark, schemas.INTAKE_REQUESTS, path))


def _parse_posted_events() -> Column:
    """Parse each event's field names and values, reversed so lookups find the last duplicate key."""
    return transform(
        parse_json_objects(col("request_body")),
        lambda fields: struct(
            reverse(map_keys(fields)).alias("names"),
            reverse(map_values(fields)).alias("values"),
        ),
    )


def _get_field(event: Column, name: Column | str) -> Column:
    position = array_position(event["names"], name).cast("int")
    return or_empty(get(event["values"], position - 1))


def _resolve_fields(event: Column) -> Column:
    """Apply fallbacks and defaults to an event's fields, preserving an explicitly empty device ID."""
    names = event["names"]
    passthrough_fields = [
        name for name in CANONICAL_FIELDS if name not in ("event_type", "url")
    ]
    device_id = when(array_contains(names, "device_id"), _get_field(event, "device_id"))
    fields = {
        **{name: _get_field(event, name) for name in passthrough_fields},
        "event_type": ascii_lower(
            if_empty(_get_field(event, "event_type"), _get_field(event, "type"))
        ),
        "url": if_empty(_get_field(event, "page_url"), _get_field(event, "url")),
        "device_id": device_id.otherwise("unknown"),
        "payload": trim_json(_get_field(event, "payload")),
        "unknown_field": array_min(
            F.filter(names, lambda name: ~name.isin(*ALLOWED_FIELDS))
        ),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _first_error(event: Column) -> Column:
    required_values = array(*[event[name] for name in REQUIRED_FIELDS])
    return (
        when(event["unknown_field"].isNotNull(), "unknown_field")
        .when(~event["event_type"].isin(*EVENT_TYPES), "bad_type")
        .when(event["payload"] == "", "missing_payload")
        .when(~is_enclosed(event["payload"]), "bad_payload")
        .when(array_contains(required_values, ""), "missing_required")
        .otherwise("")
    )


def _canonical_json(event: Column) -> Column:
    fields_json = to_json(
        struct(*[event[name].alias(name) for name in CANONICAL_FIELDS])
    )
    json_prefix = substring(fields_json, 1, length(fields_json) - 1)
    return concat(json_prefix, lit(',"payload":'), event["payload"], lit("}"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``events`` array with an ``error`` per event. The array is null for a malformed body."""
    resolved = transform(_parse_posted_events(), _resolve_fields)
    normalized = transform(
        resolved,
        lambda event: event.withField(
            "event_type", resolve_type_alias(event["event_type"])
        ),
    )
    validated = transform(
        normalized, lambda event: event.withField("error", _first_error(event))
    )
    return requests.withColumn("events", validated)


def _all_events_valid() -> Column:
    return forall("events", lambda event: event["error"] == "")


def drop_accepted_bodies(validated_requests: DataFrame) -> DataFrame:
    """Null out accepted request bodies; only rejected ones are needed after validation."""
    body = when(_all_events_valid(), None).otherwise(col("request_body"))
    return validated_requests.withColumn("request_body", body)


def event_errors(validated_requests: DataFrame) -> DataFrame:
    """Return each event's normalized type and first error, for accepted and rejected requests."""
    return explode_positions(
        validated_requests, col("events"), "event", "request_id"
    ).select(
        "request_id", "pos", "event.event_type", "event.error", "event.unknown_field"
    )


def canonical_payloads(validated_requests: DataFrame) -> DataFrame:
    """Serialize events with an embeddable payload as canonical JSON for debugging and replay."""
    events = explode_positions(validated_requests, col("events"), "event", "request_id")
    return events.filter(is_enclosed(col("event.payload"))).select(
        "request_id",
        "pos",
        "event.event_type",
        "event.url",
        _canonical_json(col("event")).alias("raw_payload"),
    )


def build_responses(validated_requests: DataFrame) -> DataFrame:
    """Build each request's response, including its body and reason (``refusal``) if not loaded.

    After a request's first error, only unknown fields are reported. A malformed body has no
    events and thus no errors: its status is 200, and ``malformed`` distinguishes it from ``[]``.
    """
    events = col("events")
    message_map = literal_map(ERROR_MESSAGES)
    invalid_events = F.filter(events, lambda event: event["error"] != "")
    reported_events = F.filter(
        invalid_events, lambda event, i: (i == 0) | event["unknown_field"].isNotNull()
    )
    messages = transform(
        F.slice(reported_events, 1, MAX_MESSAGES),
        lambda event: concat_ws(
            "", message_map[event["error"]], event["unknown_field"]
        ),
    )
    summaries = validated_requests.withColumns(
        {
            "malformed": events.isNull(),
            "total": coalesce(array_size(events), lit(0)),
            "details": concat_ws("; ", messages),
        }
    )
    has_errors = col("details") != ""
    rejection_reason = when(col("malformed"), "malformed body").when(
        has_errors, col("details")
    )
    return summaries.select(
        "request_id",
        "received_time",
        "malformed",
        when(has_errors, 400).otherwise(200).alias("status"),
        "total",
        when(has_errors, 0).otherwise(col("total")).alias("accepted"),
        "details",
        rejection_reason.alias("refusal"),
        when(rejection_reason.isNotNull(), col("request_body")).alias("refused_body"),
    )


def posted_event_id() -> Column:
    """Derive a deterministic event ID from ``request_id`` and ``pos``, ignoring any posted ID."""
    return deterministic_uuid(lit("http"), "request_id", "pos")


def accepted_events(validated_requests: DataFrame) -> DataFrame:
    """Explode requests with no validation errors into raw events."""
    valid_events = when(_all_events_valid(), col("events"))
    event = col("event")
    passthrough_fields = (
        "user_id",
        "session_id",
        "device_id",
        "event_type",
        "referrer",
        "user_agent",
        "ip",
    )
    return as_raw_events(
        explode_positions(
            validated_requests, valid_events, "event", "request_id", "received_time"
        ),
        "http",
        event_id=posted_event_id(),
        event_time=coalesce(parse_client_time(event["created_at"]), "received_time"),
        received_time=col("received_time"),
        page_url=event["url"],
        props_json=event["payload"],
        raw_payload=_canonical_json(event),
        **{name: event[name] for name in passthrough_fields},
    )


def profile_field_usage(requests: DataFrame) -> DataFrame:
    """Profile the fields clients send: usage counts, empty values and first/last seen times."""

    def extract_fields(event: Column) -> Column:
        return transform(
            array_distinct(event["names"]),
            lambda name: struct(
                name.alias("name"), (_get_field(event, name) == "").alias("empty")
            ),
        )

    fields = flatten(transform(_parse_posted_events(), extract_fields))
    return (
        explode_positions(requests, fields, "field", "request_id", "received_time")
        .groupBy(col("field.name").alias("field_name"))
        .agg(
            count("*").alias("events"),
            count_if("field.empty").alias("empty_values"),
            count_distinct("request_id").alias("requests"),
            F.min("received_time").alias("first_seen"),
            F.max("received_time").alias("last_seen"),
        )
        .select(
            "field_name",
            col("field_name").isin(*ALLOWED_FIELDS).alias("allowed"),
            "events",
            "empty_values",
            "requests",
            "first_seen",
            "last_seen",
        )
    )
