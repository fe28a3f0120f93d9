"""Schema definitions for the inputs and warehouse tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()
FLAG = BooleanType()
BYTES = BinaryType()

# Unique keys for messages and for rows in the five-minute tables.
MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
WINDOW_KEY = ("window_start", "session_id", "user_id")


def _build_schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Inputs.

INTAKE_REQUESTS = _build_schema(request_id=LONG, received_time=TIME, request_body=TEXT)
KAFKA_MESSAGES = _build_schema(
    topic=TEXT,
    kafka_partition=LONG,
    kafka_offset=LONG,
    broker_time=TIME,
    raw_payload=TEXT,
)
CSV_OBJECTS = _build_schema(
    object_key=TEXT, bucket_name=TEXT, etag=TEXT, last_modified=TIME, csv_text=TEXT
)
OBJECT_FILES = _build_schema(
    path=TEXT, modificationTime=TIME, length=LONG, content=BYTES
)
OFFSET_COMMITS = _build_schema(
    consumer_group=TEXT,
    topic=TEXT,
    kafka_partition=LONG,
    committed_offset=LONG,
    commit_time=TIME,
)
REQUEST_LOG = _build_schema(
    request_id=LONG,
    request_time=TIME,
    api_host=TEXT,
    http_method=TEXT,
    http_path=TEXT,
    http_status=INT,
    duration_s=DOUBLE,
)
COUNTER_SCRAPES = _build_schema(
    scrape_time=TIME,
    api_host=TEXT,
    http_method=TEXT,
    http_path=TEXT,
    http_status=INT,
    requests_total=LONG,
)
AUDIT_EVENTS = _build_schema(
    audit_seq=LONG, session_no=LONG, event_time=TIME, event_type=TEXT, page_url=TEXT
)
SESSION_REVIEWS = _build_schema(
    review_id=LONG, session_no=LONG, reviewed_at=TIME, verdict=TEXT
)

# The 15 columns of the CSV exchange format, in write order.
CSV_RECORD = _build_schema(
    event_id=TEXT,
    event_type=TEXT,
    created_at=TEXT,
    received_at=TEXT,
    session_id=TEXT,
    user_id=TEXT,
    ip=TEXT,
    url=TEXT,
    referrer=TEXT,
    device_type=TEXT,
    user_agent=TEXT,
    element_id=TEXT,
    element_type=TEXT,
    element_text=TEXT,
    payload_json=TEXT,
)

# Event tables.

EVENT = _build_schema(
    ingest_seq=LONG,
    event_id=TEXT,
    event_time=TIME,
    received_time=TIME,
    user_id=TEXT,
    session_id=TEXT,
    device_id=TEXT,
    event_type=TEXT,
    page_url=TEXT,
    referrer=TEXT,
    user_agent=TEXT,
    ip=TEXT,
    props_json=TEXT,
    source=TEXT,
    source_topic=TEXT,
    source_partition=LONG,
    source_offset=LONG,
    source_object=TEXT,
    source_row_number=LONG,
    ingest_run_id=TEXT,
)
RAW_EVENTS = _build_schema(EVENT, raw_payload=TEXT)
VALID_EVENTS = _build_schema(EVENT, cleaned_time=TIME)
INVALID_EVENTS = _build_schema(RAW_EVENTS, error_code=TEXT, error_message=TEXT)
PREPARED_EVENTS = _build_schema(
    VALID_EVENTS,
    dedup_key=TEXT,
    page_path=TEXT,
    page_query=TEXT,
    props_size=INT,
    props_event_title=TEXT,
    props_element_id=TEXT,
    props_x=INT,
    props_y=INT,
)

# Pipeline metadata tables.

ETL_STATE = _build_schema(job_name=TEXT, last_ts=TIME)
INGESTED_OBJECTS = _build_schema(
    object_key=TEXT, source=TEXT, bucket_name=TEXT, etag=TEXT, ingested_at=TIME
)
REJECTED_OBJECTS = _build_schema(
    object_key=TEXT, bucket_name=TEXT, problem=TEXT, rejected_at=TIME
)
INTAKE_VERDICTS = _build_schema(
    request_id=LONG,
    received_time=TIME,
    malformed=FLAG,
    status=INT,
    total=INT,
    accepted=INT,
    details=TEXT,
    refusal=TEXT,
    refused_body=TEXT,
)

# Five-minute tables.

_SESSION_WINDOW = _build_schema(
    window_start=TIME,
    session_id=TEXT,
    user_id=TEXT,
    events_count=LONG,
    clicks=LONG,
    views=LONG,
    purchases=LONG,
)
SESSION_METRICS = _build_schema(
    _SESSION_WINDOW, logins=LONG, signups=LONG, logouts=LONG, uniq_pages=LONG
)
SESSION_COUNTERS = _build_schema(
    _SESSION_WINDOW, summed_pages=LONG, runs=ArrayType(TIME)
)

# Daily marts.

_DAILY_TRAFFIC = _build_schema(
    day=DATE,
    events=LONG,
    users=LONG,
    sessions=LONG,
    views=LONG,
    clicks=LONG,
    purchases=LONG,
    ctr=DOUBLE,
    conversion=DOUBLE,
    invalid_events=LONG,
)
KPI_DAILY = _build_schema(
    _DAILY_TRAFFIC,
    invalid_share=DOUBLE,
    avg_events_per_session=DOUBLE,
    calculated_at=TIME,
)
PAGES_DAILY = _build_schema(
    day=DATE,
    page_url=TEXT,
    views=LONG,
    clicks=LONG,
    users=LONG,
    sessions=LONG,
    ctr=DOUBLE,
    avg_props_size=DOUBLE,
    calculated_at=TIME,
)
SESSION_QUALITY_DAILY = _build_schema(
    day=DATE,
    sessions=LONG,
    avg_events_per_session=DOUBLE,
    median_events_per_session=DOUBLE,
    avg_duration_sec=DOUBLE,
    median_duration_sec=DOUBLE,
    bounce_rate=DOUBLE,
    calculated_at=TIME,
)
REFERRER_DAILY = _build_schema(
    day=DATE,
    referrer=TEXT,
    events=LONG,
    users=LONG,
    sessions=LONG,
    views=LONG,
    clicks=LONG,
    ctr=DOUBLE,
    traffic_share=DOUBLE,
    calculated_at=TIME,
)
USER_COHORTS_DAILY = _build_schema(
    day=DATE,
    new_users=LONG,
    returning_users=LONG,
    new_share=DOUBLE,
    heavy_users=LONG,
    medium_users=LONG,
    light_users=LONG,
    calculated_at=TIME,
)
USER_SKETCHES = _build_schema(day=DATE, user_sketch=BYTES)

MONITORING_POINTS = _build_schema(
    window_start=TIME, panel=TEXT, series=TEXT, value=DOUBLE
)

# Tables maintained by streaming queries. last_batch is the micro-batch that last updated a row.

SEEN_MESSAGES = _build_schema(
    topic=TEXT, kafka_partition=LONG, kafka_offset=LONG, broker_time=TIME
)
_MESSAGE_POSITION = _build_schema(
    topic=TEXT, kafka_partition=LONG, kafka_offset=LONG, session_id=TEXT
)
LIVE_SESSION_METRICS = _build_schema(SESSION_METRICS, last_batch=TEXT)
LIVE_KPI_DAILY = _build_schema(_DAILY_TRAFFIC, last_batch=TEXT)
LIVE_ACTIVE_USERS = _build_schema(
    window_end=TIME,
    active_users=LONG,
    active_sessions=LONG,
    events=LONG,
    last_batch=TEXT,
)
INVALID_ALERTS = _build_schema(
    topic=TEXT,
    hour_start=TIME,
    messages=LONG,
    invalid_messages=LONG,
    invalid_share=DOUBLE,
    alert=FLAG,
    last_batch=TEXT,
)
_VISIT_SPAN = _build_schema(
    user_id=TEXT, visit_start=TIME, visit_end=TIME, events=LONG, purchases=LONG
)
PARTIAL_VISITS = _build_schema(_VISIT_SPAN, session_id=TEXT)
VISITS = _build_schema(_VISIT_SPAN, session_ids=LONG)
SESSION_ACTIONS = _build_schema(_MESSAGE_POSITION, event_type=TEXT, event_time=TIME)
PURCHASE_CLICKS = _build_schema(
    _MESSAGE_POSITION,
    purchase_time=TIME,
    clicks=LONG,
    first_click_time=TIME,
    last_click_time=TIME,
)
