"""Export formats for prepared events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, sha2, struct, to_csv

from footfall import schemas
from footfall.functions.text import ipv4_prefix
from footfall.functions.times import format_iso_seconds

# Use minimal quoting, escape quotes by doubling, preserve whitespace and disable "#" comments.
CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "comment": "\0",
}

# Prepared event columns included in the exchange format.
EXPORT_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "received_time",
    "session_id",
    "user_id",
    "ip",
    "page_url",
    "referrer",
    "device_id",
    "user_agent",
    "props_json",
)


def build_export_fields() -> list[Column]:
    """Map a prepared event to the 15 columns of the CSV exchange format."""
    overrides = {
        "created_at": format_iso_seconds("event_time"),
        "received_at": format_iso_seconds("received_time"),
        "url": col("page_url"),
        "device_type": col("device_id"),
        "element_id": lit(""),
        "element_type": lit(""),
        "element_text": lit(""),
        "payload_json": col("props_json"),
    }
    return [
        overrides.get(name, col(name)).alias(name)
        for name in schemas.CSV_RECORD.fieldNames()
    ]


def to_csv_records(events: DataFrame) -> DataFrame:
    """Serialize each event to a ``csv_record`` in the export format, without a line terminator."""
    record = to_csv(struct(*build_export_fields()), CSV_DIALECT)
    return events.select("ingest_seq", record.alias("csv_record"))


def mask_events(events: DataFrame, salt: str) -> DataFrame:
    """Mask personal identifiers. IDs are hashed deterministically and still work as join keys."""

    def hash_with_salt(column: str) -> Column:
        return sha2(concat(lit(salt), column), 256)

    return events.select(
        "ingest_seq",
        "event_time",
        "event_type",
        hash_with_salt("user_id").alias("user_key"),
        hash_with_salt("session_id").alias("session_key"),
        ipv4_prefix(col("ip")).alias("ip_prefix"),
        "page_path",
    )
