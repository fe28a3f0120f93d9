"""Split raw events into valid and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from footfall import schemas
from footfall.functions.events import (
    REQUIRED_COLUMNS,
    delivery_key,
    is_invalid,
    is_valid,
    normalize_event_type,
    validation_errors,
)
from footfall.operators.joins import prefilter
from footfall.operators.ranking import latest_per_key

VALIDATION_FAILED = "VALIDATION_FAILED"

_OPTIONAL_TEXT = ("device_id", "referrer", "user_agent", "ip", "props_json")
_ALL_TEXT = (*REQUIRED_COLUMNS, "event_type", *_OPTIONAL_TEXT)


def fill_missing_text(raw: DataFrame) -> DataFrame:
    """Replace null text with empty strings, as expected downstream of the raw table."""
    return raw.fillna("", subset=list(_ALL_TEXT))


def valid_events(raw: DataFrame, cleaned_time: Column | None = None) -> DataFrame:
    """Return valid rows, including duplicates. ``cleaned_time`` defaults to ``received_time``."""
    cleaned_time = col("received_time") if cleaned_time is None else cleaned_time
    valid = raw.filter(is_valid()).fillna("", subset=list(_OPTIONAL_TEXT))
    return valid.drop("raw_payload").withColumn("cleaned_time", cleaned_time)


def invalid_events(raw: DataFrame) -> DataFrame:
    """Return invalid rows with their raw payload and all validation errors."""
    error_cols = {
        "error_code": lit(VALIDATION_FAILED),
        "error_message": validation_errors(),
    }
    return fill_missing_text(raw.filter(is_invalid())).withColumns(error_cols)


def recoverable_events(invalid: DataFrame, valid: DataFrame) -> DataFrame:
    """Return quarantined rows that are valid after type normalization, with ``original_type``.

    Keeps the latest row per deduplication key and excludes keys that already have a valid row.
    """
    repaired = invalid.withColumns(
        {
            "original_type": col("event_type"),
            "event_type": normalize_event_type(col("event_type")),
            "dedup_key": delivery_key(),
        }
    ).filter(is_valid())
    valid_keys = valid.select(delivery_key().alias("dedup_key"))
    existing_keys = prefilter(valid_keys, repaired.select("dedup_key")).distinct()
    deduplicated = latest_per_key(repaired, ["dedup_key"], "ingest_seq")
    return deduplicated.join(existing_keys, "dedup_key", "left_anti").select(
        *schemas.EVENT.fieldNames(), "original_type"
    )
