"""Event types, validation rules and deduplication keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, to_date, when

from footfall.functions.text import ascii_lower, or_empty

# Event types accepted by the warehouse.
EVENT_TYPES = ("click", "view", "purchase", "signup", "login", "logout")

# Event type aliases accepted by the HTTP intake.
TYPE_ALIASES = {
    "view": ("page_view", "pageview", "view_page"),
    "signup": ("sign_up", "register", "registration"),
    "login": ("sign_in",),
    "logout": ("sign_out",),
}

# Columns that must be non-empty in a valid event, in error reporting order.
REQUIRED_COLUMNS = ("user_id", "session_id", "page_url")

# Events are ordered by client timestamp, with ingestion order as the tiebreaker.
EVENT_ORDER = ("event_time", "ingest_seq")

# Report label for traffic without a referrer.
DIRECT_REFERRER = "(direct)"


def resolve_type_alias(lowercase_type: Column) -> Column:
    """Map a lowercase alias to its canonical event type. Unknown values are unchanged."""
    resolved = [
        when(lowercase_type.isin(*aliases), canonical)
        for canonical, aliases in TYPE_ALIASES.items()
    ]
    return coalesce(*resolved, lowercase_type)


def normalize_event_type(raw_type: Column) -> Column:
    """Lowercase a type and resolve aliases. Whitespace is kept, so padded types stay unknown."""
    return resolve_type_alias(ascii_lower(raw_type))


def is_valid() -> Column:
    """Return whether a row passes validation. Null fields fail, but yield null instead of false."""
    condition = col("event_type").isin(*EVENT_TYPES)
    for column in REQUIRED_COLUMNS:
        condition &= col(column) != ""
    return condition


def is_invalid() -> Column:
    """Return the null-safe negation of ``is_valid``."""
    return ~coalesce(is_valid(), lit(False))


def validation_errors() -> Column:
    """Concatenate a row's validation errors, each followed by ``"; "``; empty for valid rows."""
    missing_errors = [
        when(or_empty(name) == "", f"missing_{name}; ") for name in REQUIRED_COLUMNS
    ]
    type_error = when(~or_empty("event_type").isin(*EVENT_TYPES), "bad_event_type; ")
    return concat_ws("", *missing_errors, type_error)


def delivery_key() -> Column:
    """Build the deduplication key for redeliveries: the Kafka or CSV position, else the event id."""
    source = col("source")
    return (
        when(
            source == "kafka",
            concat_ws(":", "source_topic", "source_partition", "source_offset"),
        )
        .when(source == "csv", concat_ws(":", "source_object", "source_row_number"))
        .otherwise(col("event_id"))
    )


def device_class(user_agent: Column) -> Column:
    """Classify a user agent as Mobile, Tablet or Desktop. ``Mobile`` takes priority over ``iPad``."""
    contains = user_agent.contains
    return (
        when(contains("Mobile") | (contains("Android") & ~contains("Tablet")), "Mobile")
        .when(contains("iPad") | contains("Tablet"), "Tablet")
        .otherwise("Desktop")
    )


def event_day() -> Column:
    return to_date("event_time").alias("day")
