"""Timestamp parsing, truncation and formatting. The session time zone is UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_trunc,
    day,
    floor,
    lit,
    lpad,
    month,
    overlay,
    substring,
    timestamp_seconds,
    to_date,
    trunc,
    unix_seconds,
    when,
    year,
)

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)

_ISO_8601 = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
_ISO_MINUTE_PREFIX_LENGTH = len("2025-06-30T12:00")
_EPOCH_SECONDS = r"^\d{10}\z"


def parse_client_time(text: Column) -> Column:
    """Parse ISO 8601 or ten-digit epoch seconds, truncated to milliseconds; null for other input.

    The format is checked first because a cast alone would accept values such as ``2025``. The cast
    only supports a time zone after the seconds field, so missing seconds are inserted.
    """
    is_missing_seconds = substring(text, _ISO_MINUTE_PREFIX_LENGTH + 1, 1).isin(
        "Z", "+", "-"
    )
    with_seconds = overlay(text, lit(":00"), _ISO_MINUTE_PREFIX_LENGTH + 1, 0)
    normalized = when(is_missing_seconds, with_seconds).otherwise(text)
    return when(
        text.rlike(_ISO_8601),
        date_trunc("millisecond", normalized.try_cast("timestamp")),
    ).when(text.rlike(_EPOCH_SECONDS), timestamp_seconds(text.try_cast("bigint")))


def period_index(moment: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``moment``."""
    return floor(unix_seconds(moment) / int(interval.total_seconds()))


def floor_time(moment: Column | str, interval: timedelta) -> Column:
    """Round ``moment`` down to a multiple of ``interval``."""
    return timestamp_seconds(
        period_index(moment, interval) * int(interval.total_seconds())
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def month_of(moment: Column | str) -> Column:
    """Return the month partition value, e.g. ``202506``."""
    return lpad((year(moment) * 100 + month(moment)).cast("string"), 6, "0")


def day_of(moment: Column | str) -> Column:
    """Return the day partition value, e.g. ``20250630``."""
    return concat(month_of(moment), lpad(day(moment).cast("string"), 2, "0"))


def week_start(moment: Column | str) -> Column:
    """Return the Monday of the week containing ``moment``."""
    return trunc(to_date(moment), "week")


def format_iso_seconds(moment: Column | str) -> Column:
    """The time written like ``2025-06-30T12:00:00Z``."""
    return date_format(moment, "yyyy-MM-dd'T'HH:mm:ss'Z'")
