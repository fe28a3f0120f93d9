"""UTC timestamps, date ranges and time filters that are pushed down to the Parquet scan."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_date, unix_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FAR_FUTURE = datetime(9000, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# Maps each timestamp column to its month partition column.
MONTH_COLUMNS = {
    "event_time": "event_month",
    "received_time": "received_month",
    "window_start": "window_month",
}


def utc_now() -> datetime:
    return datetime.now(UTC)


def month_column(time_column: str) -> str:
    return MONTH_COLUMNS.get(time_column, "month")


def month_key(day: date) -> str:
    """Format a date as a month partition value, such as ``202506``."""
    return f"{day.year:04d}{day.month:02d}"


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def start_of_day_before(now: datetime, days: int) -> datetime:
    """Return midnight UTC of the date ``days`` days before ``now``."""
    return start_of_day(now.date() - timedelta(days))


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, num_days: int) -> "Days":
        return cls(last - timedelta(num_days - 1), last)

    @property
    def start(self) -> datetime:
        return start_of_day(self.first)

    @property
    def end(self) -> datetime:
        return start_of_day(self.last + timedelta(1))

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(offset)
            for offset in range((self.end - self.start).days)
        )


class TimeRange(NamedTuple):
    """The half-open interval ``[start, end)``. None leaves that side unbounded."""

    start: datetime | None
    end: datetime | None


def get_time_range(
    df: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> TimeRange | None:
    """Return the time range covering all rows, padded by ``margin``, or None if there are no rows.

    Clients send extreme timestamps, such as year 1, that overflow Python's datetime. The affected
    side is left unbounded.
    """
    epoch_micros = unix_micros(col(column).cast("timestamp"))
    min_micros, max_micros = df.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    if min_micros is None:
        return None

    def to_bound(micros: int, offset: timedelta) -> datetime | None:
        return (
            from_micros(micros) + offset
            if 0 <= micros < to_micros(FAR_FUTURE)
            else None
        )

    return TimeRange(
        to_bound(min_micros, -margin), to_bound(max_micros, margin + MICROSECOND)
    )


def between(
    df: DataFrame,
    column: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter to rows with ``start <= column < end``. Both bounds are optional.

    Spark cannot infer the partition from a timestamp, so if ``df`` has the month partition
    column, it is filtered too to enable partition pruning.
    """
    partition_col = month_column(column)
    is_partitioned = partition_col in df.columns
    if start is not None:
        df = df.filter(col(column) >= start)
        if is_partitioned:
            df = df.filter(col(partition_col) >= month_key(start))
    if end is not None:
        df = df.filter(col(column) < end)
        if is_partitioned:
            df = df.filter(col(partition_col) <= month_key(end - MICROSECOND))
    return df


def filter_by_day_range(
    df: DataFrame, days: Days, column: str = "event_time"
) -> DataFrame:
    return between(df, column, days.start, days.end)


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``days``, which need not be consecutive."""
    return unix_date(to_date(column)).isin([(day - EPOCH.date()).days for day in days])
