"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)


def row_count(alias: str = "events") -> Column:
    return count("*").alias(alias)


def type_counts(*event_types: str) -> list[Column]:
    """Return one count per event type, aliased to its plural (e.g. ``views`` for ``view``)."""
    return [
        count_if(col("event_type") == event_type).alias(f"{event_type}s")
        for event_type in event_types
    ]


def distinct_users(alias: str = "users") -> Column:
    return count_distinct("user_id").alias(alias)


def distinct_sessions(alias: str = "sessions") -> Column:
    return count_distinct("session_id").alias(alias)


def sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two counts, rounding half to even at two decimals; return null if the divisor is 0.

    Uses integer arithmetic because doubles cannot distinguish exact ties from near ties.
    """
    scaled = dividend * 100
    quotient = call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return when(divisor != 0, (quotient + should_round_up.cast("int")) / 100.0)
