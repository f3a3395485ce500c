"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    make_timestamp,
    month,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from pricestrata.defaults import DEADLINE_HOUR, DEADLINE_ZONE

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    """Return ``day`` as a literal. ``lit`` fails on years below 1000, which bad data can have."""
    return lit(day.isoformat()).cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def first_available_date(published_at: Column) -> Column:
    """Return the first UTC date that starts strictly after ``published_at``."""
    return date_add(utc_date(published_at), 1)


def grade_deadline(
    trading_day: Column, hour: int = DEADLINE_HOUR, zone: str = DEADLINE_ZONE
) -> Column:
    """Return the timestamp when grades for ``trading_day`` are due, accounting for DST."""
    due_date = date_add(trading_day, 1)
    time_of_day = lit(hour), lit(0), lit(0)
    return make_timestamp(
        year(due_date), month(due_date), F.day(due_date), *time_of_day, lit(zone)
    )


def first_due_date(received_at: Column) -> Column:
    """Return the first date whose :func:`grade_deadline` is strictly after ``received_at``."""
    candidate_days = [
        date_add(utc_date(received_at), offset) for offset in (-2, -1, 0, 1)
    ]
    return coalesce(
        *[when(received_at < grade_deadline(day), day) for day in candidate_days]
    )
