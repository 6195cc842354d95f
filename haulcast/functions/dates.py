"""UTC date and time functions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    trunc,
    unix_micros,
    unix_seconds,
)

from haulcast.clock import as_utc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(as_utc(timestamp))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    return floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_HOUR * 1e6)
