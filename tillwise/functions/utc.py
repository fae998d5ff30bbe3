"""Date and time expressions in UTC, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
)


def to_micros(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // dt.timedelta(microseconds=1)


def time_bucket_index(timestamp: Column | str, interval: dt.timedelta) -> Column:
    """Return the index of the ``interval``-sized bucket containing the timestamp, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(to_micros(interval))), lit(to_micros(interval))
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    hour = dt.timedelta(hours=1)
    return timestamp_micros(time_bucket_index(timestamp, hour) * to_micros(hour))


def day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        time_bucket_index(timestamp, dt.timedelta(days=1)).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day(timestamp), "month")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday; return null for a null timestamp."""
    return weekday(day(timestamp)) >= 5


def start_of_day(date: dt.date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(lit(to_micros(date - dt.date(1970, 1, 1))))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC unless it specifies an offset; return null if invalid."""
    candidates = (
        concat(text, lit(suffix)).try_cast("timestamp")
        for suffix in ("Z", " 00:00:00Z", "")
    )
    return coalesce(*candidates)
