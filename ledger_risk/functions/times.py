"""Event time helpers. All use epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

# The largest ten-digit epoch second. Larger values are milliseconds sent by mistake.
LAST_VALID_SECOND = 9_999_999_999


def valid_seconds_or_null(epoch_seconds: Column) -> Column:
    """Return the value if it is in the valid range of epoch seconds, otherwise null."""
    return when(epoch_seconds.between(0, LAST_VALID_SECOND), epoch_seconds)


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a time, counted from the epoch."""
    return floor(seconds / period_seconds)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC calendar date."""
    return date_from_unix_date(period_number(seconds, DAY).cast("int"))


def next_whole_second(instant: Column) -> Column:
    """Round a timestamp up to whole epoch seconds."""
    seconds = unix_seconds(instant)
    return seconds + (timestamp_seconds(seconds) < instant).cast("long")
