"""Epoch-based UTC time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def from_epoch(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, or null if they are out of range."""
    return expr(f"try_cast({seconds} AS TIMESTAMP)")


def floor_time(time: str, seconds: int) -> Column:
    """Round `time` down to a multiple of `seconds`."""
    micros = f"unix_micros({time})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS_PER_SECOND}))"
    )


def ceil_time(time: str, seconds: int) -> Column:
    """Round `time` up to a multiple of `seconds`."""
    micros = f"unix_micros({time})"
    return expr(
        f"timestamp_micros({micros} + pmod(-{micros}, {seconds * MICROS_PER_SECOND}))"
    )


def shift_time(time: str, seconds: int | str) -> Column:
    """Shift `time` by a whole number of seconds."""
    return expr(
        f"timestamp_micros(unix_micros({time}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def utc_date(time: str) -> Column:
    """Return the calendar date of `time` in UTC."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({time}) / {DAY})))")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}")
