"""Epoch-based time arithmetic that keeps results independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    if duration % SECOND:
        return f"{to_micros(duration)} microseconds"
    return f"{duration // SECOND} seconds"


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an INTERVAL literal, which stream-stream joins need to evict state."""
    return expr(f"INTERVAL {to_interval_string(duration)}")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing ``time_col``."""
    return floor_div(unix_micros(time_col), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return timestamp_micros(bucket_index.cast("bigint") * to_micros(width))


def slot_start(time_col: Column | str, width: timedelta) -> Column:
    """Round ``time_col`` down to a multiple of ``width``."""
    return time_bucket_start(time_bucket_index(time_col, width), width)


def utc_day(time_col: Column | str) -> Column:
    """Return the UTC date as a yyyy-MM-dd string."""
    return date_from_unix_date(time_bucket_index(time_col, DAY).cast("int")).cast(
        "string"
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)
