"""Helpers for log times (whole seconds since an epoch), independent of the session time zone."""

from datetime import UTC, datetime
from math import ceil

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    pmod,
    replace,
    timestamp_add,
    unix_micros,
    when,
)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``period_seconds``."""
    time = col(time) if isinstance(time, str) else time
    return time - pmod(time, lit(period_seconds))


def period_index(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing ``time``; negative before the epoch."""
    time = col(time) if isinstance(time, str) else time
    return call_function("div", time, lit(period_seconds)) - (
        time % period_seconds < 0
    ).cast("int")


def day_index(time: Column | str = "event_time") -> Column:
    """Return the index of the day containing ``time``, aliased as ``day``."""
    return period_index(time, DAY).alias("day")


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def seconds_since(epoch: datetime, dt: datetime) -> int:
    """Return the number of seconds from ``epoch`` to ``dt``, rounded up."""
    return ceil((to_utc(dt) - to_utc(epoch)).total_seconds())


def format_iso_timestamp(timestamp_ntz: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO 8601, such as ``1970-01-01T00:01:00Z``.

    A cast is used because ``date_format`` shifts timestamps that fall in a daylight-saving gap of
    the session time zone.
    """
    return concat(replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit("Z"))


def is_in_date_range(time: Column | str, epoch: datetime = UNIX_EPOCH) -> Column:
    """Check whether a log time falls in the years 1 to 9999."""
    time = col(time) if isinstance(time, str) else time
    return time.between(
        seconds_since(epoch, datetime.min), seconds_since(epoch, datetime.max) - 1
    )


def format_log_time(time: Column | str, epoch: datetime = UNIX_EPOCH) -> Column:
    """Format a log time as an ISO 8601 UTC timestamp; null if :func:`is_in_date_range` is false."""
    timestamp_ntz = timestamp_add("SECOND", time, _timestamp_ntz_literal(epoch))
    return when(is_in_date_range(time, epoch), format_iso_timestamp(timestamp_ntz))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), _timestamp_ntz_literal(UNIX_EPOCH)
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a UTC ``timestamp_ntz``; null if invalid."""
    has_offset = text.rlike(r"T.*(Z|[+-]\d\d:\d\d)\z")
    utc_timestamp = to_utc_timestamp_ntz(text.try_cast("timestamp_ltz"))
    return when(has_offset, utc_timestamp).otherwise(text.try_cast("timestamp_ntz"))


def _timestamp_ntz_literal(dt: datetime) -> Column:
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
