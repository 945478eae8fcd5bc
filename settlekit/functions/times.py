"""UTC timestamp and date expressions.

Spark's built-in conversions between strings, timestamps and dates use the session time zone.
These helpers use epoch arithmetic instead, so results are the same in every session.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    octet_length,
    replace,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# An ISO 8601 timestamp with second precision and an optional Z or UTC offset.
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d|)\z"
TIMESTAMP_NTZ_LENGTH = len("YYYY-MM-DDTHH:MM:SS")

# The usual suffix of change log timestamps.
LOG_UTC_SUFFIX = "+00:00"


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC. Return null if malformed or invalid."""
    with_tz = when(
        octet_length(text) == TIMESTAMP_NTZ_LENGTH, concat(text, lit("Z"))
    ).otherwise(text)
    return when(text.rlike(TIMESTAMP_PATTERN), with_tz.try_cast("timestamp"))


def parse_logged_instant(text: Column) -> Column:
    """Like `parse_instant`, but machine-generated `+00:00` values skip regex and zone parsing."""
    timestamp_ntz = substring(text, 1, TIMESTAMP_NTZ_LENGTH).try_cast("timestamp_ntz")
    timestamp_utc = timestamp_seconds((timestamp_ntz - _epoch_ntz()).cast("bigint"))
    return when(text.endswith(LOG_UTC_SUFFIX), timestamp_utc).otherwise(
        parse_instant(text)
    )


def may_fall_between(text: str, first: date | None, last: date | None = None) -> Column:
    """Build a filter on raw timestamp strings that can be pushed down to Parquet statistics.

    Matches all timestamps in the date range, padded by one day at each end for UTC offsets.
    """
    start_filter = col(text) >= str(first - timedelta(1)) if first else lit(True)
    return (
        start_filter & (col(text) < str(last + timedelta(2))) if last else start_filter
    )


def format_timestamp(timestamp: Column | str, suffix: str = "Z") -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. `2025-04-09T16:05:00Z`."""
    timestamp_ntz = _epoch_ntz() + make_dt_interval(secs=unix_seconds(timestamp))
    return concat(
        replace(timestamp_ntz.cast("string"), lit(" "), lit("T")), lit(suffix)
    )


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def date_literal(value: date | None) -> Column:
    return lit(value and value.isoformat()).cast("date")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_seconds(floor(unix_seconds(timestamp) / HOUR) * HOUR)


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def day_start(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * DAY)


def shift_timestamp(
    timestamp: Column | str, count: Column | int, unit: int = 1
) -> Column:
    """Shift a timestamp by `count` units, such as `HOUR`. The unit defaults to seconds."""
    return timestamp_seconds(unix_seconds(timestamp) + lit(count).cast("bigint") * unit)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)
