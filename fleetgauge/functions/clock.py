"""Time arithmetic in integer microseconds, which avoids floating-point error at boundaries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_utc(timestamp: datetime | None) -> datetime:
    """Convert `timestamp` to UTC, treating None as the current time and naive datetimes as UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(span: timedelta) -> int:
    """Convert `span` to microseconds."""
    return span // timedelta(microseconds=1)


def duration_text(span: timedelta) -> str:
    """Format `span` as an interval string for Spark windows, watermarks and triggers."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def time_bucket_index(time_expr: str, span: timedelta) -> Column:
    """Return the index, counted from the epoch, of a timestamp's bucket of length `span`."""
    return F.expr(f"({_floor_micros_sql(time_expr, span)}) div {to_micros(span)}")


def time_bucket_start(time_expr: str, span: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of length `span`."""
    return F.expr(f"timestamp_micros({_floor_micros_sql(time_expr, span)})")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return micros_between(start, end) / 1e6


def _floor_micros_sql(time_expr: str, span: timedelta) -> str:
    return (
        f"unix_micros({time_expr}) - pmod(unix_micros({time_expr}), {to_micros(span)})"
    )
