"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC.

Spark's epoch functions and ``date_trunc`` depend on the session time zone. These helpers use intervals
and windows, which don't, so results are the same on every cluster.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring_index,
    translate,
    window,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_sql(timestamp: datetime) -> str:
    """Format a datetime as a SQL TIMESTAMP_NTZ literal. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


EPOCH_SQL = timestamp_sql(datetime(1970, 1, 1))
UTC_NOW_SQL = (
    f"({EPOCH_SQL} + unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND)"
)


def timestamp_literal(timestamp: datetime) -> Column:
    return expr(timestamp_sql(timestamp))


def utc_now() -> Column:
    return expr(UTC_NOW_SQL)


def timestamp_or_now(timestamp: datetime | None) -> Column:
    return utc_now() if timestamp is None else timestamp_literal(timestamp)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return micros_between(start, end) / (SECOND // MICROSECOND)


def from_epoch(epoch_value: Column, unit: timedelta) -> Column:
    """Convert a Unix epoch value in the given unit to a timestamp."""
    return expr(EPOCH_SQL) + epoch_value * lit(unit)


def to_epoch(timestamp: Column, unit: timedelta) -> Column:
    """Convert a timestamp to whole units since the Unix epoch, rounded down."""
    return floor_div(micros_between(expr(EPOCH_SQL), timestamp), unit // MICROSECOND)


def date_of_epoch_millis(millis: Column) -> Column:
    return date_from_unix_date(floor_div(millis, DAY // MILLISECOND).cast("int"))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp.

    This uses Spark's time window, so it drops rows with null timestamps and can appear only once per ``select``.
    """
    return window(timestamp, format_interval(duration))["start"]


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def format_iso_timestamp(timestamp: Column) -> Column:
    return translate(timestamp.cast("string"), " ", "T")
