"""Market hours and trading calendar helpers, in UTC."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, minute, pmod, weekday

from tickyard.functions.times import DAY, MINUTE

# Regular session bounds as offsets from midnight, and the clock hours that overlap the session.
MARKET_OPEN = timedelta(hours=14, minutes=30)
MARKET_CLOSE = timedelta(hours=21)
TRADING_HOURS = range(14, 21)


def list_days_between(start: date, end: date) -> list[date]:
    """Return all dates from start to end, inclusive."""
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def list_trading_days(
    start: date, end: date, holidays: Collection[date] = ()
) -> list[date]:
    """Return the weekdays from start to end, excluding holidays."""
    return [
        day
        for day in list_days_between(start, end)
        if day.weekday() < 5 and day not in holidays
    ]


def is_weekday(timestamp: Column) -> Column:
    return weekday(timestamp) < 5


def is_trading_hour(timestamp: Column) -> Column:
    """Check whether the timestamp falls on a weekday, in a clock hour that overlaps the regular session."""
    return is_weekday(timestamp) & hour(timestamp).isin(*TRADING_HOURS)


def is_session_time(timestamp: Column) -> Column:
    """Check whether the time of day falls within the regular session, regardless of date."""
    minutes_since_open = (
        hour(timestamp) * 60 + minute(timestamp) - MARKET_OPEN // MINUTE
    )
    return (
        pmod(minutes_since_open, lit(DAY // MINUTE))
        < (MARKET_CLOSE - MARKET_OPEN) // MINUTE
    )
