"""Warehouse views: latest prices, daily summary and recent alerts.

The same Spark SQL is used to define each catalog view and to query DataFrames directly.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tickyard.functions.times import UTC_NOW_SQL, timestamp_sql
from tickyard.operators.ends import aggregate_first_last
from tickyard.schemas import PRICE_COLUMNS, QUOTES

RECENT_DAYS = 7
# Sort order for selecting a symbol's latest quote: event time, then tie-breakers.
_RECENCY_ORDER = "event_ts kafka_offset kafka_partition close_price open_price high_price low_price volume".split()


def _finite_or_null_sql(price: str) -> str:
    return f"if(abs({price}) < double('infinity'), {price}, NULL)"


def _change_pct_sql(price: str, base: str) -> str:
    return f"round(round(try_divide({price} - {base}, {base}) * 100, 6), 2)"


def _stock_data_sql(quotes: str) -> str:
    prices = ", ".join(
        f"{_finite_or_null_sql(name)} AS {name}" for name in PRICE_COLUMNS
    )
    return f"""
        SELECT symbol, event_ts, kafka_offset, kafka_partition, volume, {prices}
        FROM {quotes}
        WHERE data_type = '{QUOTES.data_type}'
    """


def _select_prices_sql(latest_quotes: str) -> str:
    return f"""
        SELECT symbol, last.event_ts, last.close_price AS current_price,
               last.open_price, last.high_price, last.low_price, last.volume,
               {_change_pct_sql("last.close_price", "last.open_price")} AS daily_change_pct
        FROM {latest_quotes}
    """


def latest_prices_sql(quotes: str) -> str:
    latest_quotes_sql = f"SELECT symbol, max(struct({', '.join(_RECENCY_ORDER)})) AS last FROM ({_stock_data_sql(quotes)}) GROUP BY symbol"
    return _select_prices_sql(f"({latest_quotes_sql})")


def daily_summary_sql(quotes: str) -> str:
    return f"""
        SELECT symbol, date(event_ts) AS trade_date,
               min(open_price) AS day_open, max(high_price) AS day_high,
               min(low_price) AS day_low, max(close_price) AS day_close,
               sum(volume) AS total_volume, count(*) AS data_points,
               {_change_pct_sql("max(close_price)", "min(open_price)")} AS daily_change_pct
        FROM ({_stock_data_sql(quotes)})
        GROUP BY symbol, date(event_ts)
        ORDER BY symbol, trade_date DESC
    """


def recent_cutoff_sql(as_of: datetime | None) -> str:
    """Return SQL for the start of the lookback window, relative to ``as_of`` or, if None, the query time."""
    return f"{UTC_NOW_SQL if as_of is None else timestamp_sql(as_of)} - INTERVAL {RECENT_DAYS} DAYS"


def recent_alerts_sql(alerts: str, as_of: datetime | None) -> str:
    return f"""
        SELECT symbol, alert_type, current_price, threshold, event_ts,
               {_change_pct_sql(_finite_or_null_sql("current_price"), _finite_or_null_sql("threshold"))} AS threshold_deviation_pct
        FROM {alerts}
        WHERE event_ts >= {recent_cutoff_sql(as_of)}
        ORDER BY event_ts DESC
    """


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest quote and its percent change from that day's open."""
    sql = quotes.sparkSession.sql
    latest_quotes = aggregate_first_last(
        sql(_stock_data_sql("{quotes}"), quotes=quotes), ["symbol"], last=_RECENCY_ORDER
    )
    return sql(_select_prices_sql("{newest}"), newest=latest_quotes)


def build_daily_summary(quotes: DataFrame) -> DataFrame:
    """Aggregate price range, volume, quote count and percent change per symbol and day, latest day first.

    day_open is the day's minimum open and day_close its maximum close. For the first and last price of a
    period, see ``operators.bars``.
    """
    return quotes.sparkSession.sql(daily_summary_sql("{quotes}"), quotes=quotes)


def recent_alerts(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return alerts since seven days before ``as_of`` (default: now), with percent deviation from the threshold."""
    return alerts.sparkSession.sql(recent_alerts_sql("{alerts}", as_of), alerts=alerts)
