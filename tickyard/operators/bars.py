"""Price bars and returns.

Bars are partially aggregated before the shuffle, so high-volume symbols don't cause skew. After aggregation,
a symbol's row count is bounded by the time range rather than the quote count, so per-symbol windows are safe.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, log, struct

from tickyard.functions.prices import is_tradable
from tickyard.functions.times import HOUR, format_interval, period_start
from tickyard.operators.ends import aggregate_first_last

QUOTE_ORDER = ("event_ts", "kafka_offset", "close_price")
BAR_VALUES = {
    "bar_open": "double",
    "bar_high": "double",
    "bar_low": "double",
    "bar_close": "double",
    "bar_volume": "bigint",
    "quote_count": "bigint",
}
BAR_KEY = ("symbol", "bar_start")
# Partial bars keep their first and last quote so that bars for the same period can be merged.
BAR_ENDPOINTS = dict.fromkeys(
    ["first", "last"],
    "struct<event_ts timestamp_ntz, kafka_offset bigint, close_price double>",
)
# Quotes are stored roughly in time order, so sorting is fastest with time as the leading key.
_TIME_FIRST_KEY = ("bar_start", "symbol")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that have a symbol, a timestamp and a finite positive price."""
    return quotes.filter(
        col("symbol").isNotNull()
        & col("event_ts").isNotNull()
        & is_tradable(col("close_price"))
    )


def quote_order() -> Column:
    """Return a struct sort key that orders a symbol's quotes chronologically and includes timestamp and price."""
    return struct(*QUOTE_ORDER)


def bar_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``bar_start``."""
    return Window.partitionBy("symbol").orderBy("bar_start")


def with_bar_start(quotes: DataFrame, bar_duration: timedelta = HOUR) -> DataFrame:
    """Filter to valid quotes and add ``bar_start``, the start of each quote's clock-aligned bar."""
    return filter_valid_quotes(quotes).withColumn(
        "bar_start", period_start("event_ts", bar_duration)
    )


def build_partial_bars(quotes: DataFrame, bar_duration: timedelta) -> DataFrame:
    """Aggregate quotes into mergeable bars that retain their first and last quote."""
    aggregates = {
        "bar_high": F.max("close_price"),
        "bar_low": F.min("close_price"),
        "bar_volume": F.sum("volume"),
        "quote_count": count("*"),
    }
    binned_quotes = with_bar_start(quotes, bar_duration)
    return _to_bars(
        aggregate_first_last(
            binned_quotes,
            _TIME_FIRST_KEY,
            QUOTE_ORDER,
            QUOTE_ORDER,
            aggregates,
            small_groups=bar_duration < HOUR,
        )
    )


def merge_bars(partial_bars: DataFrame) -> DataFrame:
    """Combine partial bars that have the same symbol and bar_start."""
    aggregates = {
        "first": F.min,
        "last": F.max,
        "bar_high": F.max,
        "bar_low": F.min,
        "bar_volume": F.sum,
        "quote_count": F.sum,
    }
    return _to_bars(
        partial_bars.groupBy(*_TIME_FIRST_KEY).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )
    )


def _to_bars(aggregated: DataFrame) -> DataFrame:
    prices = {
        "bar_open": col("first.close_price"),
        "bar_close": col("last.close_price"),
    }
    return aggregated.withColumns(prices).select(*BAR_KEY, *BAR_VALUES, *BAR_ENDPOINTS)


def ohlc_bars(quotes: DataFrame, bar_duration: timedelta = HOUR) -> DataFrame:
    """Compute open, high, low, close, volume and quote count per symbol and period."""
    return build_partial_bars(quotes, bar_duration).drop(*BAR_ENDPOINTS)


def sliding_bars(
    quotes: DataFrame, bar_duration: timedelta, step: timedelta
) -> DataFrame:
    """Compute sliding-window bars by merging partial bars of one ``step`` each, which avoids duplicating quotes."""
    if bar_duration % step:
        raise ValueError("The length of a sliding bar must be a multiple of its step.")
    window = F.window(
        "step_start", format_interval(bar_duration), format_interval(step)
    )
    step_bars = build_partial_bars(quotes, step).withColumnRenamed(
        "bar_start", "step_start"
    )
    return merge_bars(step_bars.withColumn("bar_start", window["start"])).select(
        "symbol",
        col("bar_start").alias("window_start"),
        (col("bar_start") + lit(bar_duration)).alias("window_end"),
        *BAR_VALUES,
    )


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Return the last price per symbol and clock hour."""
    bars = aggregate_first_last(
        with_bar_start(quotes), _TIME_FIRST_KEY, last=QUOTE_ORDER
    )
    return bars.select(*BAR_KEY, col("last.close_price").alias("bar_close"))


def log_return() -> Column:
    """Compute the log return since the symbol's previous bar, regardless of any time gap. Null for the first bar."""
    return log(col("bar_close") / lag("bar_close").over(bar_window()))


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """Compute the close and log return of each hourly bar."""
    return hourly_closes(quotes).withColumn("log_return", log_return())


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's daily close along with its close on the previous available date."""
    dated_quotes = filter_valid_quotes(quotes).withColumn(
        "trade_date", col("event_ts").cast("date")
    )
    closes = aggregate_first_last(
        dated_quotes, ["symbol", "trade_date"], last=QUOTE_ORDER
    ).select("symbol", "trade_date", col("last.close_price").alias("day_close"))
    prev_close = lag("day_close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return closes.withColumn("previous_close", prev_close)
