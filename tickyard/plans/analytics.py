"""Named queries for trends, risk and portfolios."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickyard.analytics import portfolios, risk, trends
from tickyard.functions.times import HOUR
from tickyard.operators.bars import sliding_bars
from tickyard.plans.parameters import FAST_BARS, FIRST_DAY, LAST_DAY, SLOW_BARS
from tickyard.sources.tables import read_table


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_quotes")


def ohlc_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC bars over one-hour windows that slide every 15 minutes."""
    return sliding_bars(_read_quotes(spark, data_dir), HOUR, timedelta(minutes=15))


def hourly_price_grid(
    spark: SparkSession, data_dir: str, *, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Resample all symbols to a complete hourly grid, forward-filling missing prices."""
    first_hour = datetime.combine(start, time(0))
    last_hour = datetime.combine(end, time(23))
    return trends.forward_fill_hourly_prices(
        _read_quotes(spark, data_dir), first_hour, last_hour
    )


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume-weighted average price and turnover per symbol and day."""
    return trends.daily_vwap(_read_quotes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return trends.rank_top_movers(_read_quotes(spark, data_dir))


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar and 20-bar moving averages of hourly closes, and their crossovers."""
    return trends.compute_moving_averages(_read_quotes(spark, data_dir))


def trend_signal_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    fast_bars: Collection[int] = FAST_BARS,
    slow_bars: Collection[int] = SLOW_BARS,
) -> DataFrame:
    """Backtest trend following against buy-and-hold for each symbol over a grid of moving average lengths."""
    return trends.backtest_trends(_read_quotes(spark, data_dir), fast_bars, slow_bars)


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility over each symbol's full history."""
    return trends.compute_exponential_trend(_read_quotes(spark, data_dir))


def return_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative return and drawdown per symbol and hour."""
    return trends.compute_drawdowns(_read_quotes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of hourly log returns over a rolling 24-bar window."""
    return risk.rolling_volatility(_read_quotes(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns, with one row per symbol pair."""
    return risk.compute_return_correlation(_read_quotes(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols that are linked by correlated returns, directly or transitively."""
    return risk.find_correlation_clusters(_read_quotes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the overall market."""
    return risk.market_beta(_read_quotes(spark, data_dir))


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and value of each watchlist as an equal-weighted portfolio."""
    return portfolios.compute_performance(
        read_table(spark, data_dir, "watchlists"), _read_quotes(spark, data_dir)
    )


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall for each watchlist."""
    return portfolios.compute_value_at_risk(
        read_table(spark, data_dir, "watchlists"), _read_quotes(spark, data_dir)
    )
