"""Performance and trend analysis on hourly and daily closes."""

from collections.abc import Collection
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from tickyard.functions.prices import rounded_percent_change
from tickyard.functions.times import HOUR, timestamp_literal
from tickyard.operators.bars import (
    bar_window,
    daily_closes,
    hourly_closes,
    hourly_returns,
    filter_valid_quotes,
)
from tickyard.operators.smoothing import with_exponential_average

# Relative tolerance for comparing moving averages, so floating-point error does not trigger a crossover.
_TREND_TOLERANCE = 1e-9


def forward_fill_hourly_prices(
    quotes: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Forward-fill closes to every hour in the range, starting no earlier than each symbol's first bar."""
    step = lit(HOUR)
    fill_ranges = hourly_closes(quotes).withColumns(
        {
            "first": greatest("bar_start", timestamp_literal(first_hour)),
            "last": least(
                lead("bar_start").over(bar_window()) - step,
                timestamp_literal(last_hour),
            ),
        }
    )
    return (
        fill_ranges.filter("first <= last")
        .select(
            "symbol",
            explode(sequence("first", "last", step)).alias("grid_hour"),
            col("bar_close").alias("price"),
            col("bar_start").alias("price_hour"),
        )
        .withColumn("carried", col("price_hour") < col("grid_hour"))
    )


def daily_vwap(quotes: DataFrame) -> DataFrame:
    """Compute the volume-weighted average price (VWAP), turnover and mean price per symbol and day."""
    traded_volume = when(col("volume") > 0, col("volume"))
    return (
        filter_valid_quotes(quotes)
        .groupBy("symbol", col("event_ts").cast("date").alias("trade_date"))
        .agg(
            count("*").alias("quote_count"),
            avg("close_price").alias("mean_price"),
            F.sum(traded_volume).alias("total_volume"),
            F.sum(traded_volume * col("close_price")).alias("turnover"),
        )
        .withColumn("vwap", col("turnover") / col("total_volume"))
    )


def rank_top_movers(quotes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by percent change from the previous daily close."""
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    return (
        daily_closes(quotes)
        .withColumn(
            "change_pct",
            rounded_percent_change(col("day_close"), col("previous_close")),
        )
        .filter(col("change_pct") != 0)
        .withColumn("side", when(col("change_pct") > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= top_n)
        .select(
            "trade_date",
            "side",
            "mover_rank",
            "symbol",
            "previous_close",
            "day_close",
            "change_pct",
        )
    )


def _moving_average(period: int) -> Column:
    mean = avg("bar_close").over(bar_window().rowsBetween(1 - period, 0))
    return when(row_number().over(bar_window()) >= period, mean)


def _is_uptrend(fast: int, slow: int) -> Column:
    return col(f"ma_{fast}") - col(f"ma_{slow}") > col(f"ma_{slow}") * _TREND_TOLERANCE


def compute_moving_averages(
    quotes: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Compute fast and slow moving averages of hourly closes and flag their crossovers."""
    uptrend = col("uptrend")
    is_crossover = uptrend != lag(uptrend).over(bar_window())
    return (
        hourly_closes(quotes)
        .withColumns(
            {f"ma_{period}": _moving_average(period) for period in (fast, slow)}
        )
        .withColumn("uptrend", _is_uptrend(fast, slow))
        .withColumn(
            "crossover", when(is_crossover, when(uptrend, "up").otherwise("down"))
        )
    )


def backtest_trends(
    quotes: DataFrame, fast_bars: Collection[int], slow_bars: Collection[int]
) -> DataFrame:
    """Backtest a moving average crossover strategy for each symbol and pair of fast and slow periods.

    The strategy starts with a value of 1 and is invested during each hourly bar that follows an uptrend signal.
    Each moving average is computed once and reused across pairs, and the bars stay partitioned by symbol.
    """
    periods = {*fast_bars, *slow_bars}
    if not fast_bars or not slow_bars or min(periods) < 1:
        raise ValueError(
            "A backtest needs a fast and a slow length, of at least one bar each."
        )
    signals = (
        struct(
            lit(fast).alias("fast_bars"),
            lit(slow).alias("slow_bars"),
            _is_uptrend(fast, slow).alias("up"),
        )
        for fast, slow in product(set(fast_bars), set(slow_bars))
    )
    strategy_keys = ["symbol", "fast_bars", "slow_bars"]
    window = Window.partitionBy(*strategy_keys).orderBy("bar_start")
    is_invested, was_invested = (
        coalesce(lag("up", offset).over(window), lit(False)) for offset in (1, 2)
    )
    return (
        hourly_returns(quotes)
        .withColumns({f"ma_{period}": _moving_average(period) for period in periods})
        .select(
            "symbol", "bar_start", "bar_close", "log_return", inline(array(*signals))
        )
        .withColumns({"invested": is_invested, "enters": is_invested & ~was_invested})
        .withColumn(
            "log_value",
            F.sum(when(col("invested"), col("log_return")).otherwise(0.0)).over(window),
        )
        .withColumn("below_peak", col("log_value") - F.max("log_value").over(window))
        .groupBy(*strategy_keys)
        .agg(
            count_if("invested").alias("invested_bars"),
            count_if("enters").alias("trades"),
            exp(max_by("log_value", "bar_start")).alias("final_value"),
            exp(F.min("below_peak")).alias("worst_peak_ratio"),
            (max_by("bar_close", "bar_start") / min_by("bar_close", "bar_start")).alias(
                "hold_value"
            ),
        )
    )


def compute_exponential_trend(
    quotes: DataFrame, spans: tuple[int, ...] = (12, 26), variance_decay: float = 0.94
) -> DataFrame:
    """Compute exponential moving averages of hourly closes and exponentially weighted volatility."""
    bars = hourly_returns(quotes).withColumn(
        "bar_no", row_number().over(bar_window()) - 1
    )
    bar_no = col("bar_no")
    for span in spans:
        bars = with_exponential_average(
            bars, ["symbol"], bar_no, col("bar_close"), 2 / (span + 1), f"ema_{span}"
        )
    squared_return = col("log_return") * col("log_return")
    bars = with_exponential_average(
        bars, ["symbol"], bar_no - 1, squared_return, 1 - variance_decay, "variance"
    )
    return bars.withColumn("ewma_volatility", sqrt("variance")).drop(
        "log_return", "bar_no", "variance"
    )


def compute_drawdowns(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative return and drawdown from its running peak per hourly close, as fractions."""
    expanding_window = bar_window().rowsBetween(Window.unboundedPreceding, 0)
    close = col("bar_close")
    return (
        hourly_closes(quotes)
        .withColumns(
            {
                "cumulative_return": close / first(close).over(expanding_window) - 1,
                "running_peak": F.max(close).over(expanding_window),
            }
        )
        .withColumn("drawdown", close / col("running_peak") - 1)
        .withColumn("max_drawdown", F.min("drawdown").over(expanding_window))
    )
