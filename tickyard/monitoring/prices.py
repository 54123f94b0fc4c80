"""Price quality checks: spikes, stale prices and reconciliation of live prices with the official close."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lead,
    lit,
    size,
    sort_array,
    to_date,
    when,
)

from tickyard.functions.market_hours import is_session_time
from tickyard.functions.prices import (
    is_tradable,
    percent_change,
    rounded_percent_change,
)
from tickyard.functions.times import MILLISECOND, from_epoch
from tickyard.operators.bars import (
    BAR_KEY,
    QUOTE_ORDER,
    bar_window,
    ohlc_bars,
    quote_order,
    with_bar_start,
)
from tickyard.operators.ends import aggregate_first_last
from tickyard.operators.lookup import join_lookup
from tickyard.operators.ordering import with_neighbourhood
from tickyard.session import materialize

# Upper bound on the rounding error of a percentage.
_ROUNDING_MARGIN = 0.01


def official_close_check(quotes: DataFrame) -> DataFrame:
    """Compare each official daily close with the last live price of the same day."""
    is_bar = col("is_bar")
    event_ts = col("event_ts")
    valid_quotes = (
        quotes.filter(col("symbol").isNotNull() & is_tradable(col("close_price")))
        .withColumns(
            {
                "is_bar": col("bar_date").isNotNull(),
                "day": coalesce("bar_date", event_ts.cast("date")),
            }
        )
        .withColumn(
            "event_ts",
            when(is_bar, from_epoch(col("kafka_timestamp"), MILLISECOND)).otherwise(
                event_ts
            ),
        )
    )
    return (
        aggregate_first_last(
            valid_quotes, ["symbol", "day", "is_bar"], last=QUOTE_ORDER
        )
        .groupBy("symbol", "day")
        .agg(
            F.max(when(is_bar, col("last.close_price"))).alias("official_close"),
            F.max(when(~is_bar, col("last"))).alias("live"),
        )
        .filter(col("official_close").isNotNull())
        .select(
            "symbol",
            col("day").alias("bar_date"),
            "official_close",
            col("live.event_ts").alias("live_ts"),
            col("live.close_price").alias("live_close"),
            percent_change(col("live.close_price"), col("official_close")).alias(
                "difference_pct"
            ),
        )
    )


def price_spikes(
    quotes: DataFrame, window_radius: int = 5, threshold_pct: float = 8
) -> DataFrame:
    """Find quotes that deviate from the centred rolling median by more than ``threshold_pct``.

    The window covers the quote and ``window_radius`` quotes on either side. The median lies between the window's
    minimum and maximum, so a narrow price range cannot contain a spike. Hourly bars are used to prune such
    periods, and only the remaining quotes are shuffled and sorted.
    """
    price = col("close_price")
    prices = col("prices")
    min_range_pct = threshold_pct - _ROUNDING_MARGIN
    ticks = with_bar_start(quotes).select(*BAR_KEY, *QUOTE_ORDER)
    candidate_hours = _find_spike_candidate_hours(ticks, window_radius, min_range_pct)
    candidates = materialize(
        join_lookup(ticks, candidate_hours, BAR_KEY).drop("bar_start")
    )
    range_pct = percent_change(array_max("neighbourhood"), array_min("neighbourhood"))
    median_idx = (size(prices) - 1) / 2
    median = (prices[floor(median_idx)] + prices[ceil(median_idx)]) / 2
    return (
        with_neighbourhood(
            candidates, ["symbol"], QUOTE_ORDER, "close_price", window_radius
        )
        .filter(col("is_turbulent") & (range_pct > min_range_pct))
        .withColumn("prices", sort_array(array_compact("neighbourhood")))
        .select("symbol", *QUOTE_ORDER, median.alias("local_median"))
        .withColumn("deviation_pct", rounded_percent_change(price, col("local_median")))
        .filter(F.abs("deviation_pct") > threshold_pct)
    )


def _find_spike_candidate_hours(
    ticks: DataFrame, window_radius: int, min_range_pct: float
) -> DataFrame:
    """Find the hours that may contain a spike or its neighbouring quotes.

    Every bar has at least one quote, so ``window_radius`` bars cover at least that many quotes.
    """
    window = bar_window().rowsBetween(-window_radius, window_radius)
    range_pct = percent_change(
        F.max("bar_high").over(window), F.min("bar_low").over(window)
    )
    return (
        ticks.groupBy(*BAR_KEY)
        .agg(
            F.max("close_price").alias("bar_high"),
            F.min("close_price").alias("bar_low"),
        )
        .select(*BAR_KEY, (range_pct > min_range_pct).alias("is_turbulent"))
        .withColumn("is_needed", bool_or("is_turbulent").over(window))
        .filter("is_needed")
        .drop("is_needed")
    )


def find_stale_runs(
    quotes: DataFrame,
    min_duration: timedelta = timedelta(minutes=15),
    min_timestamps: int = 3,
) -> DataFrame:
    """Find periods within a trading session in which a symbol's price did not change.

    The session is split into bars of half ``min_duration``. Any qualifying run fully covers at least one bar,
    which must be flat or empty. Individual quotes are only examined around those bars, to find the run boundaries.
    """
    event_ts = col("event_ts")
    price = col("close_price")
    bar_duration = min_duration / 2
    session_quotes = quotes.filter(is_session_time(event_ts))
    ticks = with_bar_start(session_quotes, bar_duration).select(*BAR_KEY, *QUOTE_ORDER)
    candidates = materialize(
        join_lookup(
            ticks,
            _find_stale_candidate_bars(
                ohlc_bars(session_quotes, bar_duration), bar_duration
            ),
            BAR_KEY,
        )
    )
    run_boundaries = candidates.groupBy(*BAR_KEY).agg(
        F.min(when(price != col("bar_open"), quote_order())).alias("opening_ends"),
        F.max(when(price != col("bar_close"), quote_order())).alias("closing_starts"),
    )
    in_opening_run = col("opening_ends").isNull() | (
        quote_order() < col("opening_ends")
    )
    return (
        join_lookup(candidates, run_boundaries, BAR_KEY)
        .filter(in_opening_run | (quote_order() > col("closing_starts")))
        .groupBy(
            "symbol",
            (col("opening_run") + when(in_opening_run, 0).otherwise(1)).alias("run"),
        )
        .agg(
            F.min(event_ts).alias("run_start"),
            F.max(event_ts).alias("run_end"),
            F.max(price).alias("price"),
            count("*").alias("quote_count"),
            count_distinct(event_ts).alias("times"),
        )
        .filter(
            (col("times") >= min_timestamps)
            & (col("run_end") - col("run_start") >= lit(min_duration))
        )
        .drop("run", "times")
    )


def _find_stale_candidate_bars(bars: DataFrame, bar_duration: timedelta) -> DataFrame:
    """Find the bars that may overlap a stale run, each with the ID of its opening run.

    If the price changes within a bar, its closing run has the next ID.
    """

    def lag(column: Column) -> Column:
        return F.lag(column).over(bar_window())

    bar_start = col("bar_start")
    is_flat = col("bar_high") == col("bar_low")
    continues_run = (col("bar_open") == lag(col("bar_close"))) & (
        to_date(bar_start) == to_date(lag(bar_start))
    )
    may_be_stale = (
        is_flat | lag(is_flat) | (bar_start > lag(bar_start) + lit(bar_duration))
    )
    new_run_count = when(lag(is_flat), 0).otherwise(1) + when(
        continues_run, 0
    ).otherwise(1)
    return (
        bars.withColumns(
            {"is_linked": continues_run & may_be_stale, "new_runs": new_run_count}
        )
        .withColumn("opening_run", F.sum("new_runs").over(bar_window()))
        .withColumn(
            "is_needed", col("is_linked") | lead("is_linked").over(bar_window())
        )
        .filter("is_needed")
        .select(*BAR_KEY, "bar_open", "bar_close", "opening_run")
    )
