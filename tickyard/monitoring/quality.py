"""Data quality checks for stored quotes: validity, freshness, completeness and availability."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    getbit,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tickyard.functions.market_hours import (
    MARKET_CLOSE,
    MARKET_OPEN,
    TRADING_HOURS,
    is_session_time,
    is_weekday,
)
from tickyard.functions.offsets import (
    count_distinct_offsets,
    aggregate_offset_bitmap,
    offset_word_index,
)
from tickyard.functions.prices import finite_or_null
from tickyard.functions.times import (
    HOUR,
    SECOND,
    timestamp_or_now,
    period_start,
    seconds_between,
)
from tickyard.operators.bars import filter_valid_quotes
from tickyard.operators.lookup import join_lookup
from tickyard.schemas import PRICE_COLUMNS, TOPIC_PARTITION
from tickyard.session import materialize

AVAILABILITY_TARGET = 0.999
# Shorter gaps are normal intervals between polls.
MIN_OUTAGE = timedelta(minutes=5)


def count_rule_failures(quotes: DataFrame) -> DataFrame:
    """Count the quotes that fail each quality rule in a single scan, returning one row per rule."""
    prices = [finite_or_null(col(name)) for name in PRICE_COLUMNS]
    _, high, low, close = prices
    rules = {
        "missing_symbol": coalesce("symbol", lit("")) == "",
        "missing_time": col("event_ts").isNull() & col("bar_date").isNull(),
        "missing_close": close.isNull(),
        "nonpositive_price": least(*prices) <= 0,
        "low_above_high": low > high,
        "close_outside_range": (close < low) | (close > high),
        "negative_volume": col("volume") < 0,
    }
    counts = {name: count_if(condition) for name, condition in rules.items()} | {
        "total_rows": F.count("*")
    }
    totals = (
        quotes.groupBy(*TOPIC_PARTITION, offset_word_index())
        .agg(
            aggregate_offset_bitmap().alias("bits"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("total_rows") - count_distinct_offsets("bits")).alias(
                "repeated_message"
            ),
        )
        .fillna(0)
    )
    return totals.unpivot(
        "total_rows", [*rules, "repeated_message"], "rule_name", "failed_rows"
    ).select(
        "rule_name",
        "failed_rows",
        "total_rows",
        try_divide("failed_rows", "total_rows").alias("failure_rate"),
    )


def freshness(quotes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each symbol's latest quote age at ``as_of``, longest gap between quotes and ingestion lag.

    The longest gap usually crosses an hour boundary, so it can be derived from each hour's first and last quote.
    Individual quotes are only sorted for hours whose time span could contain a longer gap.
    """
    event_ts = col("event_ts")
    symbol_window = Window.partitionBy("symbol")
    quotes_with_lag = quotes.filter(col("symbol").isNotNull()).withColumns(
        {
            "hour": period_start(event_ts, HOUR),
            "lag": seconds_between(event_ts, col("ingested_at")),
        }
    )
    hourly_stats = materialize(
        quotes_with_lag.groupBy("symbol", "hour")
        .agg(
            F.min(event_ts).alias("first"),
            F.max(event_ts).alias("last"),
            F.count("*").alias("quotes"),
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
        )
        .withColumn(
            "gap",
            seconds_between(
                lag("last").over(symbol_window.orderBy("hour")), col("first")
            ),
        )
        .withColumn(
            "longest_between", coalesce(F.max("gap").over(symbol_window), lit(0.0))
        )
    )
    candidate_hours = hourly_stats.filter(
        seconds_between(col("first"), col("last")) > col("longest_between")
    )
    hour_window = Window.partitionBy("symbol", "hour").orderBy(event_ts)
    intra_hour_gaps = (
        join_lookup(
            quotes_with_lag,
            candidate_hours.select("symbol", "hour"),
            ["symbol", "hour"],
        )
        .select("symbol", "hour", event_ts)
        .distinct()
        .select(
            "symbol",
            seconds_between(lag(event_ts).over(hour_window), event_ts).alias("gap"),
        )
    )
    return (
        hourly_stats.unionByName(intra_hour_gaps, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.max("last").alias("last_event_ts"),
            seconds_between(F.max("last"), timestamp_or_now(as_of)).alias(
                "age_seconds"
            ),
            F.max("gap").alias("longest_gap_seconds"),
            (F.sum("total_lag") / F.sum("quotes")).alias("mean_lag_seconds"),
            F.max("max_lag").alias("max_lag_seconds"),
        )
    )


def completeness(
    quotes: DataFrame, days: Sequence[date], hours: Sequence[int] = TRADING_HOURS
) -> DataFrame:
    """Report which of the expected ``hours`` have a valid quote, for each symbol and each date in ``days``."""
    coverage_by_symbol = (
        filter_valid_quotes(quotes)
        .groupBy("symbol", col("event_ts").cast("date").alias("day"))
        .agg(expr("bit_or(shiftleft(1, hour(event_ts)))").alias("hours"))
        .groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct("day", "hours"))).alias("hours_of_day")
        )
    )
    hour_bitmask = coalesce(try_element_at("hours_of_day", "trade_date"), lit(0))
    covered_count = bit_count(
        col("quoted").bitwiseAND(sum(1 << hour for hour in hours))
    ).cast("bigint")
    missing_hours = (
        when(getbit("quoted", lit(hour)) == 0, str(hour)) for hour in hours
    )
    return (
        coverage_by_symbol.withColumn(
            "trade_date", explode(lit(list(days)).cast("array<date>"))
        )
        .withColumn("quoted", hour_bitmask)
        .select(
            "symbol",
            "trade_date",
            covered_count.alias("covered_hours"),
            concat_ws(",", *missing_hours).alias("missing_hours"),
            (covered_count / len(hours)).alias("completeness"),
        )
    )


def availability(
    quotes: DataFrame,
    start: date | None = None,
    end: date | None = None,
    holidays: Collection[date] = (),
    min_outage: timedelta = MIN_OUTAGE,
    target: float = AVAILABILITY_TARGET,
) -> DataFrame:
    """Compute overall feed uptime per trading session, by default from the first to the last quote date.

    An outage is a gap of at least ``min_outage`` with no valid quote for any symbol, including gaps that start
    at the market open or end at the close.
    """
    event_ts = col("event_ts")
    trade_date = col("trade_date")
    # An outage cannot fit inside a ``min_outage`` period, so only each period's first and last quote are needed.
    periods = materialize(
        filter_valid_quotes(quotes)
        .withColumn("period", period_start(event_ts, min_outage))
        .groupBy(
            event_ts.cast("date").alias("trade_date"),
            is_session_time(event_ts).alias("in_session"),
            "period",
        )
        .agg(F.min(event_ts).alias("first"), F.max(event_ts).alias("last"))
    )
    date_range = periods.agg(
        coalesce(lit(start), F.min(trade_date)), coalesce(lit(end), F.max(trade_date))
    ).toDF("start", "end")
    days = date_range.filter("start <= end").select(
        explode(sequence("start", "end")).alias("trade_date")
    )
    open_close_ts = array(
        *(
            trade_date.cast("timestamp_ntz") + lit(offset)
            for offset in (MARKET_OPEN, MARKET_CLOSE)
        )
    )
    session_boundaries = days.filter(
        is_weekday(trade_date) & ~trade_date.isin(list(holidays))
    ).select(trade_date, explode(open_close_ts).alias("first"))
    gap_seconds = seconds_between(
        lag("last").over(Window.partitionBy(trade_date).orderBy("first", "last")),
        col("first"),
    )
    return (
        session_boundaries.withColumns({"last": col("first"), "is_mark": lit(True)})
        .unionByName(periods.filter("in_session"), allowMissingColumns=True)
        .withColumn(
            "outage",
            when(gap_seconds >= min_outage / SECOND, gap_seconds).otherwise(0.0),
        )
        .groupBy(trade_date)
        .agg(
            bool_or("is_mark").alias("is_trading_day"),
            count_if(col("outage") > 0).alias("outages"),
            F.sum("outage").alias("outage_seconds"),
            F.max("outage").alias("longest_outage_seconds"),
        )
        .filter("is_trading_day")
        .drop("is_trading_day")
        .withColumn(
            "availability",
            1 - col("outage_seconds") / ((MARKET_CLOSE - MARKET_OPEN) / SECOND),
        )
        .withColumn("meets_target", col("availability") >= target)
    )
