"""Dashboard metrics and chart data, computed across all symbols."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from tickyard.functions.prices import (
    HIGH_PRICE,
    LOW_PRICE,
    finite_or_null,
    is_finite,
    percent_change,
)
from tickyard.functions.text_forms import to_double, to_timestamp
from tickyard.functions.times import micros_between
from tickyard.landing.inventory import is_committed_file
from tickyard.operators.bars import QUOTE_ORDER, filter_valid_quotes
from tickyard.operators.ends import aggregate_first_last
from tickyard.operators.lookup import join_lookup
from tickyard.operators.ordering import with_row_number
from tickyard.operators.parsing import with_columns_no_pushdown
from tickyard.operators.rules import with_band
from tickyard.schemas import QUOTES
from tickyard.warehouse.views import recent_cutoff_sql

# Red for high-price alerts, blue for low-price alerts, yellow for any other type.
ALERT_COLORS = {HIGH_PRICE: "#ff4d4d", LOW_PRICE: "#1f77b4"}
OTHER_ALERT_COLOR = "#ffe066"
CHART_BUCKETS = 200


def _build_price_tiles(
    points: DataFrame, group_keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    order_cols = ("point_ts", tiebreaker_col, "price")
    first_last = aggregate_first_last(
        points,
        group_keys,
        first=order_cols,
        last=order_cols,
        measures={"points": count("*")},
    )
    change_pct = coalesce(
        percent_change(col("last.price"), col("first.price")), lit(0.0)
    )
    return first_last.select(
        *group_keys,
        "points",
        col("first.point_ts").alias("start_ts"),
        col("first.price").alias("start_price"),
        col("last.point_ts").alias("current_ts"),
        col("last.price").alias("current_price"),
        change_pct.alias("change_pct"),
        when(change_pct > 0, "green")
        .when(change_pct < 0, "red")
        .otherwise("gray")
        .alias("color"),
    )


def _extract_file_price_points(raw_df: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp from committed files, parsing the available price column as ``price``."""
    price_col = "close_price" if "close_price" in raw_df.columns else "current_price"
    parsed_cols = {
        "point_ts": to_timestamp(col("event_ts")),
        "price": to_double(col(price_col)),
    }
    return with_columns_no_pushdown(
        raw_df.filter(is_committed_file()), parsed_cols
    ).dropna(subset="point_ts")


def build_file_chart(
    raw_df: DataFrame, file_path: str | None = None, symbol: str | None = None
) -> DataFrame:
    """Build line chart points per file and symbol from raw quotes or alerts.

    ``file_path`` and ``symbol`` are optional filters. Invalid prices become nulls, shown as gaps.
    """
    for col_name, filter_value in {"file_path": file_path, "symbol": symbol}.items():
        raw_df = (
            raw_df
            if filter_value is None
            else raw_df.filter(col(col_name) == filter_value)
        )
    points = _extract_file_price_points(raw_df).select(
        "raw_id", "file_path", "symbol", col("point_ts").alias("event_ts"), "price"
    )
    return with_row_number(
        points, ["file_path", "symbol"], ["event_ts", "raw_id"], "point_no"
    ).select("raw_id", "file_path", "symbol", "point_no", "event_ts", "price")


def build_file_tiles(raw_df: DataFrame) -> DataFrame:
    """Compute start price, current price, percent change and color per file and symbol from raw quotes or alerts."""
    return _build_price_tiles(
        _extract_file_price_points(raw_df).dropna(subset="price"),
        ["symbol", "file_path"],
        "raw_id",
    ).select(
        "file_path",
        "symbol",
        "points",
        "start_price",
        "current_price",
        "change_pct",
        "color",
    )


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter(
        col("symbol").isNotNull()
        & col("event_ts").isNotNull()
        & is_finite(col("close_price"))
    )


def build_symbol_tiles(quotes: DataFrame) -> DataFrame:
    """Compute start price, current price, percent change and color over each symbol's full history."""
    points = _filter_valid_quotes(quotes).withColumnsRenamed(
        {"event_ts": "point_ts", "close_price": "price"}
    )
    return _build_price_tiles(points, ["symbol"], "kafka_offset").drop("points")


def alert_feed(raw_alerts: DataFrame) -> DataFrame:
    """Return unparsed alerts from committed files, numbered per file and symbol and colored by type."""
    display_cols = ["alert_type", "current_price", "threshold", "event_ts"]
    committed_alerts = raw_alerts.filter(is_committed_file()).select(
        "raw_id", "file_path", "symbol", *display_cols
    )
    color_exprs = (
        when(col("alert_type") == alert_type, color)
        for alert_type, color in ALERT_COLORS.items()
    )
    return with_row_number(
        committed_alerts, ["file_path", "symbol"], ["raw_id"], "feed_position"
    ).select(
        "raw_id",
        "file_path",
        "symbol",
        "feed_position",
        *display_cols,
        coalesce(*color_exprs, lit(OTHER_ALERT_COLOR)).alias("color"),
    )


def build_price_series(quotes: DataFrame, symbol: str) -> DataFrame:
    """Build one symbol's line chart points, numbered in time order. Non-finite prices become nulls, shown as gaps."""
    points = quotes.filter(
        (col("symbol") == symbol) & col("event_ts").isNotNull()
    ).select(
        "event_ts", "kafka_offset", finite_or_null(col("close_price")).alias("price")
    )
    return with_row_number(points, [], points.columns, "point_no").select(
        "point_no", "event_ts", "price"
    )


def downsample(quotes: DataFrame, num_buckets: int = CHART_BUCKETS) -> DataFrame:
    """Split each symbol's history into equal-width time buckets and keep the min and max price of each."""
    valid_quotes = filter_valid_quotes(quotes)
    time_spans = valid_quotes.groupBy("symbol").agg(
        F.min("event_ts").alias("first_ts"),
        (micros_between(F.min("event_ts"), F.max("event_ts")) + 1).alias("span"),
    )
    # Fall back to decimals when an outlier timestamp makes the 64-bit multiplication overflow.
    bucket = expr(
        f"coalesce(try_multiply(elapsed, {num_buckets}) DIV span, CAST(elapsed AS decimal(20)) * {num_buckets} DIV span)"
    )
    elapsed = micros_between(col("first_ts"), col("event_ts"))
    points = join_lookup(valid_quotes, time_spans, ["symbol"]).withColumn(
        "elapsed", elapsed
    )
    extremes = aggregate_first_last(
        points.withColumns(
            {"bucket": bucket.cast("int"), "earliness": -col("elapsed")}
        ),
        ["symbol", "bucket"],
        first=["close_price", "event_ts"],
        last=["close_price", "earliness", "event_ts"],
        measures={"points": count("*")},
    )
    return extremes.selectExpr(
        "symbol",
        "bucket",
        "points",
        "first.close_price AS min_price",
        "first.event_ts AS min_ts",
        "last.close_price AS max_price",
        "last.event_ts AS max_ts",
    )


def market_overview(
    quotes: DataFrame,
    alerts: DataFrame,
    rules: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each symbol's latest price, that day's high and low, recent alert count and alert band state."""
    dated_quotes = _filter_valid_quotes(
        quotes.filter(col("data_type") == QUOTES.data_type)
    ).withColumn("date", to_date("event_ts"))
    measures = {
        "day_high": F.max(finite_or_null(col("high_price"))),
        "day_low": F.min(finite_or_null(col("low_price"))),
        "data_points": count("*"),
    }
    daily_stats = aggregate_first_last(
        dated_quotes, ["symbol", "date"], last=QUOTE_ORDER, measures=measures
    )
    latest_day_stats = daily_stats.groupBy("symbol").agg(
        F.max(struct("last", *measures)).alias("day")
    )
    recent_alert_stats = (
        alerts.filter(col("event_ts") >= expr(recent_cutoff_sql(as_of)))
        .groupBy("symbol")
        .agg(count("*").alias("alert_count"), F.max("event_ts").alias("last_alert_ts"))
    )
    overview = latest_day_stats.join(recent_alert_stats, "symbol", "left").select(
        "symbol",
        "day.last.event_ts",
        col("day.last.close_price").alias("current_price"),
        *(f"day.{name}" for name in measures),
        coalesce("alert_count", lit(0)).alias("alert_count"),
        "last_alert_ts",
    )
    return with_band(overview, rules, "current_price", "left").select(
        *overview.columns, "band_state"
    )


def build_symbol_directory(quotes: DataFrame, alerts: DataFrame) -> DataFrame:
    """List distinct symbols for the symbol picker in code point order, flagging whether each has quotes or alerts."""
    symbol_occurrences = quotes.select("symbol", lit(True).alias("is_quote")).union(
        alerts.select("symbol", lit(False))
    )
    symbols = (
        symbol_occurrences.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            bool_or("is_quote").alias("has_quotes"),
            bool_or(~col("is_quote")).alias("has_alerts"),
        )
    )
    return with_row_number(symbols, [], ["symbol"], "list_position").select(
        "symbol", "list_position", "has_quotes", "has_alerts"
    )
