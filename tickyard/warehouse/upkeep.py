"""Tables derived from the quote table: deduplicated quotes, OHLC bars and the materialized daily summary."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from tickyard.functions.prices import finite_or_null
from tickyard.functions.times import HOUR, timestamp_literal
from tickyard.operators.bars import BAR_VALUES, ohlc_bars
from tickyard.schemas import QUOTES
from tickyard.sources.batches import MicroBatch
from tickyard.sources.layout import TableLayout
from tickyard.sources.versioned_table import VersionedTable
from tickyard.streaming import runner

QUOTE_DEDUP_KEY = ("symbol", "event_ts", "bar_date", "processed_at", "data_source")

UNIQUE_QUOTES_LAYOUT = TableLayout(
    {**QUOTES.warehouse_schema, "copies": "bigint", "event_date": "date"},
    partition_by=["event_date"],
    sort_by=["symbol", "event_ts"],
    cluster_by="symbol",
)
BARS_LAYOUT = TableLayout(
    {
        "symbol": "string",
        "bar_start": "timestamp_ntz",
        **BAR_VALUES,
        "bar_date": "date",
    },
    partition_by=["bar_date"],
    sort_by=["symbol", "bar_start"],
)
DAILY_SUMMARY_LAYOUT = TableLayout(
    {
        "symbol": "string",
        "trade_date": "date",
        **dict.fromkeys(["day_open", "day_high", "day_low", "day_close"], "double"),
        **dict.fromkeys(["total_volume", "data_points"], "bigint"),
        **dict.fromkeys(["first_loaded_at", "last_loaded_at"], "timestamp_ntz"),
    },
    partition_by=["trade_date"],
    sort_by=["symbol"],
)
_SUMMARY_AGGREGATIONS = {
    "day_open": F.min,
    "day_high": F.max,
    "day_low": F.min,
    "day_close": F.max,
    "total_volume": F.sum,
    "data_points": F.sum,
    "first_loaded_at": F.min,
    "last_loaded_at": F.max,
}


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the earliest-produced row for each quote, with its number of occurrences in ``copies``."""
    order_columns = [
        "kafka_timestamp",
        "kafka_partition",
        "kafka_offset",
        isnull("close_price"),
        "close_price",
        isnull("volume"),
        "volume",
    ]
    other_columns = [
        "loaded_at",
        "ingested_at",
        "open_price",
        "high_price",
        "low_price",
        "kafka_topic",
        "data_type",
    ]
    return (
        quotes.groupBy("processed_at", "symbol", "event_ts", "bar_date", "data_source")
        .agg(
            F.min(struct(*order_columns, *other_columns)).alias("kept"),
            count("*").alias("copies"),
        )
        .select(*QUOTE_DEDUP_KEY, "kept.*", "copies")
        .select(*QUOTES.warehouse_schema, "copies")
    )


def write_unique_quotes(quotes: DataFrame, path: str) -> VersionedTable:
    """Rebuild the deduplicated quote table."""
    table = VersionedTable(quotes.sparkSession, path, UNIQUE_QUOTES_LAYOUT)
    table.rebuild(
        deduplicate_quotes(quotes).withColumn(
            "event_date", coalesce(to_date("event_ts"), "bar_date")
        )
    )
    return table


def write_bars(
    quotes: DataFrame, path: str, bar_interval: timedelta = HOUR
) -> VersionedTable:
    """Rebuild the OHLC bar table from the given quotes."""
    table = VersionedTable(quotes.sparkSession, path, BARS_LAYOUT)
    table.rebuild(
        ohlc_bars(quotes, bar_interval).withColumn(
            "bar_date", col("bar_start").cast("date")
        )
    )
    return table


def refresh_daily_summary(
    quotes: DataFrame, path: str, source: str = "warehouse"
) -> VersionedTable:
    """Merge new files from a streaming read of the quote table into the daily summary, then stop.

    Progress is checkpointed per ``source`` and tracked by file rather than by row timestamp. Every row is therefore
    counted exactly once regardless of its event or load time, and the refresh is idempotent. Only the date
    partitions that receive new rows are rewritten.
    """
    table = VersionedTable(quotes.sparkSession, path, DAILY_SUMMARY_LAYOUT)
    partial_summaries = quotes.filter(col("data_type") == QUOTES.data_type).select(
        "symbol",
        col("event_ts").cast("date").alias("trade_date"),
        *(
            finite_or_null(col(f"{field}_price")).alias(f"day_{field}")
            for field in ("open", "high", "low", "close")
        ),
        col("volume").alias("total_volume"),
        lit(1).alias("data_points"),
        col("loaded_at").alias("first_loaded_at"),
        col("loaded_at").alias("last_loaded_at"),
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(_merge_daily_summaries(batch_df), _merge_daily_summaries, batch)

    runner.await_queries(
        runner.start(partial_summaries, upsert_batch, f"{path}/progress/{source}", None)
    )
    return table


def _merge_daily_summaries(parts: DataFrame) -> DataFrame:
    aggregations = (
        agg_func(name).alias(name) for name, agg_func in _SUMMARY_AGGREGATIONS.items()
    )
    return parts.groupBy("symbol", "trade_date").agg(*aggregations)


def classify_refresh_action(since: datetime) -> Column:
    """Classify a summary row as unchanged, inserted or updated by loads at or after ``since``."""
    cutoff = timestamp_literal(since)
    return (
        when(col("last_loaded_at") < cutoff, "unchanged")
        .when(col("first_loaded_at") >= cutoff, "inserted")
        .otherwise("updated")
    )
