"""Named queries for the warehouse loader, views and derived tables."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from tickyard.deployment import Deployment
from tickyard.functions.times import timestamp_literal
from tickyard.plans.parameters import (
    AS_OF,
    BACKFILL_END,
    BACKFILL_START,
    BARS_SPLIT,
    RESTORE_POINT,
    SUMMARY_SPLIT,
)
from tickyard.schemas import ALERTS, FEEDS, MESSAGE_ID, QUOTES, Feed
from tickyard.session import scratch_folder, run_concurrently
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.tables import (
    read_raw_tables,
    read_table,
    read_warehouse_tables,
    stream_table,
    union_labelled,
)
from tickyard.streaming.ingest import start_loading
from tickyard.streaming.runner import await_queries
from tickyard.warehouse import daily_bars, loads, restore, upkeep, views
from tickyard.warehouse.store import Warehouse


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.create()
    return warehouse


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark)
    loads.load(warehouse, feed, read_table(spark, data_dir, feed.raw_table))
    return warehouse.table(feed).read().select("raw_id", *feed.typed_schema)


def latest_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote and its price change from the day's open."""
    return views.latest_prices(read_table(spark, data_dir, "stock_quotes"))


def daily_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price range, volume, quote count and price change per symbol and day."""
    return views.build_daily_summary(read_table(spark, data_dir, "stock_quotes"))


def recent_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return alerts from the last seven days with their deviation from the threshold, newest first."""
    return views.recent_alerts(read_table(spark, data_dir, "stock_alerts"), as_of)


def warehouse_setup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Create the two tables and three views in a new database, load the data and return row counts."""
    warehouse = Warehouse(
        spark, scratch_folder(spark, "warehouse"), database=f"market_{uuid.uuid4().hex}"
    )
    warehouse.create(as_of)
    tables = zip(FEEDS, read_warehouse_tables(spark, data_dir))
    run_concurrently(
        spark, (partial(warehouse.import_files, feed, df) for feed, df in tables)
    )
    return warehouse.row_counts()


def warehouse_quote_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw quotes into the typed table, quarantining invalid rows, and return the table."""
    return _load_feed(spark, data_dir, QUOTES)


def warehouse_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw alerts into the typed table, quarantining invalid rows, and return the table."""
    return _load_feed(spark, data_dir, ALERTS)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail validation and return one row per invalid field."""
    warehouse = _create_scratch_warehouse(spark)
    raw_tables = zip(FEEDS, read_raw_tables(spark, data_dir))
    run_concurrently(
        spark,
        (
            partial(loads.set_aside, warehouse, feed, raw_df)
            for feed, raw_df in raw_tables
        ),
    )
    rejected_df = union_labelled(
        "raw_table",
        {feed.raw_table: warehouse.quarantine(feed).read() for feed in FEEDS},
    )
    return rejected_df.select("raw_table", "raw_id", inline("faults"))


def warehouse_quote_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw quotes into a copy of the quote table and return the merge action for each message."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.import_files(QUOTES, read_table(spark, data_dir, QUOTES.table))
    merged_df = loads.merge_quotes(
        warehouse, read_table(spark, data_dir, QUOTES.raw_table)
    )
    return merged_df.select(
        *MESSAGE_ID, "action", "raw_id", "symbol", "event_ts", "close_price"
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill both tables for a date range and return a per-day report."""

    def read_date_range(feed: Feed, days: Sequence[date]) -> DataFrame:
        return read_table(spark, data_dir, feed.raw_table).filter(
            col("folder_date").between(days[0], days[-1])
        )

    return loads.backfill(_create_scratch_warehouse(spark), read_date_range, start, end)


def scheduled_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds from a raw zone into the warehouse in several micro-batches and summarize the result."""
    raw_zone = RawZone(spark, scratch_folder(spark, "raw"))
    warehouse = _create_scratch_warehouse(spark)
    for feed in FEEDS:
        raw_zone.import_rows(feed, read_table(spark, data_dir, feed.raw_table))
    files_per_trigger = raw_zone.files(QUOTES).count() // 2 + 1
    await_queries(
        start_loading(
            raw_zone,
            warehouse,
            scratch_folder(spark, "checkpoint"),
            None,
            files_per_trigger,
        )
    )
    loaded_df = union_labelled(
        "target", {feed.name: warehouse.table(feed).read() for feed in FEEDS}
    )
    return loaded_df.groupBy(
        "target", "symbol", col("event_ts").cast("date").alias("trade_date")
    ).agg(
        count("*").alias("loaded_rows"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def warehouse_disaster_recovery(
    spark: SparkSession, data_dir: str, *, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Rebuild the quote table from a restore point, the raw zone and the Kafka log. Return each message's source."""
    source_dfs = (
        read_table(spark, data_dir, name)
        for name in (QUOTES.table, QUOTES.raw_table, "topic_records")
    )
    return restore.rebuild_quotes(
        _create_scratch_warehouse(spark), *source_dfs, restore_point
    )


def polls_to_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from provider responses to the warehouse and return each symbol's latest price."""
    deployment = Deployment(spark, scratch_folder(spark, "deployment"))
    deployment.run(
        read_table(spark, data_dir, "quote_responses"),
        read_table(spark, data_dir, "alert_thresholds"),
    )
    return deployment.latest_prices()


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated quotes and return them with their occurrence counts."""
    table = upkeep.write_unique_quotes(
        read_table(spark, data_dir, "stock_quotes"), scratch_folder(spark, "unique")
    )
    return table.read().select(
        *upkeep.QUOTE_DEDUP_KEY,
        "close_price",
        "volume",
        "kafka_partition",
        "kafka_offset",
        "copies",
    )


def ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly OHLCV bars partitioned by date and return them."""
    table = upkeep.write_bars(
        read_table(spark, data_dir, "stock_quotes"),
        scratch_folder(spark, "hourly-bars"),
    )
    return table.read().drop("bar_date")


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, *, split_at: datetime = SUMMARY_SPLIT
) -> DataFrame:
    """Build the daily summary from earlier loads, merge in later ones and label each row with its refresh action."""
    quotes_df = stream_table(spark, data_dir, "stock_quotes")
    path = scratch_folder(spark, "summary")
    is_before_split = col("loaded_at") < timestamp_literal(split_at)
    upkeep.refresh_daily_summary(quotes_df.filter(is_before_split), path, "earlier")
    return (
        upkeep.refresh_daily_summary(quotes_df.filter(~is_before_split), path, "later")
        .read()
        .withColumn("refresh_action", upkeep.classify_refresh_action(split_at))
        .drop("first_loaded_at", "last_loaded_at")
    )


def daily_bar_upsert(
    spark: SparkSession, data_dir: str, *, split_at: datetime = BARS_SPLIT
) -> DataFrame:
    """Upsert historical responses into a daily bar table in two chronological batches and return the table."""
    responses_df = read_table(spark, data_dir, "series_responses")
    path = scratch_folder(spark, "daily-bars")
    is_before_split = col("fetched_at") < timestamp_literal(split_at)
    daily_bars.upsert_daily_bars(responses_df.filter(is_before_split), path)
    return (
        daily_bars.upsert_daily_bars(responses_df.filter(~is_before_split), path)
        .read()
        .drop("bar_month")
    )


def daily_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of the provider's daily bars."""
    responses_df = read_table(spark, data_dir, "series_responses")
    return (
        daily_bars.write_bar_versions(
            responses_df, scratch_folder(spark, "bar-versions")
        )
        .read()
        .drop("bar_month")
    )
