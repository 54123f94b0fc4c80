"""Named queries for the consumer and the raw zone."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyard.landing import decode, inventory, recovery, upkeep
from tickyard.plans.parameters import SCAN_DAY
from tickyard.schemas import FEEDS, KAFKA_COLUMNS, MESSAGE_ID, QUOTES
from tickyard.session import scratch_folder, run_concurrently
from tickyard.sources.raw_zone import RawZone, raw_days_table
from tickyard.sources.tables import (
    read_raw_tables,
    read_table,
    stream_table,
    union_labelled,
)
from tickyard.streaming.ingest import start_landing
from tickyard.streaming.runner import await_queries


def _create_scratch_raw_zone(spark: SparkSession) -> RawZone:
    return RawZone(spark, scratch_folder(spark, "raw"))


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available records from both topics into a raw zone and return the ingested records."""
    zone = _create_scratch_raw_zone(spark)
    records = stream_table(spark, data_dir, "topic_records")
    await_queries(
        start_landing(records, zone, scratch_folder(spark, "checkpoint"), every=None)
    )
    return zone.landed.read().select(
        *KAFKA_COLUMNS, "data_type", "folder_date", "symbol", "price"
    )


def landing_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the topic records past the offsets already in the raw tables."""
    zone = _create_scratch_raw_zone(spark)
    recovery.catch_up(
        read_table(spark, data_dir, "topic_records"),
        zone,
        read_raw_tables(spark, data_dir),
    )
    return zone.landed.read().select(*MESSAGE_ID, "data_type", "folder_date", "symbol")


def topic_quote_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the quote topic's live and daily messages into one typed, deduplicated table."""
    return decode.decode_quotes(read_table(spark, data_dir, "topic_records")).distinct()


def topic_alert_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the alert topic's messages into a typed, deduplicated table."""
    return decode.decode_alerts(read_table(spark, data_dir, "topic_records")).distinct()


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid topic records to a dead-letter table and return them with their rejection reasons."""
    table = recovery.collect_dead_letters(
        read_table(spark, data_dir, "topic_records"), scratch_folder(spark, "dead")
    )
    return table.read().select(
        *MESSAGE_ID, "reason", decode.value_size_bytes().alias("value_bytes")
    )


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone's completed files with their folder, versions and contents."""
    return inventory.build_file_inventory(*read_raw_tables(spark, data_dir))


def flush_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes and alerts written per flush and symbol."""
    return inventory.count_records_per_flush(*read_raw_tables(spark, data_dir))


def raw_day_scan(
    spark: SparkSession, data_dir: str, *, day: date = SCAN_DAY
) -> DataFrame:
    """Write raw quotes partitioned by day and read back one partition without scanning the others."""
    zone = _create_scratch_raw_zone(spark)
    zone.import_rows(QUOTES, read_table(spark, data_dir, QUOTES.raw_table))
    partition_cols = (
        col(name).alias(f"folder_{name}") for name in ("year", "month", "day")
    )
    return zone.read(QUOTES, [day]).select(
        "raw_id", *partition_cols, "symbol", "event_ts", "close_price"
    )


def raw_last_flush_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest flush of each quote file and report how many rows it replaces."""
    target = raw_days_table(spark, scratch_folder(spark, "last-flush"), QUOTES)
    return upkeep.upsert_latest_flush(
        read_table(spark, data_dir, QUOTES.raw_table), target
    ).select(
        "raw_id",
        "file_path",
        "flush_id",
        "symbol",
        "event_ts",
        "close_price",
        "replaced_rows",
    )


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small flush files into a few files per day and return a report for each day."""
    zone = _create_scratch_raw_zone(spark)
    raw_tables = read_raw_tables(spark, data_dir)
    run_concurrently(
        spark,
        (
            partial(upkeep.compact, raw, zone.compacted(feed))
            for feed, raw in zip(FEEDS, raw_tables)
        ),
    )
    reports = {
        feed.raw_table: upkeep.build_compaction_report(zone.compacted(feed))
        for feed in FEEDS
    }
    return union_labelled("raw_table", reports)
