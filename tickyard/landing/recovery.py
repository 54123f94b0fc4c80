"""Find records missing from the raw zone, backfill after an outage, and collect dead letters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull

from tickyard.functions.times import date_of_epoch_millis
from tickyard.landing.decode import find_invalid_records, decode_raw_messages
from tickyard.operators.lookup import join_lookup, with_is_known
from tickyard.schemas import FEEDS, MESSAGE_ID, TOPIC_PARTITION, TOPIC_RECORDS
from tickyard.sources.append_table import AppendTable
from tickyard.sources.layout import TableLayout
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.tables import union_all

_DEAD_LETTER_LAYOUT = TableLayout(
    {**TOPIC_RECORDS, "reason": "string"}, ["reason"], sort_by=MESSAGE_ID
)


def with_landed_offset(
    records: DataFrame, landed_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Add ``landed_offset``, the highest offset already landed for the record's topic partition."""
    max_offsets = (
        union_all(df.select(*MESSAGE_ID) for df in landed_dfs)
        .groupBy(*TOPIC_PARTITION)
        .agg(F.max("kafka_offset").alias("landed_offset"))
    )
    return join_lookup(records, max_offsets, TOPIC_PARTITION, "left")


def is_pending() -> Column:
    """Check whether the record's offset exceeds ``landed_offset`` or its partition has no landed records."""
    return col("landed_offset").isNull() | (col("kafka_offset") > col("landed_offset"))


def filter_unlanded_records(
    records: DataFrame, zone: RawZone, excluded_stream: str | None = None
) -> DataFrame:
    """Return records missing from the raw zone, regardless of offset order.

    Rows landed by ``excluded_stream`` are ignored, so a stream still lands its own redeliveries. Only files
    covering the records' Kafka timestamps are read.
    """
    if zone.landed.is_empty():
        return records
    kafka_ts = col("kafka_timestamp")
    min_ts, max_ts, dates = records.agg(
        F.min(kafka_ts), F.max(kafka_ts), collect_set(date_of_epoch_millis(kafka_ts))
    ).first()
    landed = union_all(zone.read(feed, dates) for feed in FEEDS).filter(
        kafka_ts.between(min_ts, max_ts)
    )
    if excluded_stream:
        landed = landed.filter(
            isnull("batch_key") | ~col("batch_key").startswith(f"{excluded_stream}/")
        )
    return (
        with_is_known(records, landed, MESSAGE_ID, serial="kafka_offset")
        .filter("NOT is_known")
        .drop("is_known")
    )


def land_missing(records: DataFrame, zone: RawZone) -> None:
    """Deduplicate and land messages missing from the raw zone. Use this to backfill when offsets aren't monotonic."""
    zone.land(decode_raw_messages(filter_unlanded_records(records, zone).distinct()))


def catch_up(
    records: DataFrame, zone: RawZone, landed_elsewhere: Iterable[DataFrame] = ()
) -> None:
    """Deduplicate and land messages above each topic partition's highest landed offset.

    Resume offsets are derived from the landed data, so this is idempotent and works even if the streaming
    checkpoint is lost. Only pending records are parsed.
    """
    landed_dfs = [*landed_elsewhere, *(zone.read(feed) for feed in FEEDS)]
    pending = with_landed_offset(records, landed_dfs).filter(is_pending())
    zone.land(decode_raw_messages(pending.select(*TOPIC_RECORDS).distinct()))


def collect_dead_letters(records: DataFrame, path: str) -> AppendTable:
    """Append deduplicated invalid messages, with their raw bytes, to a dead-letter table partitioned by reason."""
    table = AppendTable(
        records.sparkSession,
        path,
        _DEAD_LETTER_LAYOUT,
        MESSAGE_ID,
        clock="kafka_timestamp",
    )
    table.append_new(find_invalid_records(records).distinct())
    return table
