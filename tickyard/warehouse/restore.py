"""Rebuild a corrupted quote table from its rows as of a restore point, the raw zone and the retained Kafka log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, concat_ws, count, lit, when

from tickyard.functions.prices import finite_or_null
from tickyard.functions.times import format_iso_timestamp, timestamp_literal, utc_now
from tickyard.landing.decode import decode_raw_messages
from tickyard.schemas import MESSAGE_ID, QUOTES, RAW_ROW_ID, TOPIC_PARTITION
from tickyard.session import materialize_as_parquet
from tickyard.sources.tables import union_all
from tickyard.warehouse.loads import merge_quotes
from tickyard.warehouse.store import Warehouse

# Rows replayed from the Kafka log use this prefix plus their topic partition as file_path, and their offset as raw_id.
_LOG_FOLDER = "log://"


def rebuild_quotes(
    target: Warehouse,
    corrupted_df: DataFrame,
    raw_df: DataFrame,
    records: DataFrame,
    restore_point: datetime,
) -> DataFrame:
    """Rebuild the quote table in a new warehouse and return the recovery status of every message in any source.

    Rows loaded into the corrupted table before the restore point are copied unchanged. Every other message is loaded
    once from the raw zone, falling back to the Kafka log, and invalid rows are quarantined. A message's ``origin``
    is 'backup', 'raw', 'log' or 'unrecovered'. Every step inserts only missing rows, so the job is idempotent.
    """
    is_before_restore_point = col("loaded_at") < timestamp_literal(restore_point)
    quote_records = records.filter(col("kafka_topic") == QUOTES.topic)
    target.create()
    # Preserve raw row IDs when present, since later loads deduplicate on them.
    copy_rows = (
        target.insert
        if set(RAW_ROW_ID) <= set(corrupted_df.columns)
        else target.import_files
    )
    copy_rows(QUOTES, corrupted_df.filter(is_before_restore_point))
    merge_quotes(target, raw_df)
    merge_quotes(
        target, materialize_as_parquet(_convert_to_raw_rows(quote_records), "replayed")
    )

    restored_df = (
        target.table(QUOTES)
        .read()
        .withColumn("log", col("file_path").startswith(_LOG_FOLDER))
    )
    message_dfs = [
        corrupted_df.select(*MESSAGE_ID, is_before_restore_point.alias("in_backup")),
        raw_df.select(*MESSAGE_ID),
        quote_records.select(*MESSAGE_ID),
        restored_df.select(*MESSAGE_ID, "event_ts", "close_price", "log"),
    ]
    origin = (
        when(bool_or("in_backup"), "backup")
        .when(bool_or("log"), "log")
        .when(count("log") > 0, "raw")
    )
    return (
        union_all(message_dfs)
        .groupBy(*MESSAGE_ID)
        .agg(
            origin.otherwise("unrecovered").alias("origin"),
            count("log").alias("restored_rows"),
            F.max("event_ts").alias("event_ts"),
            F.max(finite_or_null(col("close_price"))).alias("close_price"),
        )
    )


def _convert_to_raw_rows(records: DataFrame) -> DataFrame:
    lineage_columns = {
        "raw_id": col("kafka_offset"),
        "file_path": concat(lit(_LOG_FOLDER), concat_ws("/", *TOPIC_PARTITION)),
        "flush_id": lit(None).cast("bigint"),
        "ingested_at": format_iso_timestamp(utc_now()),
    }
    return (
        decode_raw_messages(records.dropDuplicates(MESSAGE_ID))
        .withColumns(lineage_columns)
        .select(*QUOTES.raw_schema)
    )
