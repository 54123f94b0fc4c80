"""Decode topic records. All transformations are row-level and support both batch and streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    try_validate_utf8,
    when,
)

from tickyard.functions.text_forms import to_date, to_timestamp
from tickyard.functions.times import date_of_epoch_millis
from tickyard.operators.parsing import JsonObject, with_columns_no_pushdown
from tickyard.schemas import ALERTS, KAFKA_COLUMNS, MESSAGE_FIELDS, QUOTES, TOPICS

# The price field for quotes and alerts, respectively.
_MAIN_PRICE_FIELDS = ("close", "current_price")
_TEXT_FIELDS = ("symbol", "date", "processed_at", "source", "alert_type")


def _build_message_parser(
    string_fields: Iterable[str], numeric_fields: Iterable[str], **field_types: str
) -> JsonObject:
    utf8_text = try_validate_utf8(col("msg_value").cast("string"))
    return JsonObject(
        utf8_text,
        dict.fromkeys(string_fields, "string")
        | dict.fromkeys(numeric_fields, "double")
        | field_types,
    )


def _is_quote() -> Column:
    return col("kafka_topic") == QUOTES.topic


def _main_price(message: JsonObject) -> Column:
    return when(_is_quote(), message.number("close")).otherwise(
        message.number("current_price")
    )


def _with_event_time(records: DataFrame, message: JsonObject) -> DataFrame:
    """Parse the records and add their timestamp field as ``event_ts``."""
    parsed = message.parse(records).withColumn(
        "event_ts", message.as_written("timestamp")
    )
    return parsed.withColumn("event_ts", to_timestamp(col("event_ts")))


def decode_raw_messages(records: DataFrame) -> DataFrame:
    """Decode records into raw zone rows, keeping only JSON objects with a string symbol.

    Fields are stored as strings; validation is deferred to the warehouse load.
    """
    message = _build_message_parser(
        MESSAGE_FIELDS,
        [*_MAIN_PRICE_FIELDS, "open", "high", "low", "threshold"],
        volume="bigint",
    )
    raw_fields = {
        name: message[name] if name in _TEXT_FIELDS else message.as_written(name)
        for name in MESSAGE_FIELDS
    }
    return (
        message.parse(records.filter(col("kafka_topic").isin(*TOPICS)))
        .filter(message.text("symbol").isNotNull())
        .select(
            *KAFKA_COLUMNS,
            *(
                raw_fields[name].alias(column)
                for name, column in MESSAGE_FIELDS.items()
            ),
            _main_price(message).alias("price"),
            when(_is_quote(), QUOTES.data_type)
            .otherwise(ALERTS.data_type)
            .alias("data_type"),
            date_of_epoch_millis(col("kafka_timestamp")).alias("folder_date"),
        )
    )


def decode_quotes(records: DataFrame) -> DataFrame:
    """Decode live and daily quote messages into a common typed schema. Invalid fields become null."""
    price_fields = ("open", "high", "low", "close")
    message = _build_message_parser(
        ["symbol", "timestamp", "date", "source"], [*price_fields, "volume"]
    )
    is_daily = message["date"].isNotNull()
    midnight = to_date(message["date"]).cast("timestamp_ntz")
    return (
        _with_event_time(records.filter(_is_quote()), message)
        .filter(message.is_object())
        .withColumn("event_ts", when(is_daily, midnight).otherwise(col("event_ts")))
        .select(
            "kafka_partition",
            "kafka_offset",
            message.text("symbol").alias("symbol"),
            when(is_daily, "daily").otherwise("tick").alias("granularity"),
            "event_ts",
            col("event_ts").cast("date").alias("trade_date"),
            *(
                message.number(name).alias(MESSAGE_FIELDS[name])
                for name in price_fields
            ),
            message.whole_number("volume").alias("volume"),
            message.text("source").alias("data_source"),
        )
    )


def decode_alerts(records: DataFrame, *integer_fields: str) -> DataFrame:
    """Decode alert messages into typed columns, including any extra integer fields. Invalid fields become null."""
    string_fields = ("symbol", "alert_type")
    price_fields = ("current_price", "threshold")
    message = _build_message_parser(
        [*string_fields, "timestamp"], [*price_fields, *integer_fields]
    )
    return (
        _with_event_time(records.filter(col("kafka_topic") == ALERTS.topic), message)
        .filter(message.is_object())
        .select(
            "kafka_partition",
            "kafka_offset",
            *(message.text(name).alias(name) for name in string_fields),
            *(message.number(name).alias(name) for name in price_fields),
            "event_ts",
            *(
                message.whole_number(name).try_cast("int").alias(name)
                for name in integer_fields
            ),
        )
    )


def decode_price_events(records: DataFrame) -> DataFrame:
    """Decode live quotes and alerts that have a string symbol, a numeric price and a valid timestamp."""
    message = _build_message_parser(
        ["symbol", "timestamp", "source", "processed_at"], ["open", *_MAIN_PRICE_FIELDS]
    )
    events = _with_event_time(records.filter(col("kafka_topic").isin(*TOPICS)), message)
    required_columns = {
        "symbol": message.text("symbol"),
        "event_ts": col("event_ts"),
        "price": _main_price(message),
    }
    return (
        with_columns_no_pushdown(events, required_columns)
        .dropna(subset=list(required_columns))
        .select(
            *KAFKA_COLUMNS,
            *required_columns,
            message.number("open").alias("open_price"),
            message.text("source").alias("data_source"),
            message.text("processed_at").alias("processed_at"),
        )
    )


def decode_live_quotes(records: DataFrame) -> DataFrame:
    """Decode valid price events from the quote topic."""
    return decode_price_events(records.filter(_is_quote())).withColumnRenamed(
        "price", "close_price"
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their original columns and the first failed check as ``reason``."""
    message = _build_message_parser(["symbol", "timestamp", "date"], _MAIN_PRICE_FIELDS)
    is_daily = _is_quote() & message["date"].isNotNull()
    reason = (
        when(~col("kafka_topic").isin(*TOPICS), "unknown_topic")
        .when(value_size_bytes() == 0, "empty")
        .when(~message.is_object(), "not_json_object")
        .when(message.text("symbol").isNull(), "no_symbol")
        .when(_main_price(message).isNull(), "no_price")
        .when(~is_daily & col("event_ts").isNull(), "bad_time")
    )
    classified = with_columns_no_pushdown(
        _with_event_time(records, message), {"reason": reason}
    )
    return classified.filter(col("reason").isNotNull()).select(
        *records.columns, "reason"
    )


def value_size_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("bigint")
