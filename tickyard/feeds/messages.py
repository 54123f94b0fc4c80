"""Kafka message serialization: UTF-8 JSON objects keyed by symbol."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, to_json

from tickyard.functions.prices import finite_or_null
from tickyard.schemas import PRICE_COLUMNS

DAILY_DATA_TYPE = "daily"

# Include null fields and format timestamps as ISO 8601 with microsecond precision.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _to_json_object(fields: Mapping[str, Column]) -> Column:
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())), _JSON_OPTIONS
    )


def _bar_fields() -> dict[str, Column]:
    return {
        **{
            name.removesuffix("_price"): finite_or_null(col(name))
            for name in PRICE_COLUMNS
        },
        "volume": col("volume"),
        "processed_at": col("processed_at"),
        "source": col("data_source"),
    }


def serialize_quote(timestamp: Column) -> Column:
    """Serialize a live quote. ``timestamp`` is epoch seconds, or the provider's raw string for a one-minute bar."""
    return _to_json_object(
        {"symbol": col("symbol"), "timestamp": timestamp, **_bar_fields()}
    )


def serialize_daily_bar() -> Column:
    """Serialize a daily bar, with a date field instead of a timestamp."""
    return _to_json_object(
        {
            "symbol": col("symbol"),
            "date": col("bar_date"),
            **_bar_fields(),
            "data_type": lit(DAILY_DATA_TYPE),
        }
    )


def serialize_alert(*extra_columns: str) -> Column:
    """Serialize a price alert with the breached threshold and any extra columns."""
    fields = {
        name: col(name)
        for name in (
            "symbol",
            "alert_type",
            "current_price",
            "threshold",
            *extra_columns,
        )
    }
    return _to_json_object({**fields, "timestamp": col("event_ts")})


def to_topic_records(df: DataFrame, message: Column) -> DataFrame:
    """Convert rows to topic records. Requires symbol, kafka_partition, kafka_offset and kafka_timestamp columns."""
    return df.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        nullif("symbol", lit("")).cast("binary").alias("msg_key"),
        message.cast("binary").alias("msg_value"),
    )
