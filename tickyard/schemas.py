"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]

TOPIC_PARTITION = ("kafka_topic", "kafka_partition")
MESSAGE_ID = (*TOPIC_PARTITION, "kafka_offset")
KAFKA_COLUMNS = {
    "kafka_topic": "string",
    "kafka_partition": "bigint",
    "kafka_offset": "bigint",
    "kafka_timestamp": "bigint",
}
PRICE_COLUMNS = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
}

QUOTE_RESPONSES = {
    "response_id": "bigint",
    "poll_id": "bigint",
    "provider": "string",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
SERIES_RESPONSES = {
    "response_id": "bigint",
    "series_kind": "string",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
TOPIC_RECORDS = {**KAFKA_COLUMNS, "msg_key": "binary", "msg_value": "binary"}
WATCHLISTS = {"watchlist_id": "bigint", "symbols": "string"}
ALERT_THRESHOLDS = {"symbol": "string", "high_limit": "double", "low_limit": "double"}

# Maps the fields of live, daily and alert messages to column names.
MESSAGE_FIELDS = {
    "symbol": "symbol",
    "timestamp": "event_ts",
    "date": "bar_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "processed_at": "processed_at",
    "source": "data_source",
    "alert_type": "alert_type",
    "current_price": "current_price",
    "threshold": "threshold",
}

# Lineage columns for a raw row. file_path and raw_id form its composite key.
RAW_LINEAGE_COLUMNS = {
    "raw_id": "bigint",
    "file_path": "string",
    "flush_id": "bigint",
    "folder_date": "date",
}
RAW_ROW_ID = ("raw_id", "file_path")


@dataclass(frozen=True, eq=False)
class Feed:
    """A message type with its topic, raw zone and warehouse table names."""

    name: str
    topic: str
    data_type: str
    raw_table: str
    table: str
    fields: Schema

    @property
    def typed_schema(self) -> Schema:
        """The schema that raw rows are cast to during a load."""
        return {
            **self.fields,
            **KAFKA_COLUMNS,
            "ingested_at": "timestamp_ntz",
            "data_type": "string",
        }

    @property
    def raw_schema(self) -> Schema:
        """The raw zone schema. All but the lineage and Kafka columns are strings, so any value can be ingested."""
        return {
            **RAW_LINEAGE_COLUMNS,
            **{name: KAFKA_COLUMNS.get(name, "string") for name in self.typed_schema},
        }

    @property
    def warehouse_schema(self) -> Schema:
        return {**self.typed_schema, "loaded_at": "timestamp_ntz"}


QUOTES = Feed(
    name="quotes",
    topic="stock-data",
    data_type="stock-data",
    raw_table="raw_quotes",
    table="stock_quotes",
    fields={
        "symbol": "string",
        "event_ts": "timestamp_ntz",
        "bar_date": "date",
        **PRICE_COLUMNS,
        "volume": "bigint",
        "processed_at": "timestamp_ntz",
        "data_source": "string",
    },
)
ALERTS = Feed(
    name="alerts",
    topic="stock-alerts",
    data_type="alerts",
    raw_table="raw_alerts",
    table="stock_alerts",
    fields={
        "symbol": "string",
        "alert_type": "string",
        "current_price": "double",
        "threshold": "double",
        "event_ts": "timestamp_ntz",
    },
)
FEEDS = (QUOTES, ALERTS)
TOPICS = tuple(feed.topic for feed in FEEDS)

TABLES = {
    "quote_responses": QUOTE_RESPONSES,
    "series_responses": SERIES_RESPONSES,
    "topic_records": TOPIC_RECORDS,
    "watchlists": WATCHLISTS,
    "alert_thresholds": ALERT_THRESHOLDS,
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    **{feed.table: feed.warehouse_schema for feed in FEEDS},
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
