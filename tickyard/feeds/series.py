"""Historical data producers: validate daily and one-minute bar series and publish them as messages.

Each response is validated within a single row, so validation requires no shuffle.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from tickyard.feeds.live import LIVE_PARTITION
from tickyard.feeds.messages import (
    DAILY_DATA_TYPE,
    to_topic_records,
    serialize_daily_bar,
    serialize_quote,
)
from tickyard.functions.text_forms import to_doubles, to_integers
from tickyard.functions.times import MILLISECOND, to_epoch, utc_now
from tickyard.operators.parsing import JsonObject, with_columns_no_pushdown
from tickyard.schemas import PRICE_COLUMNS, QUOTES, to_ddl
from tickyard.session import materialize
from tickyard.sources.append_table import AppendTable
from tickyard.sources.layout import TableLayout
from tickyard.sources.topics import Topics

log = logging.getLogger(__name__)

DAILY = "TIME_SERIES_DAILY"
INTRADAY = "TIME_SERIES_INTRADAY"
# Source labels for one-minute bars and daily bars, respectively.
HISTORY_PROVIDER = "alpha_vantage"
DAILY_SOURCE = "alpha_vantage_historical"
DEFAULT_DAYS_BACK = 30
BAR_FIELDS = (*PRICE_COLUMNS, "volume")

_FIRST_ERROR_STATUS = 400
# The provider's JSON keys for the series, the bar fields and its two API error types.
_SERIES_KEYS = {DAILY: "Time Series (Daily)", INTRADAY: "Time Series (1min)"}
_BAR_FIELD_KEYS = dict(
    zip(BAR_FIELDS, ("1. open", "2. high", "3. low", "4. close", "5. volume"))
)
RATE_LIMIT_KEY = "Note"
_API_ERROR_KEYS = {"Error Message": "error", RATE_LIMIT_KEY: "rate_limited"}
# Matches an unquoted numeric JSON value, which the provider's standard format never contains.
_NUMERIC_VALUE_PATTERN = r'"\s*:\s*[-\d]'

# File-backed topics use the response ID as the offset. Daily bars use one partition per ``age`` value.
_INTRADAY_PARTITION = LIVE_PARTITION + 1
_FIRST_DAILY_PARTITION = LIVE_PARTITION + 2

_REJECTION_SCHEMA = {
    "response_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
    "outcome": "string",
}


@dataclass(frozen=True)
class PublishResult:
    """A producer's published bars and its rejected responses with their outcomes."""

    bars: DataFrame
    rejected: DataFrame

    def store_rejected(self, path: str) -> AppendTable:
        """Idempotently append the rejected responses to a table partitioned by outcome."""
        layout = TableLayout(_REJECTION_SCHEMA, ["outcome"], sort_by=["response_id"])
        table = AppendTable(
            self.rejected.sparkSession,
            path,
            layout,
            ["response_id"],
            clock="response_id",
        )
        table.append_new(self.rejected)
        return table


def parse_series(responses: DataFrame) -> DataFrame:
    """Parse daily and intraday responses into outcome, bar_count, newest_key and validated ``bars``.

    ``bars`` is sorted newest first. All bars are validated for daily responses, and only the latest for
    intraday responses. A single invalid field in those bars rejects the whole response.
    """
    series = col("series")
    latest_key = col("newest_key")
    rejection_reason = col("refusal")
    raw_bars = _read_series(responses).withColumns(
        {
            "bar_key": when(_is_daily(), map_keys(series)).otherwise(array(latest_key)),
            "cells": when(_is_daily(), map_values(series)).otherwise(
                array(series[latest_key])
            ),
        }
    )
    columns = {
        name: to_doubles(col("cells")[_BAR_FIELD_KEYS[name]]) for name in PRICE_COLUMNS
    }
    columns["volume"] = to_integers(col("cells")[_BAR_FIELD_KEYS["volume"]])
    has_invalid_bar = greatest(*map(isnull, columns))
    return with_columns_no_pushdown(raw_bars, columns).select(
        *responses.drop("body").columns,
        coalesce(
            rejection_reason, when(has_invalid_bar, "bad_bar").otherwise("accepted")
        ).alias("outcome"),
        when(rejection_reason.isNull(), size(series)).cast("bigint").alias("bar_count"),
        when(rejection_reason.isNull(), latest_key).alias("newest_key"),
        sort_array(arrays_zip("bar_key", *columns), asc=False).alias("bars"),
    )


def _is_daily() -> Column:
    return col("series_kind") == DAILY


def _series_type(field_type: str) -> str:
    return f"map<string, struct<{to_ddl(dict.fromkeys(_BAR_FIELD_KEYS.values(), field_type))}>>"


def _read_series(responses: DataFrame) -> DataFrame:
    """Add ``series`` (string fields), ``newest_key`` and ``refusal`` (the rejection reason, if any)."""
    is_http_success = coalesce(col("http_status") < _FIRST_ERROR_STATUS, lit(False))
    # Read error keys as variants so they are detected even when their value is JSON null.
    schema = dict.fromkeys(
        _SERIES_KEYS.values(), _series_type("string")
    ) | dict.fromkeys(_API_ERROR_KEYS, "variant")
    body = JsonObject(when(is_http_success, col("body")), schema)
    daily, intraday = (
        _parse_string_fields(body, _SERIES_KEYS[kind]) for kind in (DAILY, INTRADAY)
    )
    rejection_reason = coalesce(
        when(~is_http_success, "request_failed"),
        when(~body.is_object(), "bad_body"),
        *(
            when(body[key].isNotNull(), outcome)
            for key, outcome in _API_ERROR_KEYS.items()
        ),
        when(col("newest_key").isNull(), "empty"),
    )
    parsed = body.parse(responses.filter(col("series_kind").isin(*_SERIES_KEYS)))
    return (
        with_columns_no_pushdown(
            parsed, {"series": when(_is_daily(), daily).otherwise(intraday)}
        )
        .withColumn("series", _deduplicate_map_keys(col("series")))
        .withColumn("newest_key", array_max(map_keys("series")))
        .withColumn("refusal", rejection_reason)
    )


def _deduplicate_map_keys(series: Column) -> Column:
    """Keep the last entry for each map key, since the JSON reader preserves duplicate keys."""
    keys = map_keys(series)
    last_entries = F.filter(
        map_entries(series),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(
        size(array_distinct(keys)) < size(keys), map_from_entries(last_entries)
    ).otherwise(series)


def _parse_string_fields(body: JsonObject, key: str) -> Column:
    """Parse a series, setting non-string fields to null. Only non-standard bodies need per-field type checks."""

    def nullify_non_strings(_: Column, bar: Column) -> Column:
        is_string = {
            name: schema_of_variant(bar[name]) == "STRING"
            for name in _BAR_FIELD_KEYS.values()
        }
        return struct(
            *(
                when(is_string[name], bar[name].cast("string")).alias(name)
                for name in is_string
            )
        )

    is_standard_format = body[key].isNotNull() & ~body.document.rlike(
        _NUMERIC_VALUE_PATTERN
    )
    fallback_series = transform_values(
        body.variant(key).try_cast(_series_type("variant")), nullify_non_strings
    )
    return when(is_standard_format, body[key]).when(body.is_object(), fallback_series)


def explode_accepted_bars(parsed: DataFrame, key_name: str) -> DataFrame:
    """Explode accepted responses into one row per validated bar. ``age`` is 0 for a response's latest bar."""
    response_columns = parsed.drop("outcome", "bar_count", "newest_key", "bars").columns
    bars = when(col("outcome") == "accepted", col("bars"))
    return (
        parsed.select(*response_columns, posexplode(bars).alias("age", "bar"))
        .select(*response_columns, "age", "bar.*")
        .withColumnRenamed("bar_key", key_name)
    )


def extract_daily_bars(responses: DataFrame) -> DataFrame:
    """Return all bars from the accepted daily responses."""
    return explode_accepted_bars(
        parse_series(responses.filter(_is_daily())), "bar_date"
    )


def publish_daily_history(
    responses: DataFrame, topics: Topics, days_back: int = DEFAULT_DAYS_BACK
) -> PublishResult:
    """Publish the latest ``days_back`` bars of each accepted daily response."""
    if days_back < 1:
        raise ValueError("days_back must be at least 1.")
    parsed = parse_series(responses.filter(_is_daily()))
    parsed = materialize(parsed.withColumn("bars", F.slice("bars", 1, days_back)))
    bars = explode_accepted_bars(parsed, "bar_date").withColumn(
        "data_source", lit(DAILY_SOURCE)
    )
    _publish(bars, serialize_daily_bar(), _FIRST_DAILY_PARTITION + col("age"), topics)
    published = bars.select(
        "response_id",
        "bar_date",
        "symbol",
        *BAR_FIELDS,
        "data_source",
        lit(DAILY_DATA_TYPE).alias("data_type"),
    )
    return PublishResult(published, _rejected(parsed))


def publish_intraday_bars(responses: DataFrame, topics: Topics | None) -> PublishResult:
    """Publish the latest bar of each accepted intraday response as a quote. Pass ``topics=None`` for a dry run.

    The bar timestamp keeps the provider's original format and the exchange's time zone.
    """
    parsed = materialize(parse_series(responses.filter(col("series_kind") == INTRADAY)))
    bars = explode_accepted_bars(parsed, "bar_time").withColumn(
        "data_source", lit(HISTORY_PROVIDER)
    )
    if topics:
        _publish(
            bars, serialize_quote(col("bar_time")), lit(_INTRADAY_PARTITION), topics
        )
    return PublishResult(
        bars.select("response_id", "symbol", "bar_time", *BAR_FIELDS, "data_source"),
        _rejected(parsed),
    )


def _publish(
    bars: DataFrame, message: Column, partition: Column, topics: Topics
) -> None:
    bars_with_metadata = bars.withColumns(
        {
            "processed_at": utc_now(),
            "kafka_partition": partition,
            "kafka_offset": col("response_id"),
            "kafka_timestamp": to_epoch(col("fetched_at"), MILLISECOND),
        }
    )
    topics.publish(QUOTES.topic, to_topic_records(bars_with_metadata, message))


def _rejected(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(col("outcome") != "accepted").select(*_REJECTION_SCHEMA)
    for outcome, response_count in rejected.groupBy("outcome").count().collect():
        log.warning("Rejected %d series responses: %s", response_count, outcome)
    return rejected
