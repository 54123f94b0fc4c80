"""Live producer that publishes one quote per poll, with provider failover, and any alerts it triggers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tickyard.feeds.messages import serialize_alert, to_topic_records, serialize_quote
from tickyard.functions.text_forms import to_double
from tickyard.functions.times import MILLISECOND, SECOND, from_epoch, to_epoch, utc_now
from tickyard.landing.decode import decode_live_quotes
from tickyard.operators.parsing import JsonObject, with_columns_no_pushdown
from tickyard.operators.rules import generate_alerts
from tickyard.schemas import ALERTS, QUOTES
from tickyard.session import materialize, run_concurrently
from tickyard.sources.tables import union_labelled
from tickyard.sources.topics import Topics

# Providers in failover order.
PRIMARY_PROVIDER = "finnhub"
FALLBACK_PROVIDER = "twelvedata"
HTTP_OK = 200
# In file-based topics, live messages go to this partition and use their poll ID as the offset.
LIVE_PARTITION = 0

# Current price, the day's open, high and low so far, and volume.
_PRIMARY_BODY_SCHEMA = dict.fromkeys(["c", "o", "h", "l", "v"], "double")
_FALLBACK_BODY_SCHEMA = {"price": "string"}
_DAILY_VALUE_COLUMNS = ("open_price", "high_price", "low_price", "volume")
QUOTE_CANDIDATE_TYPE = (
    "struct<response_id bigint, provider string, symbol string, fetched_at timestamp_ntz, price double, "
    "open_price double, high_price double, low_price double, volume bigint>"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the prices from each response and set its outcome to 'ok' or the first validation failure."""
    provider = col("provider")
    status = col("http_status")
    price = col("price")
    is_known_provider = provider.isin(PRIMARY_PROVIDER, FALLBACK_PROVIDER)
    body = JsonObject(
        when(is_known_provider & (status == HTTP_OK), col("body")),
        _PRIMARY_BODY_SCHEMA | _FALLBACK_BODY_SCHEMA,
    )
    parsed_price = when(provider == PRIMARY_PROVIDER, body.number("c")).otherwise(
        to_double(body["price"])
    )
    outcome = (
        when(~is_known_provider, "unknown_provider")
        .when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(~body.is_object(), "bad_body")
        .when(price.isNull(), "no_price")
        .otherwise("ok")
    )
    has_daily_values = (provider == PRIMARY_PROVIDER) & price.isNotNull()
    daily_values = [
        body.number("o"),
        body.number("h"),
        body.number("l"),
        body.whole_number("v"),
    ]
    return with_columns_no_pushdown(
        body.parse(responses), {"price": parsed_price}
    ).select(
        *responses.drop("body").columns,
        outcome.alias("outcome"),
        "price",
        *(
            when(has_daily_values, value).alias(name)
            for name, value in zip(_DAILY_VALUE_COLUMNS, daily_values)
        ),
    )


def build_quote_candidate() -> Column:
    """Build a candidate quote struct from a parsed response, or null if it has no price.

    ``response_id`` is the first field, so a provider's earliest response sorts first.
    """
    candidate = struct(
        "response_id",
        "provider",
        "symbol",
        "fetched_at",
        "price",
        *_DAILY_VALUE_COLUMNS,
    )
    return when(col("price").isNotNull(), candidate)


def extract_selected_quotes(polls: DataFrame) -> DataFrame:
    """Flatten each poll's selected candidate, the ``answer`` struct, into quote columns."""
    return polls.select(
        "poll_id",
        "answer.symbol",
        from_epoch(to_epoch(col("answer.fetched_at"), SECOND), SECOND).alias(
            "event_ts"
        ),
        col("answer.price").alias("close_price"),
        *(f"answer.{name}" for name in _DAILY_VALUE_COLUMNS),
        col("answer.provider").alias("data_source"),
    )


def select_quote_per_poll(responses: DataFrame) -> DataFrame:
    """Select one quote per poll from its valid responses, preferring the primary provider, then the earliest call."""
    best_candidate = F.min(
        struct(
            col("provider") != PRIMARY_PROVIDER, build_quote_candidate().alias("answer")
        )
    )["answer"]
    valid_responses = parse_responses(responses).filter(col("price").isNotNull())
    return extract_selected_quotes(
        valid_responses.groupBy("poll_id").agg(best_candidate.alias("answer"))
    )


def publish_live_quotes(
    responses: DataFrame, rules: DataFrame, topics: Topics
) -> DataFrame:
    """Publish quotes and alerts for polls whose responses have all arrived, and return one row per message.

    Polls already published with a different quote are skipped, so alerts stay consistent with their quotes.
    """
    quotes = materialize(select_quote_per_poll(responses))
    if (
        published := topics.published_near(
            QUOTES.topic, quotes.selectExpr("poll_id AS kafka_offset")
        )
    ) is not None:
        live_records = published.filter(col("kafka_partition") == LIVE_PARTITION)
        payload = struct("event_ts", "close_price")
        existing_quotes = decode_live_quotes(live_records).select(
            col("kafka_offset").alias("published_poll"), payload.alias("published")
        )
        is_conflict = (col("poll_id") == col("published_poll")) & (
            payload != col("published")
        )
        quotes = materialize(quotes.join(existing_quotes, is_conflict, "left_anti"))
    return publish_quotes(quotes, rules, topics)


def publish_quotes(quotes: DataFrame, rules: DataFrame, topics: Topics) -> DataFrame:
    """Publish the selected quotes and the alerts they trigger, and return one row per message.

    The topics are written independently, so alerts are published even if writing the quotes fails.
    """
    quotes = quotes.withColumns(
        {
            "processed_at": utc_now(),
            "kafka_partition": lit(LIVE_PARTITION),
            "kafka_offset": col("poll_id"),
            "kafka_timestamp": to_epoch(col("event_ts"), MILLISECOND),
        }
    )
    alerts = generate_alerts(quotes, rules).drop(*_DAILY_VALUE_COLUMNS, "data_source")
    run_concurrently(
        quotes.sparkSession,
        [
            partial(
                topics.publish,
                QUOTES.topic,
                to_topic_records(quotes, _serialize_live_quote()),
            ),
            partial(
                topics.publish,
                ALERTS.topic,
                to_topic_records(alerts, serialize_alert()),
            ),
        ],
    )
    return union_labelled("topic", {QUOTES.topic: quotes, ALERTS.topic: alerts}).select(
        "poll_id",
        "topic",
        "symbol",
        "event_ts",
        col("close_price").alias("price"),
        *_DAILY_VALUE_COLUMNS,
        "data_source",
        "alert_type",
        "threshold",
    )


def replay_quotes(quotes: DataFrame, topics: Topics) -> None:
    """Republish stored live quotes to repopulate the quote topic."""
    topics.publish(
        QUOTES.topic,
        to_topic_records(
            quotes.filter(col("event_ts").isNotNull()), _serialize_live_quote()
        ),
    )


def _serialize_live_quote() -> Column:
    return serialize_quote(to_epoch(col("event_ts"), SECOND))
