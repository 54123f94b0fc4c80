"""Named queries for the producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyard.feeds import live, series
from tickyard.feeds.watchlists import filter_tracked_symbols
from tickyard.functions.times import SECOND, from_epoch
from tickyard.landing.decode import decode_raw_messages
from tickyard.plans.parameters import DAYS_BACK
from tickyard.schemas import ALERT_THRESHOLDS
from tickyard.session import scratch_folder, run_concurrently
from tickyard.sources.tables import empty_table, read_table
from tickyard.sources.topics import FolderTopics


def _create_scratch_topics(spark: SparkSession) -> FolderTopics:
    return FolderTopics(spark, scratch_folder(spark, "topics"))


def live_quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one quote per poll, with provider failover, and any price alerts the quotes trigger."""
    responses = read_table(spark, data_dir, "quote_responses")
    rules = read_table(spark, data_dir, "alert_thresholds")
    return live.publish_live_quotes(responses, rules, _create_scratch_topics(spark))


def quote_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live response before failover, with its price or rejection reason."""
    return live.parse_responses(read_table(spark, data_dir, "quote_responses")).select(
        "response_id",
        "provider",
        "symbol",
        "outcome",
        "price",
        "open_price",
        "high_price",
        "low_price",
        "volume",
    )


def daily_history_publish(
    spark: SparkSession, data_dir: str, *, days_back: int = DAYS_BACK
) -> DataFrame:
    """Publish the latest bars of each accepted daily series."""
    responses = read_table(spark, data_dir, "series_responses")
    return series.publish_daily_history(
        responses, _create_scratch_topics(spark), days_back
    ).bars


def shared_topic_publish(
    spark: SparkSession, data_dir: str, *, days_back: int = DAYS_BACK
) -> DataFrame:
    """Run the live and history producers concurrently on one quote topic and return its decoded messages."""
    topics = _create_scratch_topics(spark)

    def run_live_producer() -> None:
        empty_rules = empty_table(spark, ALERT_THRESHOLDS)
        live.publish_live_quotes(
            read_table(spark, data_dir, "quote_responses"), empty_rules, topics
        )

    def run_history_producer() -> None:
        published = series.publish_daily_history(
            read_table(spark, data_dir, "series_responses"), topics, days_back
        )
        published.store_rejected(scratch_folder(spark, "rejected"))

    run_concurrently(spark, [run_live_producer, run_history_producer])
    return decode_raw_messages(topics.read()).select(
        "kafka_partition",
        "kafka_offset",
        "symbol",
        from_epoch(col("event_ts").cast("bigint"), SECOND).alias("event_ts"),
        "bar_date",
        col("price").alias("close_price"),
        "data_source",
    )


def intraday_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar of each accepted one-minute series without publishing it."""
    return series.publish_intraday_bars(
        read_table(spark, data_dir, "series_responses"), topics=None
    ).bars


def series_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each history response: accepted, or its first rejection reason."""
    return series.parse_series(read_table(spark, data_dir, "series_responses")).select(
        "response_id", "series_kind", "symbol", "outcome", "bar_count", "newest_key"
    )


def watchlist_quote_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes to symbols that are on a watchlist."""
    quotes = read_table(spark, data_dir, "stock_quotes")
    return filter_tracked_symbols(
        quotes.select(
            "symbol", "event_ts", "close_price", "kafka_partition", "kafka_offset"
        ),
        read_table(spark, data_dir, "watchlists"),
    )


def quote_message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored live quotes to the quote topic and return its messages."""
    topics = _create_scratch_topics(spark)
    live.replay_quotes(read_table(spark, data_dir, "stock_quotes"), topics)
    return topics.read().select(
        "kafka_partition",
        "kafka_offset",
        col("kafka_topic").alias("topic"),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
    )
