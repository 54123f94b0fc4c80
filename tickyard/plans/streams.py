"""Named queries for the streaming jobs. Each processes all available input, then reads the job's output."""

from pyspark.sql import DataFrame, SparkSession

from tickyard.functions.times import DAY
from tickyard.landing.decode import decode_alerts
from tickyard.session import scratch_folder
from tickyard.sources.tables import read_table, stream_table
from tickyard.sources.topics import FolderTopics
from tickyard.streaming.alerts import BandCrossings, start_price_alerts
from tickyard.streaming.matching import AlertMatches
from tickyard.streaming.quotes import (
    DistinctQuotes,
    LatestPrices,
    LiveBars,
    QuoteSessions,
)
from tickyard.streaming.runner import await_queries


def _run_to_completion(
    job_class: type, stream_df: DataFrame, *static_dfs: DataFrame, **options: object
) -> DataFrame:
    folder = scratch_folder(stream_df.sparkSession, job_class.__name__)
    job = job_class(stream_df.sparkSession, f"{folder}/output", **options)
    await_queries(job.start(stream_df, *static_dfs, f"{folder}/checkpoint", every=None))
    return job.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate price alerts from the quote topic, publish them to an alert topic and return them."""
    records = stream_table(spark, data_dir, "topic_records")
    rules = read_table(spark, data_dir, "alert_thresholds")
    topics = FolderTopics(spark, scratch_folder(spark, "topics"))
    await_queries(
        start_price_alerts(
            records, rules, topics, scratch_folder(spark, "checkpoint"), every=None
        )
    )
    return decode_alerts(topics.read())


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a symbol leaves or re-enters its price band."""
    records = stream_table(spark, data_dir, "topic_records")
    rules = read_table(spark, data_dir, "alert_thresholds")
    return _run_to_completion(BandCrossings, records, rules)


def stream_alert_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to the quote that triggered it, keeping alerts whose quote is missing."""
    return _run_to_completion(
        AlertMatches, stream_table(spark, data_dir, "topic_records")
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest price from the quote topic."""
    return _run_to_completion(
        LatestPrices, stream_table(spark, data_dir, "topic_records")
    )


def stream_dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live quotes repeated by producer retries or Kafka redelivery."""
    return _run_to_completion(
        DistinctQuotes, stream_table(spark, data_dir, "topic_records")
    )


def stream_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute OHLC bars, updating them when late quotes arrive."""
    # Weeks of quotes arrive at once with no later updates, so hourly partitions would bring no benefit.
    return _run_to_completion(
        LiveBars, stream_table(spark, data_dir, "stock_quotes"), folder_span=DAY
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's quotes so that outages appear as gaps between sessions."""
    return _run_to_completion(
        QuoteSessions, stream_table(spark, data_dir, "stock_quotes")
    )
