"""Named queries for monitoring feed health and data quality."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickyard.functions.market_hours import list_trading_days
from tickyard.monitoring import delivery, loading, prices, providers, quality
from tickyard.plans.parameters import AS_OF, FIRST_DAY, HOLIDAYS, LAST_DAY
from tickyard.sources.tables import read_raw_tables, read_table, read_warehouse_tables


def provider_failover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly poll outcomes: served by the primary provider, served by the fallback, failed or rate-limited."""
    return providers.failover_rates(read_table(spark, data_dir, "quote_responses"))


def provider_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total calls, the peak minute and rate-limited calls per provider and day."""
    live_df = read_table(spark, data_dir, "quote_responses")
    series_df = read_table(spark, data_dir, "series_responses")
    return providers.call_rates(live_df, series_df)


def topic_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily traffic, peak rate and approximate active symbol count per topic."""
    return delivery.topic_traffic(read_table(spark, data_dir, "topic_records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag for each topic partition."""
    return delivery.consumer_lag(
        read_table(spark, data_dir, "topic_records"), read_raw_tables(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the raw zone and the warehouse."""
    return delivery.offset_gaps(
        [*read_raw_tables(spark, data_dir), *read_warehouse_tables(spark, data_dir)]
    )


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages across the Kafka log, raw zone and warehouse, per topic and day."""
    return delivery.reconcile_stages(
        {
            "topic": [read_table(spark, data_dir, "topic_records")],
            "raw": read_raw_tables(spark, data_dir),
            "warehouse": read_warehouse_tables(spark, data_dir),
        }
    )


def load_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load success rate of raw rows per table, day and source."""
    return loading.success_rates(*read_raw_tables(spark, data_dir))


def load_run_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report row counts and wait times for each ten-minute loader run, to help detect stalls."""
    return loading.run_history(*read_warehouse_tables(spark, data_dir), as_of)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles for each stage from producer to warehouse."""
    return loading.latency_percentiles(read_table(spark, data_dir, "stock_quotes"))


def symbol_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each symbol's latest quote age, longest gap between quotes and ingestion delay."""
    return quality.freshness(read_table(spark, data_dir, "stock_quotes"), as_of)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored quotes that fail each data quality rule."""
    return quality.count_rule_failures(read_table(spark, data_dir, "stock_quotes"))


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Report trading hours with and without quotes for each symbol and trading day."""
    return quality.completeness(
        read_table(spark, data_dir, "stock_quotes"),
        list_trading_days(start, end, holidays),
    )


def feed_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date | None = None,
    end: date | None = None,
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Report feed-wide uptime and outages per trading day against the 99.9% availability target."""
    return quality.availability(
        read_table(spark, data_dir, "stock_quotes"), start, end, holidays
    )


def official_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each official daily close with that day's last live price."""
    return prices.official_close_check(read_table(spark, data_dir, "stock_quotes"))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price spikes: quotes that deviate sharply from the preceding and following prices."""
    return prices.price_spikes(read_table(spark, data_dir, "stock_quotes"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading periods with an unchanged price, which indicate a stale feed or a trading halt."""
    return prices.find_stale_runs(read_table(spark, data_dir, "stock_quotes"))
