"""Named queries for alert rules and stored alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickyard.analytics import alerts
from tickyard.operators.rules import generate_alerts
from tickyard.sources.tables import read_table, read_warehouse_tables


def _read_quotes_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "stock_quotes"), read_table(
        spark, data_dir, "alert_thresholds"
    )


def price_alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts by applying the current rules to the full quote history."""
    return generate_alerts(*_read_quotes_and_rules(spark, data_dir)).select(
        "symbol",
        "alert_type",
        "current_price",
        "threshold",
        "event_ts",
        "kafka_partition",
        "kafka_offset",
    )


def symbols_without_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that have quotes but no alert rule."""
    return alerts.find_symbols_without_rule(*_read_quotes_and_rules(spark, data_dir))


def threshold_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest thresholds from each symbol's price distribution and report how often its current rule fires."""
    return alerts.suggest_limits(*_read_quotes_and_rules(spark, data_dir))


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored alerts with those generated by the current rules, per symbol, day and type."""
    rules = read_table(spark, data_dir, "alert_thresholds")
    return alerts.reconcile_alerts(*read_warehouse_tables(spark, data_dir), rules)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated alerts into episodes."""
    return alerts.sessionize_alerts(read_table(spark, data_dir, "stock_alerts"))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price one hour after each alert."""
    stored_quotes, stored_alerts = read_warehouse_tables(spark, data_dir)
    return alerts.compute_alert_follow_through(stored_alerts, stored_quotes)
