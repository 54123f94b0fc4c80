"""Named queries for the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickyard.analytics import dashboard
from tickyard.plans.parameters import AS_OF, CHART_SYMBOL
from tickyard.schemas import FEEDS
from tickyard.sources.tables import read_table, read_warehouse_tables, union_labelled


def dashboard_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting price, current price, change and colour per raw file and symbol."""
    tiles = {
        feed.raw_table: dashboard.build_file_tiles(
            read_table(spark, data_dir, feed.raw_table)
        )
        for feed in FEEDS
    }
    return union_labelled("raw_table", tiles)


def dashboard_file_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-ordered price series per raw file and symbol, for both quote and alert files."""
    charts = {
        feed.raw_table: dashboard.build_file_chart(
            read_table(spark, data_dir, feed.raw_table)
        )
        for feed in FEEDS
    }
    return union_labelled("raw_table", charts)


def dashboard_symbol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting price, current price, change and colour over each symbol's full history."""
    return dashboard.build_symbol_tiles(read_table(spark, data_dir, "stock_quotes"))


def dashboard_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw alerts in file order, colour-coded by alert type."""
    return dashboard.alert_feed(read_table(spark, data_dir, "raw_alerts"))


def dashboard_price_series(
    spark: SparkSession, data_dir: str, *, symbol: str = CHART_SYMBOL
) -> DataFrame:
    """Return the selected symbol's full price series in time order."""
    return dashboard.build_price_series(
        read_table(spark, data_dir, "stock_quotes"), symbol
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's history to at most 200 chart buckets, preserving each bucket's high and low."""
    return dashboard.downsample(read_table(spark, data_dir, "stock_quotes"))


def market_overview(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each symbol's latest price, that day's range, recent alerts and alert band state."""
    quotes, alerts = read_warehouse_tables(spark, data_dir)
    return dashboard.market_overview(
        quotes, alerts, read_table(spark, data_dir, "alert_thresholds"), as_of
    )


def symbol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all symbols in sorted order, with the tables each appears in."""
    return dashboard.build_symbol_directory(*read_warehouse_tables(spark, data_dir))
