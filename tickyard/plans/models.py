"""Named queries for the machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickyard.models import anomalies, direction, factors, segments, volatility
from tickyard.plans.parameters import TRAIN_BEFORE
from tickyard.sources.tables import read_table


def next_bar_direction(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that a symbol's next hourly close is higher, for days after the training period."""
    return direction.predict_direction(
        read_table(spark, data_dir, "stock_quotes"), train_before
    ).scored


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return forecast and realized daily volatility for days after the training period."""
    return volatility.forecast_volatility(
        read_table(spark, data_dir, "stock_quotes"), train_before.date()
    ).scored


def symbol_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four risk segments by volatility, mean return and maximum drawdown."""
    return segments.assign_segments(
        segments.compute_risk_profiles(read_table(spark, data_dir, "stock_quotes"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of hourly returns and each symbol's factor loadings."""
    return factors.return_factors(read_table(spark, data_dir, "stock_quotes"))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid quote by how anomalous its price, volume and timing are for its symbol."""
    quotes = read_table(spark, data_dir, "stock_quotes")
    histograms = anomalies.build_quote_histograms(quotes)
    return anomalies.score_quotes(
        anomalies.compute_quote_measures(quotes, histograms),
        anomalies.fit_profiles(histograms),
    )
