"""Apply per-symbol alert thresholds to prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickyard.functions.prices import HIGH_PRICE, LOW_PRICE, band_state, is_finite
from tickyard.operators.lookup import join_lookup
from tickyard.schemas import ALERT_THRESHOLDS, to_ddl

# Thresholds used when no rule table is provided: (symbol, high limit, low limit).
DEFAULT_RULES = [
    ("AAPL", 200.0, 150.0),
    ("MSFT", 400.0, 300.0),
    ("GOOGL", 150.0, 120.0),
    ("AMZN", 180.0, 140.0),
    ("TSLA", 250.0, 200.0),
]


def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_RULES, to_ddl(ALERT_THRESHOLDS))


def with_band(
    df: DataFrame, rules: DataFrame, price_col: str = "close_price", how: str = "inner"
) -> DataFrame:
    """Join each symbol's thresholds and add band_state (HIGH, LOW, NORMAL or NO_RULE). Prices must be finite."""
    high = col("high_limit")
    low = col("low_limit")
    state = when(high.isNull() & low.isNull(), "NO_RULE").otherwise(
        band_state(col(price_col), high, low)
    )
    return join_lookup(df, rules.select(*ALERT_THRESHOLDS), ["symbol"], how).withColumn(
        "band_state", state
    )


def generate_alerts(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return quotes outside their alert band, with alert_type, current_price and the breached threshold."""
    is_high = col("band_state") == "HIGH"
    return (
        with_band(quotes.filter(is_finite(col("close_price"))), rules)
        .filter(col("band_state").isin("HIGH", "LOW"))
        .select(
            *quotes.columns,
            when(is_high, HIGH_PRICE).otherwise(LOW_PRICE).alias("alert_type"),
            col("close_price").alias("current_price"),
            when(is_high, col("high_limit"))
            .otherwise(col("low_limit"))
            .alias("threshold"),
        )
    )
