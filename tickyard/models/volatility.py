"""Forecast a symbol's daily volatility from its previous day, week and month.

Implements the heterogeneous autoregressive (HAR) model of Corsi (2009), adapted to be robust to price spikes.
It is fitted on square roots, uses medians instead of means, and excludes unpredictable jumps from training.
"""

import logging
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from tickyard.functions.market_hours import is_weekday
from tickyard.models.holdout import HoldoutResult
from tickyard.operators.bars import hourly_returns
from tickyard.session import materialize

log = logging.getLogger(__name__)

LOOKBACK_DAYS = (1, 5, 22)
MIN_RETURNS = 2
# A day is a jump if its square-root volatility differs from the monthly median by more than this factor.
_JUMP_FACTOR = 2
_REGULARISATION = 1e-4


def build_volatility_examples(quotes: DataFrame) -> DataFrame:
    """Build ``realized`` volatility, ``is_jump`` and ``features`` (from earlier days only) per symbol and day."""
    daily_volatility = (
        hourly_returns(quotes)
        .groupBy("symbol", col("bar_start").cast("date").alias("trade_date"))
        .agg(
            count("log_return").alias("returns"),
            sqrt(F.sum(F.pow("log_return", 2))).alias("realized"),
        )
        .filter(col("returns") >= MIN_RETURNS)
    )
    on_weekday = is_weekday(col("trade_date"))
    window = Window.partitionBy("symbol").orderBy("trade_date")
    # Ignore weekends: prices don't change, so those days have no predictive value.
    sqrt_vol = when(on_weekday, sqrt("realized"))
    prev_sqrt_vol = last(sqrt_vol, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    medians = [
        percentile_approx(sqrt_vol, 0.5).over(window.rowsBetween(-days, -1))
        for days in LOOKBACK_DAYS
    ]
    lag_features = [coalesce(median, prev_sqrt_vol, lit(0.0)) for median in medians]
    lower_bound = lag_features[-1] / _JUMP_FACTOR
    upper_bound = lag_features[-1] * _JUMP_FACTOR
    weekday_features = [
        lit(1.0),
        prev_sqrt_vol.isNull().cast("double"),
        *(least(value, upper_bound) for value in lag_features),
    ]
    features = array(
        *(when(on_weekday, value).otherwise(0.0) for value in weekday_features)
    )
    is_jump = prev_sqrt_vol.isNotNull() & (
        (sqrt("realized") > upper_bound) | (on_weekday & (sqrt_vol < lower_bound))
    )
    return daily_volatility.select(
        "symbol",
        "trade_date",
        "realized",
        features.alias("features"),
        is_jump.alias("is_jump"),
    )


def forecast_volatility(quotes: DataFrame, train_before: date) -> HoldoutResult:
    """Train on days before ``train_before``, forecast the remaining days and report the mean absolute error."""
    examples = materialize(build_volatility_examples(quotes)).withColumns(
        {"features": array_to_vector("features"), "label": sqrt("realized")}
    )
    training = examples.filter((col("trade_date") < train_before) & ~col("is_jump"))
    holdout = examples.filter(col("trade_date") >= train_before)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=_REGULARISATION, solver="normal")
            .fit(training)
            .transform(holdout)
        )
    forecast = F.pow(greatest("prediction", lit(0.0)), 2)
    scored = predictions.select(
        "symbol", "trade_date", "realized", forecast.alias("forecast")
    )
    mae = scored.agg(avg(F.abs(col("forecast") - col("realized")))).first()[0]
    log.info("Volatility model: mean absolute error on the held-out days is %s", mae)
    return HoldoutResult(scored, {"mean_absolute_error": mae})
