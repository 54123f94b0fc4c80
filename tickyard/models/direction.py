"""Predict whether a symbol's next hourly close is higher, using logistic regression on returns and trading hours."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    tanh,
    try_divide,
)

from tickyard.functions.market_hours import is_trading_hour
from tickyard.functions.times import HOUR, timestamp_literal
from tickyard.models.holdout import HoldoutResult
from tickyard.operators.bars import bar_window, log_return, ohlc_bars
from tickyard.session import materialize

log = logging.getLogger(__name__)

# Returns are scaled by the symbol's mean absolute return over this many bars.
_SCALE_BARS = 24
_REGULARISATION = 0.01
_PROBABILITY_EPSILON = 1e-6


def build_direction_examples(quotes: DataFrame) -> DataFrame:
    """Build ``features`` and the ``went_up`` label for each bar that has a previous and a next bar.

    Features use only data available by the end of the bar's hour.
    """
    bars = ohlc_bars(quotes).withColumn("log_return", log_return())
    mean_abs_return = avg(F.abs("log_return")).over(
        bar_window().rowsBetween(1 - _SCALE_BARS, 0)
    )

    def scale_return(return_col: Column) -> Column:
        return coalesce(tanh(try_divide(return_col, 2 * mean_abs_return)), lit(0.0))

    is_next_hour_trading = is_trading_hour(col("bar_start") + lit(HOUR)).cast("double")
    features = array(
        scale_return(col("log_return")),
        scale_return(col("log_return")) * is_next_hour_trading,
        scale_return(lag("log_return").over(bar_window())),
        scale_return(F.log(col("bar_close") / col("bar_open"))),
        is_next_hour_trading,
        (col("log_return") == 0).cast("double") * (1 - is_next_hour_trading),
    )
    return bars.select(
        "symbol",
        "bar_start",
        "log_return",
        lead("bar_start").over(bar_window()).alias("next_start"),
        (lead("bar_close").over(bar_window()) > col("bar_close")).alias("went_up"),
        features.alias("features"),
    ).filter("log_return IS NOT NULL AND went_up IS NOT NULL")


def predict_direction(quotes: DataFrame, train_before: datetime) -> HoldoutResult:
    """Train on quotes before ``train_before``, score the bars from that time onward and report the ROC AUC."""
    examples = materialize(build_direction_examples(quotes)).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("went_up").cast("double"),
        }
    )
    cutoff = timestamp_literal(train_before)
    # The label comes from the next bar, so that bar must also end by the cutoff to avoid leakage.
    training = examples.filter(col("next_start") + lit(HOUR) <= cutoff)
    holdout = examples.filter(col("bar_start") >= cutoff)
    if training.isEmpty():
        scored = holdout.withColumn("estimate", lit(0.5))
    else:
        model = LogisticRegression(regParam=_REGULARISATION, family="binomial").fit(
            training
        )
        scored = model.transform(holdout).withColumn(
            "estimate", 1 - vector_to_array("probability")[0]
        )
    # Round away the floating-point noise that summation order introduces into the coefficients.
    probability = greatest(
        least(F.round("estimate", 6), lit(1 - _PROBABILITY_EPSILON)),
        lit(_PROBABILITY_EPSILON),
    )
    scored = scored.withColumn("up_probability", probability)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="up_probability")
    auc = None if holdout.isEmpty() else evaluator.evaluate(scored)
    log.info(
        "Direction model: area under the ROC curve on the held-out bars is %s", auc
    )
    return HoldoutResult(
        scored.select("symbol", "bar_start", "went_up", "up_probability"),
        {"area_under_roc": auc},
    )
