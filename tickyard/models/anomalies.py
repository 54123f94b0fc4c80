"""Anomaly detection that scores quotes against per-symbol baselines instead of hand-tuned thresholds.

Each quote has three measures: its price relative to the symbol's level in the preceding hours, its volume, and
the delay between its event time and Kafka timestamp. A symbol's profile holds the centre and spread of each. Both
are estimated from percentiles, so they are robust to the outliers being detected. For a given profile there is no
look-ahead: a quote's score doesn't depend on any quote with a later event time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    percentile,
    rint,
    signum,
    struct,
    when,
)

from tickyard.functions.times import MILLISECOND, from_epoch, seconds_between
from tickyard.operators.bars import BAR_KEY, bar_window, with_bar_start
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize_as_parquet

ANOMALY_SCORE = 6.0
# The price level is the median over this many preceding hours with quotes, so one bad hour doesn't skew it.
LEVEL_HOURS = 3
# Minimum spread per measure, so that a very stable symbol isn't flagged for negligible deviations.
MIN_SPREAD = {"price": 0.002, "volume": 0.25, "timing": 0.5}
# Percentiles are computed from histograms with this many bins per minimum spread.
_BINS_PER_SPREAD = 10
# The 10th and 90th percentiles of a normal distribution are this many standard deviations apart.
_NORMAL_INTERDECILE_RANGE = 2.5631


def build_quote_histograms(quotes_df: DataFrame) -> DataFrame:
    """Return the ``count`` of valid quotes per symbol, ``measure`` and ``bin``; prices are also grouped by hour.

    Price levels and profiles are both derived from this table, so fitting scans the quotes only once.
    """
    bins = map_from_arrays(
        lit(list(MIN_SPREAD)),
        array(*(_round_to_bin(_measure_columns()[name], name) for name in MIN_SPREAD)),
    )
    binned_df = with_bar_start(quotes_df).select(
        *BAR_KEY, explode(bins).alias("measure", "bin")
    )
    hour = when(col("measure") == "price", col("bar_start")).alias("bar_start")
    return materialize_as_parquet(
        binned_df.groupBy("symbol", "measure", hour, "bin").count(), "histograms"
    )


def compute_quote_measures(quotes_df: DataFrame, histograms_df: DataFrame) -> DataFrame:
    """Return the valid quotes with their log-scaled price, volume and timing measures.

    The histograms must cover these quotes and any earlier history. The price measure is null in a symbol's first hour.
    """
    measures = _measure_columns()
    return join_lookup(
        with_bar_start(quotes_df), _compute_price_levels(histograms_df), BAR_KEY, "left"
    ).select(
        "symbol",
        "event_ts",
        "kafka_partition",
        "kafka_offset",
        "close_price",
        "volume",
        (measures["price"] - col("level")).alias("price_measure"),
        measures["volume"].alias("volume_measure"),
        measures["timing"].alias("timing_measure"),
    )


def fit_profiles(histograms_df: DataFrame) -> DataFrame:
    """Return one row per symbol with each measure's centre and spread. It can be persisted to score later quotes."""
    baseline = when(col("measure") == "price", col("level")).otherwise(0)
    joined_df = join_lookup(
        histograms_df, _compute_price_levels(histograms_df), BAR_KEY, "left"
    )
    p10, median, p90 = (col("percentiles")[i] for i in range(3))

    def build_profile(name: str) -> Column:
        spread = greatest(
            (p90 - p10) / _NORMAL_INTERDECILE_RANGE, lit(MIN_SPREAD[name])
        )
        stats = struct(median.alias("centre"), spread.alias("spread"))
        return F.max(when(col("measure") == name, stats)).alias(f"{name}_profile")

    deciles_df = _histogram_percentiles(
        joined_df.withColumn("bin", col("bin") - baseline),
        ["symbol", "measure"],
        [0.1, 0.5, 0.9],
    )
    return deciles_df.groupBy("symbol").agg(*map(build_profile, MIN_SPREAD))


def score_quotes(
    measures_df: DataFrame, profiles_df: DataFrame, threshold: float = ANOMALY_SCORE
) -> DataFrame:
    """Add a robust z-score per measure, and the maximum absolute score as ``anomaly_score``.

    When that exceeds ``threshold``, ``cause`` names the measure responsible. The volume score is null if the volume
    is null, and all scores are null if the symbol has no profile.
    """
    scores = {
        f"{name}_score": expr(
            f"({name}_measure - {name}_profile.centre) / {name}_profile.spread"
        )
        for name in MIN_SPREAD
    }
    max_score = col("anomaly_score")
    cause = coalesce(
        *(when(F.abs(f"{name}_score") == max_score, name) for name in MIN_SPREAD)
    )
    return (
        join_lookup(measures_df, profiles_df, ["symbol"], "left")
        .withColumns(scores)
        .withColumn("anomaly_score", greatest(*map(F.abs, scores)))
        .withColumn("cause", when(max_score > threshold, cause))
        .withColumn("is_anomaly", col("cause").isNotNull())
        .drop(
            *(
                f"{name}_{suffix}"
                for name in MIN_SPREAD
                for suffix in ("measure", "profile")
            )
        )
    )


def _measure_columns() -> dict[str, Column]:
    delay = seconds_between(
        col("event_ts"), from_epoch(col("kafka_timestamp"), MILLISECOND)
    )
    return {
        "price": log("close_price"),
        "volume": _signed_log(col("volume")),
        "timing": _signed_log(delay),
    }


def _compute_price_levels(histograms_df: DataFrame) -> DataFrame:
    medians_df = _histogram_percentiles(
        histograms_df.filter(col("measure") == "price"), BAR_KEY, [0.5]
    )
    lookback_window = bar_window().rowsBetween(-LEVEL_HOURS, -1)
    return medians_df.select(
        *BAR_KEY,
        percentile(col("percentiles")[0], 0.5).over(lookback_window).alias("level"),
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _round_to_bin(value: Column, measure: str) -> Column:
    bin_width = MIN_SPREAD[measure] / _BINS_PER_SPREAD
    return rint(value / bin_width) * bin_width


def _histogram_percentiles(
    histograms_df: DataFrame, keys: Sequence[str], quantiles: list[float]
) -> DataFrame:
    """Compute count-weighted percentiles per group. Log scaling keeps the bin count low even for the busiest symbol."""
    return histograms_df.groupBy(*keys).agg(
        percentile("bin", quantiles, col("count")).alias("percentiles")
    )
