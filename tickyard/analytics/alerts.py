"""Analysis of the alert rules and of the alerts they raised."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, nullif, sequence, when

from tickyard.functions.offsets import (
    count_distinct_offsets,
    aggregate_offset_bitmap,
    offset_word_index,
)
from tickyard.functions.percentiles import approximate_percentiles
from tickyard.functions.prices import (
    HIGH_PRICE,
    LOW_PRICE,
    finite_or_null,
    is_tradable,
    percent_change,
)
from tickyard.functions.times import HOUR, to_epoch
from tickyard.operators.bars import quote_order, filter_valid_quotes
from tickyard.operators.lookup import join_lookup
from tickyard.operators.ordering import forward_fill
from tickyard.operators.rules import generate_alerts, with_band
from tickyard.operators.sessions import Sessionizer
from tickyard.sources.tables import union_all

EPISODE_GAP = timedelta(minutes=30)


def _filter_price_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(
        col("symbol").isNotNull()
        & col("event_ts").isNotNull()
        & col("alert_type").isin(HIGH_PRICE, LOW_PRICE)
    )


def find_symbols_without_rule(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """The quoted symbols that can never alert."""
    symbols = (
        quotes.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("quote_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    # An anti join would be pushed below the aggregation, where it meets every quote of the busiest symbol.
    covered = rules.select("symbol", lit(True).alias("has_rule"))
    return (
        symbols.join(covered, "symbol", "left")
        .filter("has_rule IS NULL")
        .drop("has_rule")
    )


def reconcile_alerts(
    quotes: DataFrame, alerts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Stored alerts against those that today's rules raise on the stored quotes; a message counts once."""
    expected = generate_alerts(
        quotes.filter(col("event_ts").isNotNull()), rules
    ).withColumn("is_stored", lit(False))
    stored = _filter_price_alerts(alerts).withColumn("is_stored", lit(True))
    keys = ["symbol", "alert_date", "alert_type"]
    return (
        union_all([expected, stored])
        .withColumn("alert_date", col("event_ts").cast("date"))
        .groupBy(*keys, "kafka_topic", "kafka_partition", offset_word_index())
        .agg(
            aggregate_offset_bitmap(~col("is_stored")).alias("expected"),
            aggregate_offset_bitmap(col("is_stored")).alias("stored"),
        )
        .groupBy(*keys)
        .agg(
            count_distinct_offsets("expected").alias("expected_alerts"),
            count_distinct_offsets("stored").alias("stored_alerts"),
        )
        .withColumn("difference", col("stored_alerts") - col("expected_alerts"))
    )


def sessionize_alerts(alerts: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Floods of alerts as one row per symbol, type and stretch without a longer pause than ``gap``."""
    # Negating low prices lets one maximum find the extreme of either type.
    direction = when(col("alert_type") == HIGH_PRICE, 1).otherwise(-1)
    events = _filter_price_alerts(alerts).withColumns(
        {
            "alert_count": lit(1),
            "extreme_price": direction * finite_or_null(col("current_price")),
        }
    )
    sessionizer = Sessionizer(
        ["symbol", "alert_type"], gap, {"alert_count": F.sum, "extreme_price": F.max}
    )
    return (
        sessionizer.sessions(events, "event_ts")
        .withColumnsRenamed(
            {"session_start": "episode_start", "session_end": "episode_end"}
        )
        .withColumn("extreme_price", direction * col("extreme_price"))
    )


def compute_alert_follow_through(
    alerts: DataFrame, quotes: DataFrame, horizon: timedelta = HOUR
) -> DataFrame:
    """Each alert with its symbol's last quote in the ``horizon`` after it.

    Alerts aren't paired with quotes. Each is placed in its symbol's timeline at the end of its horizon,
    where it picks up the quote before it. Quotes that are nowhere near an alert are left out beforehand.
    """
    signals = alerts.filter(
        col("symbol").isNotNull()
        & col("event_ts").isNotNull()
        & is_tradable(col("current_price"))
    ).select(
        "symbol",
        (col("event_ts") + lit(horizon)).alias("moment"),
        "alert_type",
        "kafka_offset",
        col("event_ts").alias("alert_ts"),
        col("current_price").alias("alert_price"),
    )
    periods = sequence(
        to_epoch(col("alert_ts"), horizon), to_epoch(col("moment"), horizon)
    )
    watched = signals.select("symbol", explode(periods).alias("period")).distinct()
    ticks = filter_valid_quotes(quotes).withColumn(
        "period", to_epoch(col("event_ts"), horizon)
    )
    prices = (
        join_lookup(ticks, watched, ["symbol", "period"])
        .groupBy(col("event_ts").alias("moment"), "symbol")
        .agg(F.max(quote_order()).alias("quote"))
    )
    # Quotes have no alert_ts, so they sort before the alerts of the same moment.
    timeline = forward_fill(
        union_all([prices, signals]), ["symbol"], ["moment", "alert_ts"], "quote"
    )
    later = when(col("quote.event_ts") > col("alert_ts"), col("quote"))
    return timeline.filter(col("alert_ts").isNotNull()).select(
        *signals.drop("moment").columns,
        later["event_ts"].alias("later_ts"),
        later["close_price"].alias("later_price"),
        percent_change(later["close_price"], col("alert_price")).alias("change_pct"),
    )


def suggest_limits(
    quotes: DataFrame, rules: DataFrame, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Limits at two percentiles of each symbol's prices, beside how often its present rule fires."""
    return (
        with_band(filter_valid_quotes(quotes), rules, how="left")
        .groupBy("symbol")
        .agg(
            count("*").alias("quote_count"),
            approximate_percentiles("close_price", [low, high]).alias("suggested"),
            F.max("low_limit").alias("low_limit"),
            F.max("high_limit").alias("high_limit"),
            avg((nullif("band_state", lit("NO_RULE")) != "NORMAL").cast("int")).alias(
                "firing_share"
            ),
        )
        .select(
            "symbol",
            "quote_count",
            col("suggested")[0].alias("suggested_low"),
            col("suggested")[1].alias("suggested_high"),
            "low_limit",
            "high_limit",
            "firing_share",
        )
    )
