"""Portfolio analytics that treat each watchlist as an equal-weighted portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, greatest, product, row_number

from tickyard.feeds.watchlists import explode_watchlist_members
from tickyard.operators.bars import daily_closes
from tickyard.operators.lookup import join_lookup

INDEX_BASE = 100


def compute_daily_returns(watchlists: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the mean member return per watchlist and date, ignoring members without a return."""
    member_return = (col("day_close") / col("previous_close") - 1).alias(
        "member_return"
    )
    returns = (
        daily_closes(quotes).select("symbol", "trade_date", member_return).dropna()
    )
    # Each watchlist fans out to one row per member and day, so repartition before the explode and join.
    # Downstream aggregations and windows by watchlist then need no further shuffle.
    num_partitions = int(
        watchlists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        join_lookup(
            explode_watchlist_members(
                watchlists.repartition(num_partitions, "watchlist_id")
            ),
            returns,
            ["symbol"],
        )
        .groupBy("watchlist_id", "trade_date")
        .agg(
            count("*").alias("priced_members"),
            avg("member_return").alias("daily_return"),
        )
    )


def compute_performance(watchlists: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute daily returns and the compounded index value from a base of 100."""
    growth = product(1 + col("daily_return")).over(
        Window.partitionBy("watchlist_id").orderBy("trade_date")
    )
    return compute_daily_returns(watchlists, quotes).withColumn(
        "index_value", INDEX_BASE * growth
    )


def compute_value_at_risk(
    watchlists: DataFrame, quotes: DataFrame, exceedance_period: int = 20
) -> DataFrame:
    """Compute historical one-day value at risk (VaR) and expected shortfall.

    The tail probability is ``1 / exceedance_period``, so 20 gives the 95% confidence level.
    Watchlists with fewer than ``exceedance_period`` days of returns are excluded.
    """
    window = Window.partitionBy("watchlist_id")
    loss = -col("daily_return")
    ranked = compute_daily_returns(watchlists, quotes).withColumns(
        {
            "day_count": count("*").over(window),
            "rank": row_number().over(window.orderBy("daily_return")),
        }
    )
    return (
        ranked.filter(
            (col("day_count") >= exceedance_period)
            & (col("rank") <= ceil(col("day_count") / exceedance_period))
        )
        .groupBy("watchlist_id", "day_count")
        .agg(
            F.min(loss).alias("value_at_risk"),
            greatest(avg(loss), F.min(loss)).alias("expected_shortfall"),
        )
    )
