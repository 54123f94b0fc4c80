"""Watchlists: the comma-separated sets of symbols that users track."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, explode, split

from tickyard.operators.lookup import join_lookup


def explode_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct symbol. Symbols are not trimmed or normalized."""
    return watchlists.select(
        "watchlist_id", explode(array_distinct(split("symbols", ","))).alias("symbol")
    )


def filter_tracked_symbols(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter to watchlisted symbols without duplicating rows, adding the watchlist count as ``watchers``."""
    watchlist_counts = (
        explode_watchlist_members(watchlists)
        .groupBy("symbol")
        .agg(count("*").alias("watchers"))
    )
    return join_lookup(df, watchlist_counts, ["symbol"])
