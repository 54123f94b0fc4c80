"""Volatility, market exposure and correlation of hourly returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_samp,
    when,
)

from tickyard.operators.bars import bar_window, hourly_returns
from tickyard.operators.components import connected_components
from tickyard.operators.correlation import pairwise_correlation
from tickyard.operators.lookup import join_lookup
from tickyard.session import materialize


def is_non_constant(column: str) -> Column:
    """Return an aggregate expression that is true if the column's values are not all equal.

    Comparing min and max avoids the floating-point error of a variance check.
    """
    return F.min(column) < F.max(column)


def rolling_volatility(quotes: DataFrame, window_size: int = 24) -> DataFrame:
    """Compute the sample standard deviation of log returns over each symbol's last ``window_size`` hourly bars."""
    rolling_window = bar_window().rowsBetween(1 - window_size, 0)
    return hourly_returns(quotes).select(
        "symbol",
        "bar_start",
        "log_return",
        count("log_return").over(rolling_window).alias("return_count"),
        stddev_samp("log_return").over(rolling_window).alias("volatility"),
    )


def market_beta(quotes: DataFrame, min_returns: int = 3) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the market return (the hourly mean across symbols)."""
    returns = materialize(
        hourly_returns(quotes).filter(col("log_return").isNotNull()).drop("bar_close")
    )
    market_returns = returns.groupBy("bar_start").agg(
        avg("log_return").alias("market_return")
    )
    regression_cols = ("log_return", "market_return")
    return (
        join_lookup(returns, market_returns, ["bar_start"])
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            when(is_non_constant("market_return"), regr_slope(*regression_cols)).alias(
                "beta"
            ),
            when(
                is_non_constant("market_return"), regr_intercept(*regression_cols)
            ).alias("alpha"),
            when(
                is_non_constant("market_return") & is_non_constant("log_return"),
                regr_r2(*regression_cols),
            ).alias("r_squared"),
        )
        .filter(col("return_count") >= min_returns)
    )


def compute_return_correlation(
    quotes: DataFrame, min_shared_hours: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for each symbol pair over their overlapping hours."""
    return pairwise_correlation(hourly_returns(quotes), min_shared_hours)


def find_correlation_clusters(
    quotes: DataFrame, min_correlation: float = 0.5, min_shared_hours: int = 20
) -> DataFrame:
    """Find the connected components of the symbol correlation graph, labelling each with its minimum symbol."""
    returns = materialize(hourly_returns(quotes).drop("bar_close"))
    edges = materialize(
        pairwise_correlation(returns, min_shared_hours)
        .filter(col("correlation") >= min_correlation)
        .select(col("symbol_a").alias("source"), col("symbol_b").alias("target"))
    )
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"), lit(1).alias("links")
    )
    node_rows = endpoints.union(returns.select("symbol", lit(0)))
    members = materialize(
        connected_components(
            node_rows.groupBy("node").agg(F.sum("links").alias("link_count")), edges
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_symbol"), count("*").alias("cluster_size")
    )
    return join_lookup(members, clusters, ["component"]).select(
        col("node").alias("symbol"), "cluster_symbol", "cluster_size", "link_count"
    )
