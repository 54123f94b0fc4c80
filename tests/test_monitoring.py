"""Tests for checks that prefilter quotes by bar, using dense synthetic series with anomalies at bar boundaries."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    minutes_after_start,
    make_quote,
    run_sql,
    write_tables,
)
from tickyard.plans.catalog import discover_queries
from tickyard.plans.sql import load_expected_result_sql


def generate_dense_quotes() -> list[dict]:
    """Generate low-volatility quotes with rare spikes, gaps and flat periods near the stale-run threshold."""
    rng, ticks = random.Random(5), []
    for symbol in "ABCDEF":
        minute, price, stale_until = -30.0, 100.0, -30.0
        while minute < 7 * 24 * 60:
            if minute > stale_until:
                price = round(price + rng.choice([-0.01, 0, 0.01]), 2)
                stale_until = minute + (
                    rng.choice([7.5, 14, 15, 16, 40]) if rng.random() < 0.03 else 0
                )
            ticks.append(
                (
                    symbol,
                    minute,
                    price
                    * (rng.choice([0.9, 1.08, 1.2]) if rng.random() < 0.001 else 1),
                )
            )
            minute += (
                rng.choice([8, 15, 70])
                if rng.random() < 0.01
                else rng.choice([0, 0.5, 1, 2.5])
            )
    # For these two symbols, the longest gap between quotes falls within a single hour.
    ticks += [("ONE_HOUR", minute, 1.0) for minute in (1, 2, 40)]
    ticks += [("TWO_HOURS", minute, 1.0) for minute in (1, 58, 59, 61)]
    return [
        make_quote(symbol, minutes_after_start(minute), price, offset)
        for offset, (symbol, minute, price) in enumerate(ticks)
    ]


@pytest.fixture(scope="module")
def dense_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dense"), {"stock_quotes": generate_dense_quotes()}
    )


@pytest.mark.parametrize(
    "name",
    ["bad_tick_detection", "stale_price_runs", "symbol_freshness", "feed_availability"],
)
def test_checks_match_reference_sql_on_dense_series(spark, dense_data, name):
    expected = run_sql(dense_data, load_expected_result_sql()[name])
    assert expected.num_rows >= 5
    assert_same_rows(discover_queries()[name](spark, dense_data).toArrow(), expected)
