"""Code paths used only for large tables must return the same results as the default paths."""

import pytest

from tests.support import assert_same_rows, run_sql
from tickyard.plans.catalog import discover_queries
from tickyard.plans.sql import load_expected_result_sql
from tickyard.settings import (
    BROADCAST_BYTES,
    CLUSTER_BYTES,
    ROWS_PER_TASK,
    TWO_PASS_BYTES,
)


@pytest.fixture(scope="module")
def results(spark, data_dirs, run_ahead):
    """Run the queries in a session whose size thresholds treat every table as large."""
    session = spark.newSession()
    for setting, value in {
        BROADCAST_BYTES: 0,
        CLUSTER_BYTES: 0,
        TWO_PASS_BYTES: 0,
        ROWS_PER_TASK: 100,
    }.items():
        session.conf.set(setting.key, value)

    def run_query(name: str):
        return discover_queries()[name](session, data_dirs["awkward"]).toArrow()

    return run_ahead(test_methods_for_large_tables_return_the_stated_result, run_query)


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_quote_merge",
        "raw_zone_compaction",
        "latest_stock_prices",
        "dashboard_symbol_metrics",
        "chart_downsample",
        "market_overview",
        "ohlc_sliding",
        "market_beta",
        "watchlist_performance",
        "official_close_check",
        "alert_follow_through",
        "bad_tick_detection",
        "stale_price_runs",
        "symbol_freshness",
    ],
)
def test_methods_for_large_tables_return_the_stated_result(
    request, results, data_dirs, name
):
    assert_same_rows(
        results[request.node.name].result(),
        run_sql(data_dirs["awkward"], load_expected_result_sql()[name]),
    )
