"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tests.support import get_physical_plan
from tickyard.plans.catalog import discover_queries


@pytest.fixture
def plan(spark, data_dirs):
    return lambda name: get_physical_plan(
        discover_queries()[name](spark, data_dirs["sample"])
    )


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["price_alert_replay", "quote_response_outcomes", "series_response_outcomes"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not [
        operator
        for operator in parse_plan_operators(plan(name))
        if operator == "Exchange" or "Python" in operator
    ]


@pytest.mark.parametrize(
    "name",
    [
        "latest_stock_prices",
        "daily_stock_summary",
        "dashboard_symbol_metrics",
        "rolling_volatility",
        "ema_trend",
        "ohlc_sliding",
        "alert_episodes",
        "quality_report",
        "offset_gaps",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "name",
    ["topic_quote_decode", "provider_failover_rates", "series_response_outcomes"],
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("daily_stock_summary", "EqualTo(data_type,stock-data)", "kafka_offset"),
        ("recent_alerts", "GreaterThanOrEqual(event_ts,2025-01-09", "loaded_at"),
        ("return_drawdown", "GreaterThan(close_price,0.0)", "volume"),
        ("topic_quote_decode", "EqualTo(kafka_topic,stock-data)", "msg_key"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    plan_text = plan(name)
    assert pushed in re.search("PushedFilters: .*", plan_text).group()
    assert unread not in re.search("ReadSchema: .*", plan_text).group()


def test_traffic_stats_scan_topic_log_once(plan):
    assert parse_plan_operators(plan("topic_traffic_stats")).count("Scan") == 1


def test_anomaly_scoring_scans_quotes_once_after_fitting(plan):
    assert (
        len(re.findall("ReadSchema: .*close_price", plan("quote_anomaly_scores"))) == 1
    )
