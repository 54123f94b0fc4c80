"""Test reports with approximate columns: exact columns must match, and estimates must be within their error bounds."""

import math

import pytest

from tests.support import assert_same_rows, run_sql
from tickyard.plans.catalog import discover_queries
from tickyard.plans.sql import load_reference_metric_sql

pytestmark = pytest.mark.parametrize("data", ["large", "awkward", "empty"])


@pytest.fixture
def compare(spark, data_dirs, data):
    """Return a function that checks the columns shared by a query and its exact reference, then pairs their rows."""

    def compare_and_pair_rows(
        query_name: str, key_columns: list[str]
    ) -> list[tuple[dict, dict]]:
        actual = discover_queries()[query_name](spark, data_dirs[data]).toArrow()
        reference = run_sql(data_dirs[data], load_reference_metric_sql()[query_name])
        shared_columns = [
            column for column in actual.column_names if column in reference.column_names
        ]
        assert_same_rows(
            actual.select(shared_columns), reference.select(shared_columns)
        )
        sort_keys = [(column, "ascending") for column in key_columns]
        return list(
            zip(
                actual.sort_by(sort_keys).to_pylist(),
                reference.sort_by(sort_keys).to_pylist(),
            )
        )

    return compare_and_pair_rows


def is_percentile(
    value: float, sorted_values: list[float], quantile: float, error: float
) -> bool:
    min_rank = math.floor((quantile - error) * len(sorted_values))
    max_rank = math.ceil((quantile + error) * len(sorted_values)) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= value
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def test_latency_percentiles(compare):
    for actual, reference in compare("latency_percentiles", ["load_date", "stage"]):
        assert actual["p50"] <= actual["p95"] <= actual["p99"]
        for percentile in (50, 95, 99):
            assert is_percentile(
                actual[f"p{percentile}"],
                reference["latencies"],
                percentile / 100,
                error=0.005,
            )


def test_suggested_thresholds(compare):
    for actual, reference in compare("threshold_suggestions", ["symbol"]):
        assert is_percentile(
            actual["suggested_low"], reference["prices"], 0.05, error=0.01
        )
        assert is_percentile(
            actual["suggested_high"], reference["prices"], 0.95, error=0.01
        )


def test_active_symbols_per_topic(compare):
    for actual, reference in compare(
        "topic_traffic_stats", ["kafka_topic", "grain", "period_start"]
    ):
        assert actual["distinct_keys"] == pytest.approx(
            reference["exact_keys"], rel=0.05
        )
