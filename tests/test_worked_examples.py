"""Small synthetic cases with hand-calculated results, used to cross-check the queries and their SQL."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests.support import (
    START,
    minutes_after_start,
    make_kafka_metadata,
    make_quote,
    make_raw_row,
    make_topic_record,
    make_quote_response,
    make_series_response,
    values,
    write_tables,
)
from tickyard.plans.catalog import discover_queries

DAY = date(2025, 1, 14)
NEXT_DAY = date(2025, 1, 15)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, tables: dict[str, list[dict]], **parameters):
        return discover_queries()[name](
            spark, write_tables(tmp_path, tables, files=1), **parameters
        )

    return run_query


def collect_rows(df) -> list[tuple]:
    return values(df, *df.columns)


def make_hourly_quote_tables(prices: list[float]) -> dict[str, list[dict]]:
    return {
        "stock_quotes": [
            make_quote("AAA", minutes_after_start(60 * hour), price, hour)
            for hour, price in enumerate(prices)
        ]
    }


def test_top_movers_are_ranked_by_close_to_close_change(run):
    closes = {
        "AAA": (100.0, 110.0),
        "BBB": (20.0, 22.0),
        "CCC": (50.0, 60.0),
        "DDD": (8.0, 6.0),
        "EEE": (5.0, 5.0),
    }
    quotes = [
        make_quote(symbol, minutes_after_start(day * MINUTES_PER_DAY), prices[day])
        for symbol, prices in closes.items()
        for day in (0, 1)
    ]
    quotes.append(make_quote("DDD", minutes_after_start(MINUTES_PER_DAY - 5), 80.0))
    assert collect_rows(run("daily_top_movers", {"stock_quotes": quotes})) == [
        (NEXT_DAY, "gainer", 1, "CCC", 50.0, 60.0, 20.0),
        (NEXT_DAY, "gainer", 2, "AAA", 100.0, 110.0, 10.0),
        (NEXT_DAY, "gainer", 3, "BBB", 20.0, 22.0, 10.0),
        (NEXT_DAY, "loser", 1, "DDD", 8.0, 6.0, -25.0),
    ]


def test_vwap_uses_only_positive_volumes(run):
    trades = [(10.0, 100), (20.0, 300), (30.0, None), (40.0, -5), (0.0, 1000)]
    result = run(
        "daily_vwap",
        {
            "stock_quotes": [
                make_quote("AAA", START, price, volume=volume)
                for price, volume in trades
            ]
        },
    )
    assert values(
        result, "quote_count", "mean_price", "total_volume", "turnover", "vwap"
    ) == [(4, 25, 400, 7000, 17.5)]


def test_moving_average_detects_crossovers_in_both_directions(run):
    result = run(
        "moving_average_trend", make_hourly_quote_tables([10.0] * 20 + [20.0, 1.0, 1.0])
    )
    assert [
        row[1:]
        for row in values(result, "bar_start", "ma_5", "ma_20", "crossover")[18:]
    ] == [
        (10.0, None, None),
        (10.0, 10.0, None),
        (12.0, 10.5, "up"),
        (10.2, 10.05, None),
        (8.4, 9.6, "down"),
    ]


def test_backtest_accrues_returns_only_on_bars_after_signal(run):
    result = run(
        "trend_signal_backtest",
        make_hourly_quote_tables([10.0, 20.0, 40.0, 30.0, 60.0, 30.0]),
        fast_bars=[1],
        slow_bars=[2, 9],
    )
    assert collect_rows(result) == [
        ("AAA", 1, 2, 3, 2, approx(0.75), approx(0.375), 3.0),
        ("AAA", 1, 9, 0, 0, 1.0, 1.0, 3.0),
    ]


def test_price_grid_forward_fills_missing_hours(run):
    quotes = [
        make_quote("AAA", minutes_after_start(minutes), price)
        for minutes, price in ((301, 1.0), (359, 2.0), (420, 3.0))
    ]
    result = run("hourly_price_grid", {"stock_quotes": quotes}, start=DAY, end=DAY)
    expected = [
        (minutes_after_start(300), 2.0, False),
        (minutes_after_start(360), 2.0, True),
        (minutes_after_start(420), 3.0, False),
        (minutes_after_start(480), 3.0, True),
    ]
    assert values(result, "grid_hour", "price", "carried") == expected


def test_value_at_risk_uses_second_worst_of_21_daily_returns(run):
    closes = {
        "AAA": [100.0, 60.0, 48.0] + [48.0] * 19,
        "BBB": [7.0] * 22,
        "SHORT": [1.0] * 20,
    }
    quotes = [
        make_quote(symbol, minutes_after_start(day * MINUTES_PER_DAY), price)
        for symbol in closes
        for day, price in enumerate(closes[symbol])
    ]
    watchlists = [
        {"watchlist_id": 1, "symbols": "AAA,BBB,AAA"},
        {"watchlist_id": 2, "symbols": "SHORT, AAA"},
    ]
    result = run(
        "watchlist_value_at_risk", {"stock_quotes": quotes, "watchlists": watchlists}
    )
    assert collect_rows(result) == [(1, 21, approx(0.1), approx(0.15))]


def test_completeness_lists_hours_without_valid_quotes(run):
    quotes = [
        make_quote("AAA", minutes_after_start(minutes), price)
        for minutes, price in ((0, 1.0), (59, 1.0), (60, 0.0), (300, 1.0))
    ]
    assert collect_rows(
        run("daily_completeness", {"stock_quotes": quotes}, start=DAY, end=NEXT_DAY)
    ) == [
        ("AAA", DAY, 2, "14,16,17,18,19", 2 / 7),
        ("AAA", NEXT_DAY, 0, "14,15,16,17,18,19,20", 0.0),
    ]


def test_reconciliation_counts_messages_by_stage_presence(run):
    tables = {
        "topic_records": [
            make_topic_record(offset, None) for offset in (1, 2, 3, 3, 5)
        ],
        "raw_quotes": [make_raw_row(1), make_raw_row(2)],
        "stock_quotes": [make_quote("AAA", START, 1.0, offset) for offset in (0, 1)],
    }
    result = run("stage_reconciliation", tables)
    assert values(
        result, "in_topic", "in_raw", "in_warehouse", "messages", "repeated_messages"
    ) == [
        (False, False, True, 1, 0),
        (True, False, False, 2, 1),
        (True, True, False, 1, 0),
        (True, True, True, 1, 0),
    ]


def test_load_history_reports_ongoing_and_resolved_stalls(run):
    load_times = [(-3, 1), (5, 41), (35, 42)]
    quotes = [
        make_quote(
            "AAA",
            START,
            1.0,
            ingested_at=minutes_after_start(ingest_minute),
            loaded_at=minutes_after_start(load_minute),
        )
        for ingest_minute, load_minute in load_times
    ]
    assert collect_rows(
        run("load_run_history", {"stock_quotes": quotes}, as_of=minutes_after_start(75))
    ) == [
        ("stock_quotes", minutes_after_start(0), 1, 0, 240.0, None),
        ("stock_quotes", minutes_after_start(40), 2, 1, 2160.0, 2400.0),
        ("stock_quotes", minutes_after_start(70), 0, 0, None, 1800.0),
    ]


def test_feed_availability_measures_gaps_on_days_with_quotes(run):
    market_open = datetime(2031, 3, 7, 14, 30)
    timestamps = [
        market_open + timedelta(seconds=second)
        for second in range(5, 23_400, 10)
        if not 1805 < second < 2155
    ]
    quotes = [
        make_quote("AAA", event_ts, 1.0)
        for event_ts in [*timestamps, market_open + timedelta(days=3, hours=1)]
    ]
    assert collect_rows(run("feed_availability", {"stock_quotes": quotes})) == [
        (date(2031, 3, 7), 1, 350.0, 350.0, 1 - 350 / 23_400, False),
        (date(2031, 3, 10), 2, 23_400.0, 19_800.0, 0.0, False),
    ]


def test_rate_limited_calls_are_detected_from_status_or_body(run):
    quote_responses = [
        make_quote_response(1, "", http_status=429),
        make_quote_response(2, '{"c": 429}'),
    ]
    quote_responses += [
        make_quote_response(3, '{"code": 429}', "twelvedata"),
        make_quote_response(
            4, '{"code": 400}', "twelvedata", fetched_at=minutes_after_start(1)
        ),
    ]
    series_responses = [
        make_series_response(
            1, {}, body='{"Error Message": "No.", "Note": "Slow down."}'
        ),
        make_series_response(2, {}),
    ]
    assert collect_rows(
        run(
            "provider_call_rates",
            {"quote_responses": quote_responses, "series_responses": series_responses},
        )
    ) == [
        ("alpha_vantage", DAY, 2, 2, 1, 1),
        ("finnhub", DAY, 2, 2, 1, 1),
        ("twelvedata", DAY, 2, 1, 1, 1),
    ]


def test_file_chart_uses_either_price_column_and_nulls_invalid_prices(run):
    quotes = [
        make_raw_row(1, event_ts="1736866860.0"),
        make_raw_row(2, close_price="N/A"),
        make_raw_row(3, event_ts="soon"),
    ]
    alerts = [
        make_raw_row(1, current_price=" -2 ", **make_kafka_metadata(9)),
        make_raw_row(2, file_path="upload.tmp"),
    ]
    result = run("dashboard_file_chart", {"raw_quotes": quotes, "raw_alerts": alerts})
    assert values(result, "raw_table", "point_no", "event_ts", "price") == [
        ("raw_alerts", 1, START, -2.0),
        ("raw_quotes", 1, START, None),
        ("raw_quotes", 2, minutes_after_start(1), 10.5),
    ]
