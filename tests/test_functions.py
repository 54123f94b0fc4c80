"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from tickyard.functions import market_hours, prices, text_forms, times
from tickyard.operators.parsing import JsonObject


def assert_function_results(spark, function, cases: list[tuple]) -> None:
    """Check a column function against cases of the form ``(*arguments, expected)``."""
    *arguments, expected = zip(*cases)
    df = spark.createDataFrame(
        pa.table({f"argument_{n}": values for n, values in enumerate(arguments)})
    )
    actual = [row[0] for row in df.select(function(*map(col, df.columns))).collect()]
    assert list(zip(*arguments, actual)) == list(zip(*arguments, expected))


def test_to_double_accepts_only_finite_decimal_strings(spark):
    valid = [("12", 12.0), (" -1.5 ", -1.5), ("+.5", 0.5), ("2.", 2.0), ("1E-3", 0.001)]
    invalid = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "12d",
        "0x1p3",
        "1_0",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    assert_function_results(
        spark, text_forms.to_double, valid + [(text, None) for text in invalid]
    )


def test_to_bigint_accepts_point_zero_suffix_and_rejects_overflow(spark):
    valid = [("+7", 7), (" 12.0 ", 12), ("-9223372036854775808", -(2**63))]
    invalid = ["", "12.00", "12.5", "1e3", "9223372036854775808"]
    assert_function_results(
        spark, text_forms.to_bigint, valid + [(text, None) for text in invalid]
    )


def test_to_date_accepts_only_valid_complete_iso_dates(spark):
    invalid = ["2025-02-29", "2025-1-3", "2025-01", "2025-01-13 00:00:00", "0000-01-01"]
    assert_function_results(
        spark,
        text_forms.to_date,
        [(" 2024-02-29", date(2024, 2, 29))] + [(text, None) for text in invalid],
    )


def test_to_timestamp_accepts_only_epoch_seconds_or_naive_datetimes(spark):
    valid = [
        ("0", datetime(1970, 1, 1)),
        ("1736866800.0", datetime(2025, 1, 14, 15)),
        ("2025-01-14T15:00:00.5", datetime(2025, 1, 14, 15, 0, 0, 500_000)),
        ("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)),
    ]
    invalid = [
        "1736866800123",
        "-5",
        "2025-01-14",
        "2025-01-14 24:00:00",
        "2025-01-14T15:00:00Z",
        "2025-01-14 15:00:60",
    ]
    assert_function_results(
        spark, text_forms.to_timestamp, valid + [(text, None) for text in invalid]
    )


def test_array_parsing_returns_null_if_any_element_is_invalid(spark):
    invalid = [None, "", " ", "1 2", "--1", ".", "e5", "1e999", "NaN", "1d", "1\n"]
    assert_function_results(
        spark,
        text_forms.to_doubles,
        [([" 1", "2.5e1"], [1.0, 25.0])] + [(["1", text], None) for text in invalid],
    )
    invalid += ["1.0", "+", "9223372036854775808"]
    assert_function_results(
        spark,
        text_forms.to_integers,
        [([" 1", "+2"], [1, 2])] + [(["1", text], None) for text in invalid],
    )


def test_percent_change_rounds_half_away_from_zero(spark):
    cases = [
        (101.005, 100.0, 1.01),
        (98.995, 100.0, -1.01),
        (101.0049, 100.0, 1.0),
        (5.0, 0.0, None),
    ]
    assert_function_results(spark, prices.rounded_percent_change, cases)


def test_band_thresholds_are_exclusive_and_high_takes_precedence(spark):
    cases = [
        (20.0, 20.0, 10.0, "NORMAL"),
        (10.0, 20.0, 10.0, "NORMAL"),
        (20.01, 20.0, 10.0, "HIGH"),
        (0.0, 20.0, 10.0, "LOW"),
        (15.0, 10.0, 20.0, "HIGH"),
        (15.0, math.nan, math.nan, "NORMAL"),
    ]
    assert_function_results(spark, prices.band_state, cases)


def test_epoch_conversions_round_down_including_before_1970(spark):
    cases = [
        ("1970-01-01 00:00:01.9", 1),
        ("1969-12-31 23:59:59.9", -1),
        ("2025-03-09 02:30:00", 1_741_487_400),
    ]
    assert_function_results(
        spark,
        lambda text: times.to_epoch(text.cast("timestamp_ntz"), times.SECOND),
        cases,
    )
    assert_function_results(
        spark,
        times.date_of_epoch_millis,
        [(-1, date(1969, 12, 31)), (86_400_000, date(1970, 1, 2))],
    )


def test_timestamp_or_now_returns_utc(spark):
    aware_ts = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    now, utc_ts = (
        spark.range(1)
        .select(times.timestamp_or_now(None), times.timestamp_or_now(aware_ts))
        .first()
    )
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)
    assert utc_ts == datetime(2024, 12, 31, 23)


def test_trading_session_includes_open_and_excludes_close(spark):
    cases = [
        ("14:29:59.9", False),
        ("14:30:00", True),
        ("20:59:59.9", True),
        ("21:00:00", False),
    ]
    timestamp_cases = [(f"2025-01-14 {time}", in_session) for time, in_session in cases]
    assert_function_results(
        spark,
        lambda text: market_hours.is_session_time(text.cast("timestamp_ntz")),
        timestamp_cases,
    )


def test_trading_days_exclude_weekends_and_holidays():
    days = market_hours.list_trading_days(
        date(2024, 12, 27), date(2025, 1, 2), [date(2025, 1, 1)]
    )
    assert [day.day for day in days] == [27, 30, 31, 2]


def read_json(spark, documents: list[str], field_type: str, accessor) -> list:
    body = JsonObject(col("body"), {"x": field_type, "after": "double"})
    parsed_df = body.parse(spark.createDataFrame(pa.table({"body": documents})))
    return [row[0] for row in parsed_df.select(accessor(body)).collect()]


def test_is_object_accepts_only_a_single_well_formed_json_object(spark):
    valid = ["{}", ' {"x": "not a number"}\n', '{"other": [1, {"x": 2}]}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"x": 1',
        '{"x": 1}}',
        '{"x": 1} 2',
        "{'x': 1}",
        '{"x": NaN}',
        '{"x": {}',
    ]
    assert read_json(spark, valid + invalid, "double", JsonObject.is_object) == [
        True
    ] * 3 + [False] * len(invalid)


@pytest.mark.parametrize(
    ("kind", "value"),
    [("string", '"AB"'), ("map<string, struct<a string>>", '{"k":{"a": "1"}}')],
)
def test_is_object_matches_strict_parser_on_fuzzed_json(spark, kind, value):
    rng = random.Random(1)
    valid_json = f'{{"x": {value}, "other": ["v", {{}}], "after": 1.5}}'

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice([*'{}[]",:0.\t', "", "", "\\u", "null"])
        return text[:position] + inserted + text[position + rng.randrange(3) :]

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    documents = [mutate(valid_json) for _ in range(3000)] + [
        mutate(mutate(valid_json)) for _ in range(3000)
    ]
    results = read_json(spark, documents, kind, JsonObject.is_object)
    assert [
        text for text, actual in zip(documents, results) if actual != is_object(text)
    ] == []


@pytest.mark.parametrize(
    ("accessor", "kind", "cases"),
    [
        (
            "text",
            "string",
            {
                '"AB"': "AB",
                '""': "",
                '"12"': "12",
                '"true"': "true",
                '"{}"': "{}",
                '"\\"A"': '"A',
            },
        ),
        (
            "text",
            "string",
            dict.fromkeys(
                ["12", "-1.5e30", "1e999", "true", "false", "null", "[]", '{"a": "b"}']
            ),
        ),
        (
            "number",
            "double",
            {
                "12": 12.0,
                "-0.5": -0.5,
                '"12"': None,
                '"NaN"': None,
                "1e999": None,
                "true": None,
            },
        ),
        (
            "whole_number",
            "double",
            {"12.0": 12, "1.2e1": 12, "12.5": None, '"12"': None, "1e30": None},
        ),
        (
            "whole_number",
            "double",
            {"9007199254740993": 2**53 + 1, "9223372036854775808": None},
        ),
        (
            "as_written",
            "string",
            {
                "1736866800": "1736866800",
                "1736866800.0": "1736866800",
                '"1.7E9"': "1.7E9",
            },
        ),
        (
            "as_written",
            "double",
            {"1.5": "1.5", '"n/a"': "n/a", "null": None, "[1]": "[1]"},
        ),
        ("as_written", "bigint", {"7": "7", "45681874.0": "45681874", "7.5": "7.5"}),
    ],
)
def test_json_accessors_respect_field_types(spark, accessor, kind, cases):
    documents = [f'{{"x": {value}, "after": 1}}' for value in cases]
    actual = read_json(
        spark,
        documents,
        kind,
        lambda body: struct(getattr(body, accessor)("x"), body["after"]),
    )
    assert [tuple(pair) for pair in actual] == [
        (expected, 1.0) for expected in cases.values()
    ]
