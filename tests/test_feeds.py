"""Test the messages that producers publish to topics. All responses are synthetic."""

import json
import math
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    START,
    minutes_after_start,
    to_epoch_millis,
    make_quote_response,
    make_alert_rule,
    run_sql,
    make_series_bar,
    make_series_response,
    table,
    values,
)
from tickyard.feeds import live, series
from tickyard.plans.feeds import quote_message_replay
from tickyard.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
)


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path))


@pytest.fixture
def rules(spark):
    return table(spark, "alert_thresholds", [make_alert_rule()])


def read_messages(topics: FolderTopics, topic: str = "stock-data") -> list[dict]:
    records = [
        record for record in topics.read().collect() if record.kafka_topic == topic
    ]
    messages = [json.loads(record.msg_value) for record in records]
    assert [record.msg_key.decode() for record in records] == [
        message["symbol"] for message in messages
    ]
    return messages


def test_fallback_quote_is_published_once_with_alert(spark, topics, rules):
    responses = [
        make_quote_response(1, "<html>", poll_id=1),
        make_quote_response(
            2,
            '{"price": "25.5"}',
            "twelvedata",
            poll_id=1,
            fetched_at=minutes_after_start(0.01),
        ),
    ]
    for _ in range(2):
        live.publish_live_quotes(
            table(spark, "quote_responses", responses), rules, topics
        )

    [quote] = read_messages(topics)
    assert datetime.fromisoformat(quote.pop("processed_at")) > START
    null_fields = dict.fromkeys(["open", "high", "low", "volume"])
    assert quote == {
        "symbol": "AAA",
        "timestamp": 1736866800,
        "close": 25.5,
        "source": "twelvedata",
        **null_fields,
    }
    alert_fields = {
        "alert_type": "HIGH_PRICE",
        "current_price": 25.5,
        "threshold": 20.0,
    }
    assert read_messages(topics, "stock-alerts") == [
        {"symbol": "AAA", **alert_fields, "timestamp": "2025-01-14T15:00:00.000000"}
    ]


def test_rerun_does_not_alert_on_unpublished_quote(spark, topics, rules):
    responses = [
        make_quote_response(1, '{"price": "15"}', "twelvedata", poll_id=1),
        make_quote_response(2, '{"c": 25}', poll_id=1),
    ]
    for logged_responses in (responses[:1], responses):
        live.publish_live_quotes(
            table(spark, "quote_responses", logged_responses), rules, topics
        )
    assert [quote["close"] for quote in read_messages(topics)] == [15.0]
    assert read_messages(topics, "stock-alerts") == []


def test_alerts_are_published_when_quote_topic_is_unavailable(spark, tmp_path, rules):
    class QuoteTopicDown(FolderTopics):
        def publish(self, topic, records, batch=None):
            if topic == "stock-data":
                raise ConnectionError(topic)
            super().publish(topic, records, batch)

    topics = QuoteTopicDown(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        live.publish_live_quotes(
            table(spark, "quote_responses", [make_quote_response(1, '{"c": 0}')]),
            rules,
            topics,
        )
    assert [alert["alert_type"] for alert in read_messages(topics, "stock-alerts")] == [
        "LOW_PRICE"
    ]


def test_daily_history_defaults_to_thirty_days_and_reports_rejections(
    spark, topics, caplog
):
    bars_by_date = {f"2024-12-{day:02}": make_series_bar() for day in range(1, 32)}
    responses = [
        make_series_response(1, bars_by_date),
        make_series_response(
            2, {**bars_by_date, "2024-01-02": make_series_bar(volume="1.5")}
        ),
        make_series_response(3, bars_by_date, body='{"Note": "Slow down."}'),
    ]
    publish_result = series.publish_daily_history(
        table(spark, "series_responses", responses), topics
    )

    bars = sorted(read_messages(topics), key=lambda message: message["date"])
    assert [bar.pop("date") for bar in bars] == sorted(bars_by_date)[1:]
    assert datetime.fromisoformat(bars[0].pop("processed_at")) > START
    ohlcv = {"open": 9.0, "high": 11.0, "low": 8.0, "close": 10.0, "volume": 100}
    assert bars[0] == {
        "symbol": "AAA",
        **ohlcv,
        "source": "alpha_vantage_historical",
        "data_type": "daily",
    }
    assert values(publish_result.rejected, "response_id", "outcome") == [
        (2, "bad_bar"),
        (3, "rate_limited"),
    ]
    assert "Rejected 1 series responses: bad_bar" in caplog.text


def test_only_latest_intraday_bar_is_validated_and_published(spark, topics):
    invalid_earlier_bars = {
        "2025-01-14 10:01:00": make_series_bar("10.5"),
        "2025-01-14 10:00:00": make_series_bar("n/a"),
    }
    invalid_latest_bars = {
        "2025-01-14 10:00:00": make_series_bar(),
        "2025-01-14 10:01:00": make_series_bar("n/a"),
    }
    responses = [
        make_series_response(1, invalid_earlier_bars, daily=False),
        make_series_response(2, invalid_latest_bars, daily=False),
    ]
    publish_result = series.publish_intraday_bars(
        table(spark, "series_responses", responses), topics
    )
    assert [(bar["timestamp"], bar["close"]) for bar in read_messages(topics)] == [
        ("2025-01-14 10:01:00", 10.5)
    ]
    assert values(publish_result.rejected, "response_id") == [2]


def test_ohlcv_fields_must_be_strings_but_extra_fields_may_be_numeric(spark):
    bars = [
        make_series_bar() | {"6. split": 1},
        make_series_bar() | {"4. close": 10.0},
        "no bar",
    ]
    responses = [
        make_series_response(response_id, {"2025-01-13": bar})
        for response_id, bar in enumerate(bars)
    ]
    parsed_df = series.parse_series(table(spark, "series_responses", responses))
    assert values(parsed_df, "response_id", "outcome") == [
        (0, "accepted"),
        (1, "bad_bar"),
        (2, "bad_bar"),
    ]


def test_parser_requires_single_json_object_and_keeps_last_duplicate_key(spark):
    bodies = [
        '{"c":1}],"x":[1',
        '{"c":1},{"c":2}',
        '{"c":1}]}',
        '{"c":1,"o":"x","t":1,"t":2}',
        '{"c":1,"c":2}',
    ]
    parsed_df = live.parse_responses(
        table(
            spark,
            "quote_responses",
            [make_quote_response(*args) for args in enumerate(bodies)],
        )
    )
    expected = [("bad_body", None)] * 3 + [("ok", 1.0), ("ok", 2.0)]
    assert [
        row[1:] for row in values(parsed_df, "response_id", "outcome", "price")
    ] == expected


def test_series_bars_are_deduplicated_by_date(spark):
    response = make_series_response(
        1,
        {
            "2025-01-13": make_series_bar("n/a"),
            "2025-01-10": make_series_bar("1"),
            "twin": make_series_bar("2"),
        },
    )
    response["body"] = response["body"].replace("twin", "2025-01-13")
    bars_df = series.extract_daily_bars(table(spark, "series_responses", [response]))
    assert values(bars_df, "bar_date", "close_price") == [
        ("2025-01-10", 1.0),
        ("2025-01-13", 2.0),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_replayed_messages_match_stored_quotes(spark, data_dirs, data):
    expected = Counter()
    for row in run_sql(
        data_dirs[data], "FROM stock_quotes WHERE event_ts IS NOT NULL"
    ).to_pylist():
        prices = {
            name: row[f"{name}_price"] for name in ("open", "high", "low", "close")
        }
        fields = {
            name: price if price is None or math.isfinite(price) else None
            for name, price in prices.items()
        }
        fields |= {name: row[name] for name in ("symbol", "volume", "processed_at")}
        fields |= {
            "timestamp": to_epoch_millis(row["event_ts"]) // 1000,
            "source": row["data_source"],
        }
        metadata = (
            row["kafka_partition"],
            row["kafka_offset"],
            "stock-data",
            row["symbol"] or None,
        )
        expected[*metadata, frozenset(fields.items())] += 1

    actual = Counter()
    for *metadata, payload in quote_message_replay(spark, data_dirs[data]).collect():
        fields = json.loads(payload)
        if fields["processed_at"]:
            fields["processed_at"] = datetime.strptime(
                fields["processed_at"], "%Y-%m-%dT%H:%M:%S.%f"
            )
        actual[*metadata, frozenset(fields.items())] += 1
    assert actual == expected


def test_converts_between_kafka_rows_and_topic_records(spark):
    kafka_df = spark.sql(
        "SELECT X'41' key, X'7B7D' value, 'stock-data' topic, 3 partition, 17L offset, timestamp_millis(5) timestamp"
    )
    records_df = from_kafka(kafka_df)
    assert records_df.dtypes == table(spark, "topic_records", []).dtypes
    assert tuple(records_df.first()) == ("stock-data", 3, 17, 5, b"A", b"{}")
    assert to_kafka(records_df).first().asDict() == {"key": b"A", "value": b"{}"}


def test_kafka_uri_subscribes_to_both_topics_from_earliest_offset(spark, tmp_path):
    assert isinstance(open_topics(spark, str(tmp_path)), FolderTopics)
    topics = open_topics(spark, "kafka://broker.invalid:9092")
    assert topics == KafkaTopics(spark, "broker.invalid:9092")
    assert topics.read_options().items() >= {
        ("subscribe", "stock-data,stock-alerts"),
        ("startingOffsets", "earliest"),
    }
    assert topics.write_options()["kafka.acks"] == "all"
