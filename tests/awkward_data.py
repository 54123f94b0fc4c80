"""Small input tables dominated by edge cases. All data is synthetic, including the malformed text.

Values are drawn from short lists so that ties, duplicates and boundary values are frequent. The data is skewed:
one symbol accounts for over a third of the rows.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import (
    make_kafka_metadata,
    to_epoch_millis,
    make_alert_rule,
    make_series_bar,
)

SYMBOLS = ["QAVOLX"] * 6 + [
    "AAA",
    "BBB",
    "FLAT",
    "aaa",
    " AAA",
    "",
    'Q"\\',
    "ÖRV",
    "\U0001f4c8",
    "Ａ",
    "ELEVEN_CHAR",
]
PRICES = [100.0, 100.0, 100.0, 100.005, 101.0, 108.0, 108.01, 92.0, 90.0, 250.5]
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]
NUMBER_STRINGS = [
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "1,5",
    "1e400",
    "12d",
    "0x10",
    "1_0",
    " 7.25 ",
    "-3",
    "+.5",
    "2E3",
    "5\n",
]
INTEGER_STRINGS = [
    "",
    "12.0",
    "12.00",
    "12.5",
    " +7 ",
    "1e3",
    "9223372036854775808",
    "-100.0",
]
TIMESTAMP_STRINGS = [
    "",
    "0",
    "1736866800.0",
    "1736866800123",
    " 2025-01-14T15:00:00.5 ",
    "2025-01-14T15:00:00.1234567",
    "2025-01-14T15:00:00Z",
    "2025-01-14 24:00:00",
    "2025-02-30 10:00:00",
    "2025-01-14",
    "2025-1-4 1:00:00",
    "2025-03-09 02:30:00",
    "-5",
]
DATE_STRINGS = [
    "2025-01-13",
    " 2024-02-29 ",
    "2025-02-29",
    "2025-1-3",
    "2025-01-13 00:00:00",
    "",
]
JSON_VALUES = [None, True, "12.5", "", "n/a", [1], {"a": 1}, 0, -3, 12.0, 12.5, 10**20]
MALFORMED_JSON_OBJECTS = ["{'c': 1}", '{"c": 1} x', '{"c": 1}{"c": 2}', '{"c": 1']
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"c": 1}]',
    "<html>",
    *MALFORMED_JSON_OBJECTS,
]
# The first day precedes the reporting period. The last is the DST transition, when New York skips 02:00 to 03:00.
DAYS = [
    datetime(2024, 11, 29),
    *(datetime(2024, 12, 20) + timedelta(days=n) for n in range(29)),
    datetime(2025, 3, 9),
]
MINUTES_OF_DAY = [0, 150, 869, *range(870, 990, 5), 1259, 1260, 1439]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives, alternative_prob: float = 0.08):
        return (
            self.choice(alternatives) if self.random() < alternative_prob else default
        )

    def symbol(self) -> str | None:
        return self.mostly(self.choice(SYMBOLS), [None], 0.03)

    def moment(self) -> datetime:
        day = self.mostly(datetime(2025, 1, 9), DAYS, 0.8)
        minutes = self.choice(MINUTES_OF_DAY)
        seconds = self.mostly(0, [0.000001, 0.5, 10, 59], 0.3)
        return day + timedelta(minutes=minutes, seconds=seconds)

    def price(self) -> float | None:
        return self.mostly(self.mostly(100.0, PRICES, 0.45), INVALID_PRICES)

    def envelope(self, topic: str, offsets: range) -> dict:
        offset = self.choice(offsets)
        topic = self.mostly(topic, ["other", "t" * 51], 0.03)
        return make_kafka_metadata(offset, topic, self.randrange(2), self.moment())

    def spoiled(self, fields: dict) -> str:
        payload = {
            name: self.mostly(fields[name], JSON_VALUES, 0.05)
            for name in fields
            if self.random() > 0.03
        }
        return self.mostly(
            json.dumps(payload, ensure_ascii=self.random() < 0.5),
            NON_OBJECT_PAYLOADS,
            0.05,
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 4)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    watchlists = [
        None,
        "",
        "AAA,",
        "AAA,AAA,BBB",
        "QAVOLX, AAA,aaa",
        "QAVOLX",
        "UNKNOWN",
        "FLAT,ÖRV,QAVOLX",
    ]
    return {
        "quote_responses": [_random_quote_response(rng, n) for n in range(600)],
        "series_responses": [_random_series_response(rng, n) for n in range(300)],
        "topic_records": rng.with_copies(
            [_random_topic_record(rng, n) for n in range(900)]
        ),
        "raw_quotes": [_random_raw_row(rng, n, "stock-data") for n in range(700)],
        "raw_alerts": [_random_raw_row(rng, n, "stock-alerts") for n in range(300)],
        "stock_quotes": rng.with_copies(
            [_random_stored_quote(rng) for _ in range(3000)]
        ),
        "stock_alerts": rng.with_copies(
            [_random_stored_alert(rng) for _ in range(400)]
        ),
        "watchlists": [
            {"watchlist_id": n, "symbols": symbols}
            for n, symbols in enumerate(watchlists)
        ],
        "alert_thresholds": [
            make_alert_rule("QAVOLX", 101.0, 92.0),
            make_alert_rule("AAA", math.nan, 100.0),
            make_alert_rule("BBB", 100.0, math.nan),
            make_alert_rule("aaa", 95.0, 105.0),
            make_alert_rule("", math.inf, 0.0),
            make_alert_rule("ELEVEN_CHAR", 100.0, 100.0),
            make_alert_rule("UNQUOTED"),
        ],
    }


def _random_quote_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    body = {name: rng.mostly(rng.choice(PRICES), [0, -1.5]) for name in "cohl"}
    body |= {
        "v": rng.choice([5, 45681874.0, 2**40]),
        "price": rng.mostly("101.25000", NUMBER_STRINGS, 0.3),
        "C": 1,
    }
    return {
        "response_id": response_id,
        "poll_id": rng.mostly(rng.randrange(300), [0], 0.3),
        "provider": rng.choice(
            ["finnhub", "finnhub", "twelvedata", "twelvedata", "Finnhub"]
        ),
        "symbol": rng.choice(SYMBOLS),
        "fetched_at": rng.moment(),
        "http_status": rng.mostly(200, [None, 204, 429, 500], 0.2),
        "body": rng.mostly(rng.spoiled(body), [None], 0.03),
    }


def _random_series_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    def random_bar() -> dict:
        fields = make_series_bar(
            rng.choice(["10.0", "10.00", "1e1", "10.5"]),
            rng.mostly("100", INTEGER_STRINGS, 0.02),
        )
        fields = {
            name: rng.mostly(text, NUMBER_STRINGS + JSON_VALUES, 0.005)
            for name, text in fields.items()
        }
        return rng.mostly(fields, [None, "text", [], {}], 0.01)

    keys = [
        *(f"2024-12-{day}" for day in range(24, 32)),
        "2025-01-02",
        "2025-01-03",
        "no/date",
        "",
    ]
    series = rng.mostly(
        {key: random_bar() for key in rng.sample(keys, rng.randrange(len(keys)))},
        [None, [], "text", 5],
    )
    body = {
        rng.mostly("Time Series (Daily)", ["Other"]): series,
        "Time Series (1min)": series,
    }
    body |= {
        key: rng.choice(["text", None])
        for key in ("Note", "Error Message")
        if rng.random() < 0.06
    }
    return {
        "response_id": response_id,
        "series_kind": rng.mostly(
            "TIME_SERIES_DAILY",
            ["TIME_SERIES_INTRADAY"] * 5 + ["TIME_SERIES_WEEKLY"],
            0.3,
        ),
        "symbol": rng.choice(SYMBOLS),
        "fetched_at": rng.choice(DAYS),
        "http_status": rng.mostly(200, [None, 304, 399, 400, 503], 0.15),
        "body": rng.mostly(json.dumps(body), [None, *NON_OBJECT_PAYLOADS]),
    }


def _random_topic_record(rng: _RandomDataGenerator, offset: int) -> dict:
    topic = rng.choice(["stock-data"] * 12 + ["stock-alerts"] * 6 + ["heartbeat"])
    event_ts = rng.choice(
        [datetime(2025, 1, 24, 23, 59, 50), datetime(2025, 3, 9, 2, 30)]
    )
    event_ts += timedelta(seconds=rng.choice([0, 5, 10, 10.000001, 20, 35, 3600]))
    price = rng.choice(PRICES)
    timestamp_variants = [to_epoch_millis(event_ts) // 1000, event_ts.isoformat()]
    fields = {
        "symbol": rng.symbol(),
        "timestamp": rng.mostly(
            rng.choice(timestamp_variants), [1736866800.0, *TIMESTAMP_STRINGS]
        ),
        **{
            "open": rng.choice([0, *PRICES]),
            "high": 300,
            "low": 1.5,
            "close": price,
            "current_price": price,
        },
        **{
            "volume": rng.choice([7, 7.0, 2**62 + 1]),
            "source": "finnhub",
            "processed_at": "2025-01-24T23:59:50",
        },
        "date": rng.mostly(None, DATE_STRINGS, 0.15),
    }
    value = rng.spoiled(fields).encode()
    return {
        **make_kafka_metadata(offset, topic, rng.randrange(3), event_ts),
        "msg_key": rng.choice([None, b"", b"\xff", b"AAA", b"BBB"]),
        "msg_value": rng.mostly(
            value, [None, b"\xff\xfe" + value, b'{"symbol": "\xc3"}'], 0.04
        ),
    }


def _random_raw_row(rng: _RandomDataGenerator, raw_id: int, topic: str) -> dict:
    day = date(2025, 1, rng.choice([11, 12, 22, 22, 22, 24, 25]))
    price_cols = (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "current_price",
        "threshold",
    )
    paths = [
        "bare.parquet",
        "raw/x.parquet",
        "raw//y.parquet",
        "raw/a/b.parquet.tmp",
        "raw/a/B.PARQUET",
    ]
    return {
        "raw_id": raw_id,
        "file_path": rng.mostly(f"raw/{topic}/{day}.parquet", paths, 0.3),
        "flush_id": rng.mostly(rng.randrange(20), [5], 0.3),
        "folder_date": day,
        "symbol": rng.mostly(rng.symbol(), ["\U0001f4c8" * 10]),
        **{
            name: rng.mostly(str(rng.moment()), [None, *TIMESTAMP_STRINGS])
            for name in ("event_ts", "processed_at")
        },
        "bar_date": rng.mostly(None, DATE_STRINGS),
        **{
            name: rng.mostly(
                str(rng.choice([0, *PRICES])), [None, *NUMBER_STRINGS], 0.05
            )
            for name in price_cols
        },
        "volume": rng.mostly("10", [None, *INTEGER_STRINGS]),
        "data_source": rng.mostly("finnhub", [None, "", "s" * 50, "s" * 51]),
        "alert_type": rng.choice(
            ["HIGH_PRICE", "LOW_PRICE", "low_price", None, "a" * 20, "a" * 21]
        ),
        **rng.envelope(topic, range(400)),
        "ingested_at": rng.mostly(
            "2025-01-22T16:00:00.300000", TIMESTAMP_STRINGS, 0.03
        ),
        "data_type": rng.mostly("stock-data", ["", "alerts", "d" * 21]),
    }


def _random_load_metadata(rng: _RandomDataGenerator, topic: str) -> dict:
    offsets = rng.choice(
        [range(-70, 300), range(2**22 - 100, 2**22 + 100), range(2**40, 2**40 + 5)]
    )
    return {
        **rng.envelope(topic, offsets),
        "ingested_at": rng.moment(),
        "loaded_at": rng.moment(),
    }


def _random_stored_quote(rng: _RandomDataGenerator) -> dict:
    symbol = rng.symbol()
    return {
        "symbol": symbol,
        "event_ts": rng.mostly(rng.moment(), [None]),
        "bar_date": rng.mostly(None, [day.date() for day in DAYS]),
        **{name: rng.price() for name in ("open_price", "high_price", "low_price")},
        "close_price": 50.0 if symbol == "FLAT" else rng.price(),
        "volume": rng.choice([None, 0, -100, 30, 2**40]),
        "processed_at": rng.choice([None, datetime(2025, 3, 9, 2, 30, 0, 120)]),
        "data_source": rng.choice(["finnhub", "twelvedata", "alpha_vantage", None]),
        "data_type": rng.mostly("stock-data", [None, "daily"]),
        **_random_load_metadata(rng, "stock-data"),
    }


def _random_stored_alert(rng: _RandomDataGenerator) -> dict:
    return {
        "symbol": rng.mostly(rng.symbol(), ["UNQUOTED"]),
        "alert_type": rng.mostly(
            rng.choice(["HIGH_PRICE", "LOW_PRICE"]), [None, "high_price"]
        ),
        "current_price": rng.price(),
        "threshold": rng.price(),
        "event_ts": rng.mostly(rng.moment(), [None]),
        "data_type": "alerts",
        **_random_load_metadata(rng, "stock-alerts"),
    }
