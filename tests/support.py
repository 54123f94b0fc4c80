"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickyard.schemas import TABLES, to_ddl

START = datetime(2025, 1, 14, 15)
EPOCH = datetime(1970, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def minutes_after_start(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_kafka_metadata(
    offset: int, topic: str = "stock-data", partition: int = 0, sent: datetime = START
) -> dict:
    return {
        "kafka_topic": topic,
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": to_epoch_millis(sent),
    }


def make_quote(
    symbol: str | None,
    event_ts: datetime | None,
    price: float | None,
    offset: int = 0,
    **cells,
) -> dict:
    load_metadata = {
        "ingested_at": START,
        "loaded_at": START,
        "data_type": "stock-data",
    }
    return {
        "symbol": symbol,
        "event_ts": event_ts,
        "close_price": price,
        **make_kafka_metadata(offset),
        **load_metadata,
        **cells,
    }


def make_raw_row(raw_id: int, day: date = START.date(), **cells) -> dict:
    source_metadata = {
        "raw_id": raw_id,
        "file_path": f"raw/feed/{day}.parquet",
        "flush_id": 1,
        "folder_date": day,
    }
    payload = {
        "symbol": "AAA",
        "event_ts": f"{day} 15:00:00",
        "close_price": "10.5",
        "current_price": "10.5",
    }
    return {
        **source_metadata,
        **payload,
        **make_kafka_metadata(raw_id),
        "ingested_at": START.isoformat(),
        "data_type": "stock-data",
        **cells,
    }


def make_topic_record(
    offset: int, value: dict | bytes | None, topic: str = "stock-data", **metadata
) -> dict:
    encoded = (
        json.dumps(value, ensure_ascii=False).encode()
        if isinstance(value, dict)
        else value
    )
    return {**make_kafka_metadata(offset, topic, **metadata), "msg_value": encoded}


def make_quote_record(
    offset: int,
    price: float,
    event_time: datetime = START,
    symbol: str = "AAA",
    **fields,
) -> dict:
    return make_topic_record(
        offset,
        {
            "symbol": symbol,
            "timestamp": to_epoch_millis(event_time) // 1000,
            "close": price,
            **fields,
        },
    )


def make_alert_record(
    offset: int, price: float, event_time: datetime = START, symbol: str = "AAA"
) -> dict:
    return make_topic_record(
        offset,
        {"symbol": symbol, "timestamp": event_time.isoformat(), "current_price": price},
        "stock-alerts",
    )


def make_quote_response(
    response_id: int, body: str | None, provider: str = "finnhub", **cells
) -> dict:
    metadata = {
        "response_id": response_id,
        "poll_id": response_id,
        "provider": provider,
        "symbol": "AAA",
    }
    return {**metadata, "fetched_at": START, "http_status": 200, "body": body, **cells}


def make_series_bar(close: str = "10.0", volume: str = "100") -> dict:
    return {
        "1. open": "9.0",
        "2. high": "11.0",
        "3. low": "8.0",
        "4. close": close,
        "5. volume": volume,
    }


def make_series_response(
    response_id: int, bars: dict, daily: bool = True, **cells
) -> dict:
    series_kind = "TIME_SERIES_DAILY" if daily else "TIME_SERIES_INTRADAY"
    series_key = "Time Series (Daily)" if daily else "Time Series (1min)"
    metadata = {
        "response_id": response_id,
        "series_kind": series_kind,
        "symbol": "AAA",
        "fetched_at": START,
        "http_status": 200,
    }
    return {
        **metadata,
        "body": json.dumps({"Meta Data": {}, series_key: bars}),
        **cells,
    }


def make_alert_rule(symbol: str = "AAA", high: float = 20.0, low: float = 10.0) -> dict:
    return {"symbol": symbol, "high_limit": high, "low_limit": low}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def table(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named table's schema. Missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def add_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table in the data directory to simulate newly arrived data."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write every table to the data directory and return its path. Omitted tables are written empty."""
    for name in TABLES:
        for part in range(files):
            add_file(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def values(rows, *columns: str) -> list:
    """Collect the given DataFrame columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row) for row in rows.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def list_data_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def get_physical_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(rows: pa.Table) -> list[tuple]:
    return sorted(zip(*rows.to_pydict().values()), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
