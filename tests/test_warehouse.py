"""Tests for warehouse tables and views under repeated, overlapping and failed loads."""

import uuid
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import (
    START,
    add_file,
    minutes_after_start,
    list_data_files,
    make_kafka_metadata,
    make_quote,
    make_raw_row,
    make_series_bar,
    make_series_response,
    table,
    values,
)
from tickyard.plans import warehouse as named
from tickyard.schemas import ALERTS, QUOTES
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.tables import read_table, stream_table
from tickyard.warehouse import daily_bars, loads, upkeep
from tickyard.warehouse.repack import compact_warehouse
from tickyard.warehouse.store import VIEW_NAMES, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cataloged(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "the desk's warehouse"), f"market_{uuid.uuid4().hex}"
    )


def january(day: int) -> date:
    return date(2025, 1, day)


def test_overlapping_loads_store_each_raw_row_once(spark, warehouse):
    duplicate_messages = [
        make_raw_row(1, **make_kafka_metadata(7)),
        make_raw_row(2, **make_kafka_metadata(7)),
    ]
    invalid_row = make_raw_row(3, close_price="N/A", symbol="ELEVEN_CHAR")
    loads.load(
        warehouse,
        QUOTES,
        table(spark, "raw_quotes", [duplicate_messages[0], invalid_row]),
    )
    for _ in range(2):
        loads.load(
            warehouse,
            QUOTES,
            table(
                spark,
                "raw_quotes",
                [*duplicate_messages, invalid_row, make_raw_row(4, event_ts=None)],
            ),
        )

    loaded_df = warehouse.table(QUOTES).read()
    assert values(loaded_df, "raw_id") == [1, 2, 4]
    assert min(values(loaded_df, "loaded_at")) > START
    [rejected] = warehouse.quarantine(QUOTES).read().collect()
    assert (rejected.file_path, rejected.event_ts) == (
        invalid_row["file_path"],
        invalid_row["event_ts"],
    )
    assert sorted(rejected.faults) == [
        ("close_price", "bad_number", "N/A"),
        ("symbol", "too_long", "ELEVEN_CHAR"),
    ]


def test_rows_are_partitioned_by_event_date_and_sorted_by_symbol(
    spark, tmp_path, warehouse
):
    late_row = make_raw_row(9, event_ts="2025-01-12 20:00:00")
    raw_rows = [
        make_raw_row(raw_id, symbol=symbol) for raw_id, symbol in enumerate("CABCA")
    ]
    loads.load(warehouse, QUOTES, table(spark, "raw_quotes", [*raw_rows, late_row]))
    files = {
        file.parent.name: file
        for file in list_data_files(tmp_path / "warehouse/stock_quotes.parquet")
    }
    assert sorted(files) == ["event_date=2025-01-12", "event_date=2025-01-14"]
    assert [
        row.symbol
        for row in spark.read.parquet(str(files["event_date=2025-01-14"])).collect()
    ] == list("AABCC")


def test_daily_bars_are_partitioned_by_bar_date_and_loaded_once(spark, warehouse):
    bars = [
        make_raw_row(day, event_ts=None, bar_date=str(january(day))) for day in (9, 10)
    ]
    for _ in range(2):
        loads.load(
            warehouse,
            QUOTES,
            table(spark, "raw_quotes", [*bars, make_raw_row(11, event_ts=None)]),
        )
    partition_dates = values(warehouse.table(QUOTES).read(), "raw_id", "event_date")
    assert partition_dates == [(9, january(9)), (10, january(10)), (11, None)]


def test_compaction_merges_files_preserves_rows_and_includes_later_loads(
    spark, tmp_path, warehouse
):
    raw_rows = [
        make_raw_row(1),
        make_raw_row(2),
        make_raw_row(3, close_price="N/A"),
        make_raw_row(4),
    ]
    compacted = Warehouse(spark, str(tmp_path / "packed"))
    for rows in (raw_rows[:1], raw_rows[1:3]):
        loads.load(warehouse, QUOTES, table(spark, "raw_quotes", rows))
    report = compact_warehouse(warehouse, compacted)
    assert values(
        report,
        "table_name",
        "day",
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
    ) == [
        ("quarantine/raw_quotes", january(14), 1, 1, 1, 1),
        ("stock_quotes", january(14), 2, 2, 2, 1),
    ]

    loads.load(warehouse, QUOTES, table(spark, "raw_quotes", raw_rows))
    compact_warehouse(warehouse, compacted)
    loads.load(compacted, QUOTES, table(spark, "raw_quotes", raw_rows))
    for get_table in (Warehouse.table, Warehouse.quarantine):
        source_rows, compacted_rows = (
            get_table(store, QUOTES).read().orderBy("raw_id").collect()
            for store in (warehouse, compacted)
        )
        assert compacted_rows == source_rows


def test_create_and_import_are_idempotent(spark, tmp_path, cataloged):
    add_file(tmp_path, "stock_quotes", [make_quote("AAA", START, 1.0)] * 2)
    for _ in range(2):
        cataloged.create()
        cataloged.import_files(QUOTES, read_table(spark, str(tmp_path), "stock_quotes"))
    assert dict(values(cataloged.row_counts(), "object_name", "row_count")) == {
        "stock_quotes": 2,
        "stock_alerts": 0,
        "latest_stock_prices": 1,
        "daily_stock_summary": 1,
        "recent_alerts": 0,
    }


def test_views_reflect_new_loads_and_current_time(spark, cataloged, data_dirs):
    cataloged.create()
    for name in VIEW_NAMES:
        assert (
            spark.table(cataloged.name_of(name)).dtypes
            == getattr(named, name)(spark, data_dirs["empty"]).dtypes
        )

    for raw_id, price in enumerate(["10.0", "11.0"]):
        loads.load(
            cataloged,
            QUOTES,
            table(spark, "raw_quotes", [make_raw_row(raw_id, close_price=price)]),
        )
        assert values(
            spark.table(cataloged.name_of("latest_stock_prices")), "current_price"
        ) == [float(price)]

    now = datetime.now(UTC).replace(tzinfo=None)
    alerts = [
        make_raw_row(
            hours, symbol=str(hours), event_ts=str(now - timedelta(hours=hours))
        )
        for hours in (167, 169)
    ]
    loads.load(cataloged, ALERTS, table(spark, "raw_alerts", alerts))
    assert values(spark.table(cataloged.name_of("recent_alerts")), "symbol") == ["167"]


def test_views_are_sorted_newest_first(spark, data_dirs):
    summary_rows = named.daily_stock_summary(spark, data_dirs["awkward"]).collect()
    sort_keys = [
        (row.symbol, -row.trade_date.toordinal())
        for row in summary_rows
        if row.symbol is not None and row.trade_date
    ]
    assert sort_keys == sorted(sort_keys)
    timestamps = [
        alert.event_ts
        for alert in named.recent_alerts(spark, data_dirs["awkward"]).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)


def test_backfill_reports_failed_day_and_loads_remaining_days(
    spark, tmp_path, warehouse
):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    raw_rows = [make_raw_row(day, january(day)) for day in (11, 12, 13)] + [
        make_raw_row(99, january(12), volume="many")
    ]
    raw_zone.import_rows(QUOTES, table(spark, "raw_quotes", raw_rows))
    # Corrupt the files in two daily partitions, one of which is outside the backfill range.
    original_contents = {
        file: file.read_bytes()
        for file in list_data_files(tmp_path / "raw")
        if file.parent.name != "day=12"
    }
    for file in original_contents:
        file.write_bytes(b"not Parquet")

    def run_backfill() -> list[tuple]:
        report = loads.backfill(warehouse, raw_zone.read, january(12), january(14))
        return values(
            report, "load_date", "quotes_loaded", "quotes_rejected", "succeeded"
        )

    assert run_backfill() == [
        (january(12), 1, 1, True),
        (january(13), 0, 0, False),
        (january(14), 0, 0, True),
    ]
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert run_backfill() == [
        (january(12), 1, 1, True),
        (january(13), 1, 0, True),
        (january(14), 0, 0, True),
    ]
    assert values(warehouse.table(QUOTES).read(), "raw_id") == [12, 13]


def test_backfill_rejects_end_date_before_start_date(spark, tmp_path, warehouse):
    with pytest.raises(ValueError, match="ends before it starts"):
        loads.backfill(
            warehouse, RawZone(spark, str(tmp_path)).read, january(2), january(1)
        )


def test_merge_quotes_is_idempotent(spark, warehouse):
    loads.load(
        warehouse,
        QUOTES,
        table(spark, "raw_quotes", [make_raw_row(1, **make_kafka_metadata(63))]),
    )
    offsets = {2: 63, 3: 64, 4: 64}
    raw_rows = [
        make_raw_row(raw_id, **make_kafka_metadata(offset))
        for raw_id, offset in offsets.items()
    ] + [make_raw_row(5, volume="")]
    for expected in (
        [(2, "skipped"), (3, "inserted")],
        [(2, "skipped"), (3, "skipped")],
    ):
        assert (
            values(
                loads.merge_quotes(warehouse, table(spark, "raw_quotes", raw_rows)),
                "raw_id",
                "action",
            )
            == expected
        )
    assert values(
        warehouse.table(QUOTES).read().filter("loaded_at IS NOT NULL"), "raw_id"
    ) == [1, 3]
    assert values(warehouse.quarantine(QUOTES).read(), "raw_id") == [5]


def test_late_quote_is_merged_into_its_trade_date_once(spark, tmp_path):
    initial_quotes = [
        make_quote("AAA", minutes_after_start(-24 * 60), 10.0, volume=1),
        make_quote("AAA", START, 11.0, volume=2),
    ]
    late_quote = make_quote(
        "AAA",
        minutes_after_start(-23 * 60),
        12.0,
        volume=4,
        loaded_at=minutes_after_start(10),
    )
    add_file(tmp_path, "stock_quotes", initial_quotes)
    quotes = stream_table(spark, str(tmp_path), "stock_quotes")
    summary = upkeep.refresh_daily_summary(quotes, str(tmp_path / "summary"))
    unaffected_files = summary.read(["trade_date=2025-01-14"]).inputFiles()
    add_file(tmp_path, "stock_quotes", [late_quote])
    for _ in range(2):
        upkeep.refresh_daily_summary(quotes, summary.path)
    assert values(summary.read(), "day_close", "total_volume", "data_points") == [
        (11.0, 2, 1),
        (12.0, 5, 2),
    ]
    assert summary.read(["trade_date=2025-01-14"]).inputFiles() == unaffected_files


def test_refresh_includes_equal_and_older_load_timestamps_and_reads_each_file_once(
    spark, tmp_path, warehouse
):
    def refresh():
        quotes = stream_table(spark, warehouse.path, QUOTES.table)
        return upkeep.refresh_daily_summary(quotes, str(tmp_path / "summary")).read()

    for symbol, minute in (("AAA", 10), ("AAA", 10), ("BBB", 0)):
        add_file(
            tmp_path,
            "stock_quotes",
            [make_quote(symbol, START, 1.0, loaded_at=minutes_after_start(minute))],
        )
        warehouse.import_files(QUOTES, read_table(spark, str(tmp_path), "stock_quotes"))
        summary = refresh()
    columns = ["symbol", "trade_date", "day_close", "data_points"]
    assert values(summary, *columns) == values(
        named.daily_stock_summary(spark, warehouse.path), *columns
    )
    # Corrupt the already processed files so the refresh fails if it reads them again.
    for file in list_data_files(tmp_path / "warehouse"):
        file.write_bytes(b"not Parquet")
    assert values(refresh(), "symbol", "data_points") == [("AAA", 2), ("BBB", 1)]


def test_daily_bar_upsert_keeps_latest_fetch_regardless_of_arrival_order(
    spark, tmp_path
):
    older = make_series_response(
        2, {"2024-12-31": make_series_bar("1"), "2025-01-02": make_series_bar("2")}
    )
    newer = make_series_response(
        1,
        {"2025-01-02": make_series_bar("3"), "2025-01-03": make_series_bar("4")},
        fetched_at=minutes_after_start(1),
    )
    for response in (newer, older, older):
        bars = daily_bars.upsert_daily_bars(
            table(spark, "series_responses", [response]), str(tmp_path)
        )
    assert values(bars.read(), "bar_date", "close_price") == [
        ("2024-12-31", 1),
        ("2025-01-02", 3),
        ("2025-01-03", 4),
    ]
