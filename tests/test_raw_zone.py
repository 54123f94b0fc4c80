"""Tests for raw zone ingestion and maintenance. All messages, including corrupt ones, are synthetic."""

import math
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    START,
    add_file,
    make_alert_record,
    list_data_files,
    make_quote_record,
    make_raw_row,
    make_topic_record,
    table,
    values,
)
from tickyard.landing import recovery, upkeep
from tickyard.landing.decode import decode_raw_messages
from tickyard.schemas import ALERTS, QUOTES, RAW_ROW_ID
from tickyard.sources.files import list_parquet_files
from tickyard.sources.legacy import migrate_legacy_folder
from tickyard.sources.raw_zone import RawZone, raw_days_table
from tickyard.sources.tables import stream_table
from tickyard.sources.versioned_table import VersionedTable
from tickyard.streaming.ingest import start_landing
from tickyard.streaming.runner import await_queries

DAY, NEXT_DAY = START.date(), date(2025, 1, 15)


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw zone"))


def land(zone: RawZone, records: list[dict]) -> None:
    zone.land(decode_raw_messages(table(zone.spark, "topic_records", records)))


def test_fields_land_as_strings_partitioned_by_feed_and_send_date(
    spark, tmp_path, zone
):
    live_fields = {
        "open": 1.5,
        "high": "n/a",
        "low": None,
        "volume": 45681874.0,
        "processed_at": "soon",
        "source": "feed",
    }
    alert = {
        "symbol": "AAA",
        "alert_type": "LOW_PRICE",
        "current_price": 9,
        "threshold": 10.5,
        "timestamp": "late",
    }
    records = [
        make_quote_record(0, 2.5, **live_fields),
        make_topic_record(
            1,
            {"symbol": "AAA", "date": "2025-01-03", "data_type": "daily"},
            sent=datetime(2025, 2, 3, 23, 59),
        ),
        make_topic_record(2, b"\xff cut"),
        make_topic_record(0, alert, "stock-alerts"),
    ]
    add_file(tmp_path, "topic_records", records)
    await_queries(
        start_landing(
            stream_table(spark, str(tmp_path), "topic_records"),
            zone,
            str(tmp_path / "state"),
            None,
        )
    )

    assert {
        str(file.parent.relative_to(zone.path))
        for file in list_data_files(tmp_path / "raw zone")
    } == {
        "feed=stock-data/year=2025/month=01/day=14",
        "feed=stock-data/year=2025/month=02/day=03",
        "feed=alerts/year=2025/month=01/day=14",
    }
    assert values(zone.read(QUOTES), *QUOTES.fields, "data_type") == [
        (
            "AAA",
            None,
            "2025-01-03",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            "stock-data",
        ),
        (
            "AAA",
            "1736866800",
            None,
            "1.5",
            "n/a",
            None,
            "2.5",
            "45681874",
            "soon",
            "feed",
            "stock-data",
        ),
    ]
    assert values(zone.read(ALERTS), *ALERTS.fields) == [
        ("AAA", "LOW_PRICE", "9.0", "10.5", "late")
    ]
    assert datetime.fromisoformat(zone.read(ALERTS).first().ingested_at) > START


def test_reading_one_day_prunes_other_partitions(spark, zone):
    zone.import_rows(
        QUOTES,
        table(
            spark, "raw_quotes", [make_raw_row(1, symbol=""), make_raw_row(2, NEXT_DAY)]
        ),
    )
    day_df = zone.read(QUOTES, [DAY])
    assert values(day_df, "raw_id", "symbol", "month") == [(1, "", "01")]
    assert all("/day=14/" in file for file in day_df.inputFiles())
    assert zone.read(QUOTES, [date(2025, 1, 1)]).collect() == []


def test_catch_up_lands_only_offsets_after_resume_point(spark, tmp_path, zone):
    land(zone, [make_quote_record(5, 1.0)])
    existing_files = list_data_files(tmp_path)
    log_df = table(
        spark,
        "topic_records",
        [make_quote_record(offset, 1.0) for offset in (4, 5, 6, 6)]
        + [make_alert_record(0, 1.0)],
    )
    for _ in range(2):
        recovery.catch_up(log_df, zone)
        assert values(zone.read(QUOTES), "kafka_offset") == [5, 6]
        assert values(zone.read(ALERTS), "kafka_offset") == [0]
    assert existing_files < list_data_files(tmp_path)


def test_dead_letters_are_deduplicated_and_preserve_raw_bytes(spark, tmp_path):
    corrupt_record = make_topic_record(1, b"\xff\xfe{") | {"msg_key": b"\x00"}
    records_df = table(
        spark,
        "topic_records",
        [make_quote_record(0, 1.0), corrupt_record, corrupt_record],
    )
    for _ in range(2):
        dead_letters_df = recovery.collect_dead_letters(
            records_df, str(tmp_path)
        ).read()
    assert values(dead_letters_df, "msg_key", "msg_value", "reason") == [
        (b"\x00", b"\xff\xfe{", "not_json_object")
    ]


def test_read_includes_compacted_and_newly_landed_files(zone):
    for offset in range(2):
        land(zone, [make_quote_record(offset, 1.0)])
    original_rows = values(zone.read(QUOTES), *QUOTES.raw_schema)

    upkeep.compact(zone.read(QUOTES, [DAY]), zone.compacted(QUOTES))
    assert values(zone.read(QUOTES), *QUOTES.raw_schema) == original_rows
    assert len(zone.read(QUOTES).inputFiles()) == 1

    land(zone, [make_quote_record(2, 1.0)])
    assert values(zone.read(QUOTES, [DAY]), "kafka_offset") == [0, 1, 2]
    assert values(zone.flush_files(QUOTES), "is_replaced") == [False, True, True]
    assert zone.read(QUOTES, [NEXT_DAY]).collect() == []
    upkeep.compact(zone.read(QUOTES, [DAY]), zone.compacted(QUOTES))
    assert values(zone.read(QUOTES), "kafka_offset") == [0, 1, 2]
    assert len(set(values(zone.read(QUOTES), *RAW_ROW_ID))) == 3
    assert len(zone.read(QUOTES).inputFiles()) == 1


def test_compacting_one_day_of_a_flush_leaves_other_days_readable(spark, zone):
    zone.import_rows(
        QUOTES,
        table(
            spark, "raw_quotes", [make_raw_row(1), make_raw_row(2, NEXT_DAY)]
        ).coalesce(1),
    )
    upkeep.compact(zone.read(QUOTES, [DAY]), zone.compacted(QUOTES))
    assert values(zone.read(QUOTES), "raw_id") == [1, 2]
    assert values(zone.flush_files(QUOTES), "is_replaced") == [False, True]


@pytest.mark.usefixtures("many_slices")
def test_compaction_splits_only_skewed_symbols_across_files(spark, tmp_path):
    symbols = ["HOT"] * 400 + ["A", "B", "X", "Y"] * 50
    raw_rows = [
        make_raw_row(raw_id, symbol=symbol, flush_id=raw_id)
        for raw_id, symbol in enumerate(symbols)
    ]
    target = raw_days_table(spark, str(tmp_path), QUOTES)
    upkeep.compact(table(spark, "raw_quotes", raw_rows), target, rows_per_file=100)

    symbols_per_file = [
        pq.ParquetFile(file).read()["symbol"].to_pylist()
        for file in list_data_files(tmp_path)
    ]
    assert 3 <= len(symbols_per_file) <= 6 and max(map(len, symbols_per_file)) < 400
    assert all(
        file_symbols == sorted(file_symbols) for file_symbols in symbols_per_file
    )
    assert [
        sum(symbol in file_symbols for file_symbols in symbols_per_file)
        for symbol in "ABXY"
    ] == [1] * 4


def test_compaction_fails_on_row_loss_and_keeps_original_files(spark, zone):
    class LossyTable(VersionedTable):
        def replace(self, rows, verify=None):
            super().replace(rows.filter("raw_id != 2"), verify)

    zone.import_rows(
        QUOTES, table(spark, "raw_quotes", [make_raw_row(1), make_raw_row(2)])
    )
    target = zone.compacted(QUOTES)
    with pytest.raises(upkeep.CompactionError, match=str(DAY)):
        upkeep.compact(zone.read(QUOTES), LossyTable(spark, target.path, target.layout))
    assert values(zone.read(QUOTES), "raw_id") == [1, 2]


def test_upsert_keeps_latest_flush_per_file_regardless_of_arrival_order(
    spark, tmp_path
):
    target = raw_days_table(spark, str(tmp_path), QUOTES)
    older_flush = [
        make_raw_row(1, file_path="a", flush_id=1),
        make_raw_row(2, file_path="b", flush_id=1),
    ]
    newer_flush = [
        make_raw_row(3, file_path="a", flush_id=2),
        make_raw_row(4, file_path="a", flush_id=2),
    ]
    for flush in (older_flush, newer_flush, older_flush):
        latest_df = upkeep.upsert_latest_flush(
            table(spark, "raw_quotes", flush), target
        )
    assert values(latest_df, "raw_id", "replaced_rows") == [(2, 0), (3, 1), (4, 1)]


def test_legacy_migration_reads_each_file_with_its_own_schema(spark, tmp_path):
    columns_by_file = {
        "a/int.parquet": {
            "symbol": ["A"],
            "timestamp": [1736866800],
            "close": [1.5],
            "volume": pa.nulls(1),
        },
        "a/float.parquet": {
            "symbol": ["B", "C"],
            "timestamp": [1736866800.0, math.nan],
            "volume": [12.0, math.nan],
        },
        "b c/text.parquet": {
            "SYMBOL": ["D"],
            "timestamp": ["2025-01-14 15:00:00"],
            "close": ["N/A"],
            "volume": [7],
        },
        "b c/upload.parquet.tmp": {"symbol": ["E"]},
    }
    legacy_dir = tmp_path / "legacy"
    for name, columns in columns_by_file.items():
        (legacy_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), legacy_dir / name)

    unified_df = migrate_legacy_folder(
        spark, str(legacy_dir), str(tmp_path / "unified"), QUOTES.typed_schema
    )
    assert values(unified_df, "symbol", "event_ts", "close_price", "volume") == [
        ("A", START, 1.5, None),
        ("B", START, None, 12),
        ("C", None, None, None),
        ("D", START, None, 7),
    ]
    assert (
        len(
            {
                pq.read_schema(urlparse(file).path).to_string()
                for file in unified_df.inputFiles()
            }
        )
        == 1
    )
    assert values(list_parquet_files(spark, [str(legacy_dir)]), "name") == [
        "float.parquet",
        "int.parquet",
        "text.parquet",
    ]
