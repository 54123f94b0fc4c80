"""Operational tests for shared tables, corrupt files, and job reconfiguration and restarts. All input is synthetic."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, floor, raise_error

from tests.support import (
    START,
    add_file,
    minutes_after_start,
    list_data_files,
    get_physical_plan,
    make_quote_record,
    make_raw_row,
    make_topic_record,
    make_quote_response,
    make_alert_rule,
    table,
    values,
)
from tickyard.landing import recovery
from tickyard.landing.decode import decode_raw_messages, decode_alerts
from tickyard.monitoring.delivery import missing_messages
from tickyard.schemas import ALERTS, QUOTES
from tickyard.session import run_concurrently
from tickyard.sources.append_table import AppendTable
from tickyard.sources.layout import TableLayout
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.rule_book import RuleStore
from tickyard.sources.tables import read_table, stream_table
from tickyard.sources.topics import FolderTopics
from tickyard.streaming.alerts import start_versioned_alerts
from tickyard.streaming.ingest import start_landing, start_loading
from tickyard.streaming.producer import LiveProducer
from tickyard.streaming.runner import await_queries
from tickyard.warehouse import loads
from tickyard.warehouse.file_loader import FileLoader
from tickyard.warehouse.restore import rebuild_quotes
from tickyard.warehouse.store import Warehouse


class CrashingTopics(FolderTopics):
    """Test double that simulates a job crash immediately after publishing."""

    def publish(self, topic, records, batch=None):
        super().publish(topic, records, batch)
        raise ConnectionError("made-up crash")


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path / "raw zone"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_append_is_isolated_from_concurrent_commits_and_failures(spark, tmp_path):
    shared_table = AppendTable(
        spark,
        str(tmp_path / "table"),
        TableLayout({"id": "bigint"}, rebalance=False),
        ["id"],
        "id",
    )
    release_marker = tmp_path / "go on"

    def block_until_released(batches):
        for batch in batches:
            while batch["id"][0].as_py() == 1 and not release_marker.exists():
                time.sleep(0.05)
            yield batch

    def run_competing_appends():
        try:
            wait_until(lambda: list(tmp_path.glob("table/**/task_*")))
            shared_table.append_new(spark.range(2, 4))
            with pytest.raises(Exception, match="made-up failure"):
                shared_table.append(
                    spark.range(4, 6).withColumn("id", raise_error("made-up failure"))
                )
        finally:
            release_marker.touch()

    run_concurrently(
        spark,
        [
            lambda: shared_table.append_new(
                spark.range(0, 2, 1, 2).mapInArrow(block_until_released, "id long")
            ),
            run_competing_appends,
        ],
    )
    assert values(shared_table.read(), "id") == [0, 1, 2, 3]
    assert not list(tmp_path.glob("table/_*"))


def test_late_row_lookup_scans_only_its_bucket(spark, tmp_path):
    layout = TableLayout({"id": "bigint", "day": "bigint"}, ["day"])
    target = AppendTable(
        spark, str(tmp_path), layout, ["id"], clock="id", clock_step=10
    )
    df = spark.range(300).withColumn("day", floor(col("id") / 100))
    target.append(df)
    candidates_df, count = target.stored_near(df.filter("id IN (42, 291, 293)"))
    assert (values(candidates_df, "id"), count) == ([42, 291, 292, 293], 3)
    assert not [file for file in candidates_df.inputFiles() if "day=1" in file]
    assert "LessThanOrEqual(id,42)" in get_physical_plan(candidates_df)


@pytest.mark.parametrize("second_checkpoint", ["first", "new"])
def test_alternating_landing_and_catch_up_stores_each_record_once(
    spark, tmp_path, zone, second_checkpoint
):
    def deliver(*offsets: int) -> None:
        add_file(
            tmp_path,
            "topic_records",
            [make_quote_record(offset, 1.0) for offset in offsets],
        )

    def run_landing(checkpoint: str) -> None:
        records_df = stream_table(spark, str(tmp_path), "topic_records")
        await_queries(start_landing(records_df, zone, f"{tmp_path}/{checkpoint}", None))

    deliver(0)
    run_landing("first")
    deliver(1, 2)
    recovery.catch_up(read_table(spark, str(tmp_path), "topic_records"), zone)
    for is_redelivery in (False, True):
        deliver(3)
        run_landing(second_checkpoint)
        assert (
            values(zone.read(QUOTES), "kafka_offset")
            == [0, 1, 2, 3] + [3] * is_redelivery
        )


def test_late_message_with_sparse_offsets_is_reported_missing_until_backfilled(
    spark, zone
):
    log_df = table(
        spark,
        "topic_records",
        [make_quote_record(offset, 1.0) for offset in (10, 40, 90)]
        + [make_topic_record(50, b"cut")],
    )
    zone.land(decode_raw_messages(log_df.filter("kafka_offset != 40")))
    assert values(missing_messages(log_df, [zone.read(QUOTES)]), "first_missing") == [
        40
    ]
    for _ in range(2):
        recovery.land_missing(log_df, zone)
    assert values(zone.read(QUOTES), "kafka_offset") == [10, 40, 90]
    assert missing_messages(log_df, [zone.read(QUOTES)]).collect() == []


def test_poll_is_resolved_exactly_once_across_batches_and_crash(
    spark, tmp_path, topics
):
    producer = LiveProducer(spark, str(tmp_path / "polls"))
    rules_df = table(spark, "alert_thresholds", [make_alert_rule()])
    failure = ("<html>",)
    primary = ('{"c": 25}',)
    fallback = ('{"price": "15"}', "twelvedata")
    deliveries = [
        {
            1: [failure, fallback],
            2: [fallback],
            3: [fallback],
            4: [fallback],
            5: [failure],
        },
        {1: [primary], 2: [primary], 3: [failure, primary], 5: [primary, fallback]},
    ]
    response_ids = iter(range(100))

    def run_producer(target: FolderTopics) -> list[tuple]:
        responses_df = stream_table(spark, str(tmp_path), "quote_responses")
        await_queries(
            producer.start(
                responses_df, rules_df, target, str(tmp_path / "checkpoint"), None
            )
        )
        return values(
            decode_raw_messages(topics.read()), "data_type", "kafka_offset", "price"
        )

    def deliver(polls: dict) -> None:
        responses = [
            make_quote_response(next(response_ids), *call, poll_id=poll_id)
            for poll_id, calls in polls.items()
            for call in calls
        ]
        add_file(tmp_path, "quote_responses", responses)

    deliver(deliveries[0])
    assert run_producer(topics) == [("stock-data", 1, 15.0)]
    deliver(deliveries[1])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_producer(CrashingTopics(spark, topics.path))
    expected_quotes = [
        ("stock-data", poll_id, price)
        for poll_id, price in {1: 15.0, 2: 25.0, 3: 15.0, 5: 25.0}.items()
    ]
    assert run_producer(topics) == [
        ("alerts", 2, 25.0),
        ("alerts", 5, 25.0),
        *expected_quotes,
    ]


def test_retried_batch_uses_original_rule_version(spark, tmp_path, topics):
    rule_store = RuleStore(spark, str(tmp_path / "rules"))

    def run_alerts(target: FolderTopics) -> None:
        records_df = stream_table(spark, str(tmp_path), "topic_records")
        await_queries(
            start_versioned_alerts(
                records_df, rule_store, target, str(tmp_path / "checkpoint"), None
            )
        )

    rule_store.publish(table(spark, "alert_thresholds", [make_alert_rule(high=20.0)]))
    add_file(tmp_path, "topic_records", [make_quote_record(0, 25.0)])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_alerts(CrashingTopics(spark, topics.path))
    rule_store.publish(table(spark, "alert_thresholds", [make_alert_rule(high=22.0)]))
    add_file(
        tmp_path,
        "topic_records",
        [make_quote_record(1, 25.0), make_quote_record(2, 21.0)],
    )
    run_alerts(topics)
    alerts_df = decode_alerts(topics.read(), "rule_version")
    assert values(alerts_df, "kafka_offset", "threshold", "rule_version") == [
        (0, 20.0, 1),
        (1, 22.0, 2),
    ]


def test_streaming_loader_reports_corrupt_files_and_loads_them_once_repaired(
    spark, tmp_path, zone, warehouse
):
    files = []
    for raw_id in range(3):
        zone.import_rows(QUOTES, table(spark, "raw_quotes", [make_raw_row(raw_id)]))
        files += list_data_files(tmp_path) - set(files)
    zone.import_rows(ALERTS, table(spark, "raw_alerts", [make_raw_row(9)]))
    # Simulate corruption: truncate one file, and overwrite the first pages of another while leaving its footer intact.
    original_bytes = {file: file.read_bytes() for file in files[:2]}
    files[0].write_bytes(original_bytes[files[0]][:100])
    files[1].write_bytes(b"PAR1" + b"\xff" * 200 + original_bytes[files[1]][204:])

    loader = FileLoader(zone, warehouse, QUOTES)
    query = start_loading(
        zone, warehouse, str(tmp_path / "checkpoint"), timedelta(seconds=1)
    )
    try:
        wait_until(lambda: query.lastProgress)
        assert [
            values(warehouse.table(feed).read(), "raw_id") for feed in (QUOTES, ALERTS)
        ] == [[2], [9]]
        errors = {
            uri.rpartition("/")[2]: error
            for uri, error in values(loader.unreadable_files(), "uri", "error")
        }
        assert set(errors) == {file.name for file in original_bytes} and all(
            "Exception" in message for message in errors.values()
        )
        for file, content in original_bytes.items():
            file.write_bytes(content)
        wait_until(lambda: loader.unreadable_files().isEmpty())
    finally:
        query.stop()
    assert values(warehouse.table(QUOTES).read(), "raw_id") == [0, 1, 2]


def test_rebuild_is_idempotent_and_later_loads_skip_restored_rows(
    spark, tmp_path, warehouse
):
    raw_df = table(
        spark,
        "raw_quotes",
        [make_raw_row(0), make_raw_row(1), make_raw_row(2, close_price="N/A")],
    )
    stored_rows = [
        make_raw_row(
            raw_id,
            event_ts=START,
            close_price=99.0,
            loaded_at=minutes_after_start(raw_id),
        )
        for raw_id in (0, 1, 3)
    ]
    base_schema = "raw_id long, file_path string, kafka_topic string, kafka_partition long, kafka_offset long"
    corrupt_df = spark.createDataFrame(
        stored_rows,
        f"{base_schema}, kafka_timestamp long, event_ts timestamp_ntz, close_price double, loaded_at timestamp_ntz",
    )
    log_df = table(
        spark, "topic_records", [make_quote_record(offset, 7.0) for offset in (1, 2, 2)]
    )
    for _ in range(2):
        report_df = rebuild_quotes(
            warehouse, corrupt_df, raw_df, log_df, restore_point=minutes_after_start(1)
        )
        actual = values(
            report_df, "kafka_offset", "origin", "restored_rows", "close_price"
        )
        assert actual == [
            (0, "backup", 1, 99.0),
            (1, "raw", 1, 10.5),
            (2, "log", 1, 7.0),
            (3, "unrecovered", 0, None),
        ]
    loads.load(warehouse, QUOTES, raw_df)
    assert values(warehouse.table(QUOTES).read(), "kafka_offset") == [0, 1, 2]
    assert values(warehouse.quarantine(QUOTES).read(), "raw_id") == [2]
