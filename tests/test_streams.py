"""Each stream must produce its expected result across multiple micro-batches and a restart after a crash."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_file,
    make_alert_record,
    assert_same_rows,
    minutes_after_start,
    make_quote,
    make_quote_record,
    run_sql,
    table,
    values,
)
from tickyard.landing.decode import decode_alerts
from tickyard.plans.sql import load_expected_result_sql
from tickyard.schemas import KAFKA_COLUMNS, QUOTES
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.tables import stream_table
from tickyard.sources.topics import FolderTopics
from tickyard.streaming import ingest, runner
from tickyard.streaming.alerts import BandCrossings, start_price_alerts
from tickyard.streaming.matching import AlertMatches
from tickyard.streaming.quotes import (
    DistinctQuotes,
    LatestPrices,
    LiveBars,
    QuoteSessions,
)
from tickyard.warehouse.store import Warehouse

TABLES = generate_edge_case_tables()
CRASH_MESSAGE = "made-up crash between writing a batch and recording it"


@dataclass
class StreamingJobHarness:
    """A streaming job under test and its input rows."""

    rows: list[dict]
    deliver: Callable[[list[dict]], None]
    start: Callable
    read: Callable[[], DataFrame]


def build_file_source_job(
    spark, job_dir: Path, source: str, start: Callable, read: Callable
) -> StreamingJobHarness:
    add_file(job_dir, source, [])
    stream = stream_table(spark, str(job_dir), source)
    return StreamingJobHarness(
        TABLES[source], partial(add_file, job_dir, source), partial(start, stream), read
    )


def build_job(spark, job_dir: Path, name: str) -> StreamingJobHarness:
    output_path = str(job_dir / "output")
    rules = table(spark, "alert_thresholds", TABLES["alert_thresholds"])
    raw_zone = RawZone(spark, output_path)
    topics = FolderTopics(spark, output_path)
    topic_source_args = (spark, job_dir, "topic_records")
    match name:
        case "topic_landing_stream":
            columns = [*KAFKA_COLUMNS, "data_type", "folder_date", "symbol", "price"]
            start = partial(ingest.start_landing, zone=raw_zone)
            return build_file_source_job(
                *topic_source_args,
                start,
                lambda: raw_zone.landed.read().select(*columns),
            )
        case "warehouse_quote_load":
            warehouse = Warehouse(spark, str(job_dir / "warehouse"))
            return StreamingJobHarness(
                TABLES["raw_quotes"],
                lambda rows: raw_zone.import_rows(
                    QUOTES, table(spark, "raw_quotes", rows).coalesce(1)
                ),
                partial(ingest.start_loading, raw_zone, warehouse),
                lambda: warehouse.table(QUOTES)
                .read()
                .select("raw_id", *QUOTES.typed_schema),
            )
        case "stream_price_alerts":
            start = partial(start_price_alerts, rules=rules, topics=topics)
            return build_file_source_job(
                *topic_source_args, start, lambda: decode_alerts(topics.read())
            )
        case "stream_threshold_crossings":
            crossings = BandCrossings(spark, output_path)
            return build_file_source_job(
                *topic_source_args,
                partial(crossings.start, rules=rules),
                crossings.read,
            )
    job_class, source = SELF_CONTAINED_JOBS[name]
    job = job_class(spark, output_path)
    return build_file_source_job(spark, job_dir, source, job.start, job.read)


SELF_CONTAINED_JOBS = {
    "stream_alert_quote_join": (AlertMatches, "topic_records"),
    "stream_latest_price": (LatestPrices, "topic_records"),
    "stream_dedupe_quotes": (DistinctQuotes, "topic_records"),
    "stream_ohlc_bars": (LiveBars, "stock_quotes"),
    "stream_quote_sessions": (QuoteSessions, "stock_quotes"),
}
OTHER_JOBS = [
    "warehouse_quote_load",
    "stream_threshold_crossings",
    "topic_landing_stream",
    "stream_price_alerts",
]


def drain(start: Callable, checkpoint: Path) -> None:
    shutdown = Event()
    shutdown.set()
    runner.run_until_shutdown(partial(start, checkpoint=str(checkpoint)), shutdown)


@pytest.fixture(scope="module")
def doomed():
    """Yield a set of directories; any stream checkpointed under one of them crashes right after writing a batch."""
    crash_dirs, original_start = set(), runner.start

    def start_with_fault_injection(stream, write, checkpoint, *trigger_args):
        def write_and_crash(batch_df, batch):
            write(batch_df, batch)
            if crash_dirs & set(Path(checkpoint).parents):
                raise RuntimeError(CRASH_MESSAGE)

        return original_start(stream, write_and_crash, checkpoint, *trigger_args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "start", start_with_fault_injection)
        yield crash_dirs


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, doomed, run_ahead):
    def run_job(name: str):
        job_dir = tmp_path_factory.mktemp(name)
        job = build_job(spark, job_dir, name)
        batch_size = len(job.rows) // 3
        job.deliver(job.rows[:batch_size])
        drain(job.start, job_dir / "checkpoint")
        job.deliver(job.rows[batch_size : 2 * batch_size])
        doomed.add(job_dir)
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            drain(job.start, job_dir / "checkpoint")
        doomed.remove(job_dir)
        job.deliver(job.rows[2 * batch_size :])
        drain(job.start, job_dir / "checkpoint")
        return job.read().toArrow()

    return run_ahead(test_batches_and_restarts_do_not_change_the_result, run_job)


@pytest.mark.parametrize("name", [*OTHER_JOBS, *SELF_CONTAINED_JOBS])
def test_batches_and_restarts_do_not_change_the_result(
    request, results, data_dirs, name
):
    assert_same_rows(
        results[request.node.name].result(),
        run_sql(data_dirs["awkward"], load_expected_result_sql()[name]),
    )


def test_late_quote_merges_sessions_across_month_boundary(spark, tmp_path):
    job = build_job(spark, tmp_path, "stream_quote_sessions")
    start_ts, late_ts, end_ts = (
        datetime(2025, 1, 1) + timedelta(minutes=minutes) for minutes in (-10, 15, 40)
    )
    for timestamps, expected in (
        ([start_ts, end_ts], [(start_ts, start_ts), (end_ts, end_ts)]),
        ([late_ts], [(start_ts, end_ts)]),
    ):
        job.deliver([make_quote("AAA", event_ts, 1.0) for event_ts in timestamps])
        drain(job.start, tmp_path / "checkpoint")
        assert values(job.read(), "session_start", "session_end") == expected


def test_unmatched_alert_is_matched_when_quote_arrives(spark, tmp_path):
    job = build_job(spark, tmp_path, "stream_alert_quote_join")
    for record, quote_offset in (
        (make_alert_record(0, 5.0, minutes_after_start(1 / 6)), None),
        (make_quote_record(7, 5.0), 7),
    ):
        job.deliver([record])
        drain(job.start, tmp_path / "checkpoint")
        assert values(job.read(), "alert_offset", "quote_offset") == [(0, quote_offset)]
    assert values(
        spark.read.parquet(str(tmp_path / "output/pairs")),
        "kafka_offset",
        "quote_offset",
    ) == [(0, 7)]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "topic_records")


def test_shutdown_flushes_pending_records(spark, tmp_path):
    job = build_job(spark, tmp_path, "topic_landing_stream")
    shutdown = Event()
    job.deliver([make_quote_record(0, 1.0)])

    def start_and_shut_down(**trigger_kwargs):
        query = job.start(
            checkpoint=str(tmp_path / "checkpoint"),
            **{"every": timedelta(days=1), **trigger_kwargs},
        )
        if not shutdown.is_set():
            while not (query.lastProgress or query.awaitTermination(0.1)):
                pass
            job.deliver([make_quote_record(1, 1.0)])
            shutdown.set()
        return query

    runner.run_until_shutdown(start_and_shut_down, shutdown)
    assert values(job.read(), "kafka_offset") == [0, 1]
    assert spark.streams.active == []
