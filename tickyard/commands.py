"""Job entry points. Each takes storage locations and runs one job; ``cli`` exposes them as subcommands."""

import logging
import signal
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyard.analytics import dashboard as figures
from tickyard.deployment import Deployment
from tickyard.feeds import live, series
from tickyard.functions.market_hours import list_days_between
from tickyard.landing import inventory, recovery
from tickyard.landing import upkeep as raw_upkeep
from tickyard.monitoring import delivery, quality
from tickyard.operators.rules import default_rules
from tickyard.plans.catalog import discover_queries
from tickyard.schemas import (
    ALERT_THRESHOLDS,
    ALERTS,
    FEEDS,
    MESSAGE_ID,
    QUOTE_RESPONSES,
    QUOTES,
    SERIES_RESPONSES,
)
from tickyard.session import scratch_folder
from tickyard.sources.files import list_parquet_files
from tickyard.sources.legacy import migrate_legacy_folder
from tickyard.sources.raw_zone import RawZone
from tickyard.sources.rule_book import RuleStore
from tickyard.sources.tables import (
    read_parquet,
    read_table,
    read_warehouse_tables,
    stream_parquet,
    stream_table,
    union_all,
)
from tickyard.sources.topics import FolderTopics, Topics, open_topics
from tickyard.streaming import ingest, runner
from tickyard.streaming.alerts import (
    BandCrossings,
    start_price_alerts,
    start_versioned_alerts,
)
from tickyard.streaming.matching import AlertMatches
from tickyard.streaming.producer import LiveProducer
from tickyard.streaming.quotes import (
    DistinctQuotes,
    LatestPrices,
    LiveBars,
    QuoteSessions,
)
from tickyard.warehouse import daily_bars, loads, restore, upkeep, views
from tickyard.warehouse.file_loader import FileLoader
from tickyard.warehouse.repack import compact_warehouse as repack_warehouse
from tickyard.warehouse.store import Warehouse

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
COMMANDS: list[Callable[..., int | None]] = []


def _register_command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    COMMANDS.append(function)
    return function


def _load_rules(spark: SparkSession, path: str | None) -> DataFrame:
    return read_parquet(spark, path, ALERT_THRESHOLDS) if path else default_rules(spark)


def _filter_by_symbols(responses: DataFrame, symbols: str | None) -> DataFrame:
    return (
        responses
        if symbols is None
        else responses.filter(col("symbol").isin(symbols.split(",")))
    )


def _create_warehouse(
    spark: SparkSession, path: str, database: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, path, database)
    warehouse.create()
    return warehouse


def _run_streaming_job(start_job: Callable, drain: bool) -> None:
    shutdown = Event()
    if drain:
        shutdown.set()
    else:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: shutdown.set())
    runner.run_until_shutdown(start_job, shutdown)


def _output_report(df: DataFrame, output: str | None = None) -> None:
    """Write the report to a new Parquet directory, or print it if no output path is given.

    If the printed report is truncated, the full result is also written to a scratch directory.
    """
    output_path = output or scratch_folder(df.sparkSession, "report")
    if not output:
        preview = df.limit(MAX_DISPLAY_ROWS + 1).toArrow()
        df.sparkSession.createDataFrame(preview, df.schema).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        if len(preview) <= MAX_DISPLAY_ROWS:
            return
        print(f"All rows are in {output_path}")
    df.write.parquet(output_path)


def _report_publication(
    result: series.PublishResult,
    topics: Topics | None,
    rejected: str | None,
    output: str | None,
) -> None:
    default_path = (
        f"{topics.path}/_rejected" if isinstance(topics, FolderTopics) else None
    )
    rejected_path = (
        rejected or default_path or scratch_folder(result.bars.sparkSession, "rejected")
    )
    result.store_rejected(rejected_path)
    log.info("Rejected responses are in %s", rejected_path)
    _output_reports({"bars": result.bars, "rejected": result.rejected}, output)


def _output_reports(reports: dict[str, DataFrame], output: str | None) -> None:
    for name, df in reports.items():
        print(name)
        _output_report(df, output and f"{output}/{name}")


# Producers


@_register_command
def publish_live(
    spark: SparkSession,
    responses: str,
    topics: str,
    rules: str | None = None,
    symbols: str | None = None,
) -> None:
    """Publish one quote per poll, with provider failover, and any alerts the quotes trigger."""
    responses_df = _filter_by_symbols(
        read_parquet(spark, responses, QUOTE_RESPONSES), symbols
    )
    messages = live.publish_live_quotes(
        responses_df, _load_rules(spark, rules), open_topics(spark, topics)
    )
    _output_report(messages.groupBy("topic").count())


@_register_command
def publish_stream(
    spark: SparkSession,
    responses: str,
    topics: str,
    checkpoint: str,
    rules: str | None = None,
    symbols: str | None = None,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Publish quotes and alerts every five seconds, resolving each poll once as its responses arrive."""
    responses_df = _filter_by_symbols(
        stream_parquet(spark, responses, QUOTE_RESPONSES, batch_limit), symbols
    )
    producer = LiveProducer(spark, f"{checkpoint}/polls")
    _run_streaming_job(
        partial(
            producer.start,
            responses_df,
            _load_rules(spark, rules),
            open_topics(spark, topics),
            checkpoint,
        ),
        drain,
    )


@_register_command
def publish_daily(
    spark: SparkSession,
    responses: str,
    topics: str,
    days_back: int = series.DEFAULT_DAYS_BACK,
    symbols: str | None = None,
    rejected: str | None = None,
    output: str | None = None,
) -> None:
    """Publish the latest bars of each valid daily series, and store the rejected responses."""
    responses_df = _filter_by_symbols(
        read_parquet(spark, responses, SERIES_RESPONSES), symbols
    )
    target = open_topics(spark, topics)
    _report_publication(
        series.publish_daily_history(responses_df, target, days_back),
        target,
        rejected,
        output,
    )


@_register_command
def publish_intraday(
    spark: SparkSession,
    responses: str,
    topics: str | None = None,
    symbols: str | None = None,
    rejected: str | None = None,
    output: str | None = None,
) -> None:
    """Extract the latest bar of each one-minute series, publish it if topics are given, and store the rejections."""
    responses_df = _filter_by_symbols(
        read_parquet(spark, responses, SERIES_RESPONSES), symbols
    )
    target = open_topics(spark, topics) if topics else None
    _report_publication(
        series.publish_intraday_bars(responses_df, target), target, rejected, output
    )


@_register_command
def replay(spark: SparkSession, warehouse: str, topics: str) -> None:
    """Replay quotes from the warehouse to the quote topic."""
    live.replay_quotes(
        read_table(spark, warehouse, QUOTES.table), open_topics(spark, topics)
    )


# Raw zone


@_register_command
def land(
    spark: SparkSession,
    topics: str,
    raw_zone: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Stream both topics into the raw zone, writing every minute and at shutdown."""
    records = open_topics(spark, topics).read_stream(batch_limit)
    _run_streaming_job(
        partial(ingest.start_landing, records, RawZone(spark, raw_zone), checkpoint),
        drain,
    )


@_register_command
def catch_up(spark: SparkSession, topics: str, raw_zone: str) -> None:
    """Incrementally ingest new topic records into the raw zone, without a checkpoint."""
    source = open_topics(spark, topics)
    job = recovery.catch_up if source.numbers_records else recovery.land_missing
    job(source.read(), RawZone(spark, raw_zone))


@_register_command
def dead_letters(spark: SparkSession, topics: str, output: str) -> None:
    """Write invalid topic records to a dead-letter table."""
    dead_letter_table = recovery.collect_dead_letters(
        open_topics(spark, topics).read(), output
    )
    _output_report(dead_letter_table.read().groupBy("reason").count())


@_register_command
def compact(
    spark: SparkSession,
    raw_zone: str,
    start: date,
    end: date,
    output: str | None = None,
) -> None:
    """Compact daily raw zone partitions into a few large files each, and list the small files they replace."""
    zone = RawZone(spark, raw_zone)
    days = list_days_between(start, end)
    for feed in FEEDS:
        raw_upkeep.compact(zone.read(feed, days), zone.compacted(feed))
    _output_reports(
        {
            feed.name: zone.flush_files(feed, days).filter("is_replaced")
            for feed in FEEDS
        },
        output,
    )


@_register_command
def files(spark: SparkSession, source: str, output: str | None = None) -> None:
    """List the fully written Parquet files under a directory."""
    _output_report(list_parquet_files(spark, [source]).orderBy("uri"), output)


@_register_command
def migrate(spark: SparkSession, source: str, output: str, feed: str) -> None:
    """Migrate a legacy directory with inconsistent file schemas to a single typed table."""
    migrate_legacy_folder(spark, source, output, FEED_BY_NAME[feed].typed_schema)


# Warehouse


@_register_command
def setup(spark: SparkSession, warehouse: str, database: str) -> None:
    """Create any missing warehouse tables and views, and report their row counts."""
    _output_report(_create_warehouse(spark, warehouse, database).row_counts())


@_register_command
def import_table(
    spark: SparkSession,
    source: str,
    warehouse: str,
    feed: str,
    database: str | None = None,
) -> None:
    """Copy a typed Parquet table, such as the output of migrate, into the warehouse."""
    _create_warehouse(spark, warehouse, database).import_files(
        FEED_BY_NAME[feed], spark.read.parquet(source)
    )


@_register_command
def load(
    spark: SparkSession,
    raw_zone: str,
    warehouse: str,
    day: date | None = None,
    feed: str | None = None,
    database: str | None = None,
) -> None:
    """Load the raw zone into the warehouse, optionally filtered by day and feed."""
    store = _create_warehouse(spark, warehouse, database)
    for selected_feed in [FEED_BY_NAME[feed]] if feed else FEEDS:
        loads.load(
            store,
            selected_feed,
            RawZone(spark, raw_zone).read(selected_feed, [day] if day else None),
        )


@_register_command
def load_stream(
    spark: SparkSession,
    raw_zone: str,
    warehouse: str,
    checkpoint: str,
    database: str | None = None,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Load new raw files at startup and then every ten minutes. Unreadable files are reported and retried."""
    zone = RawZone(spark, raw_zone)
    store = Warehouse(spark, warehouse, database)
    _run_streaming_job(
        partial(
            ingest.start_loading, zone, store, checkpoint, files_per_batch=batch_limit
        ),
        drain,
    )


@_register_command
def backfill(
    spark: SparkSession,
    raw_zone: str,
    warehouse: str,
    start: date,
    end: date,
    database: str | None = None,
) -> int:
    """Backfill a date range and report each day's result. The exit status is 1 if any day failed."""
    results = loads.backfill(
        Warehouse(spark, warehouse, database), RawZone(spark, raw_zone).read, start, end
    ).collect()
    for result in sorted(results):
        print(", ".join(f"{name}={value}" for name, value in result.asDict().items()))
    success_count = sum(result.succeeded for result in results)
    print(f"{success_count} of {len(results)} days succeeded")
    return int(success_count < len(results))


@_register_command
def merge(
    spark: SparkSession, raw_zone: str, warehouse: str, database: str | None = None
) -> None:
    """Deduplicate quote messages and insert those missing from the warehouse."""
    store = _create_warehouse(spark, warehouse, database)
    _output_report(
        loads.merge_quotes(store, RawZone(spark, raw_zone).read(QUOTES))
        .groupBy("action")
        .count()
    )


@_register_command
def recover(
    spark: SparkSession,
    source: str,
    raw_zone: str,
    topics: str,
    warehouse: str,
    restore_point: datetime,
    output: str | None = None,
) -> None:
    """Rebuild a corrupted source warehouse's quote table in a new warehouse, and list unrecovered messages."""
    sources = spark.read.parquet(f"{source}/{QUOTES.table}.parquet"), RawZone(
        spark, raw_zone
    ).read(QUOTES)
    records = open_topics(spark, topics).read()
    messages = restore.rebuild_quotes(
        Warehouse(spark, warehouse), *sources, records, restore_point
    )
    _output_report(
        messages.filter(col("origin") == "unrecovered").select(*MESSAGE_ID), output
    )


@_register_command
def repack(
    spark: SparkSession,
    source: str,
    warehouse: str,
    database: str | None = None,
    output: str | None = None,
) -> None:
    """Compact the source warehouse into another with a few large files per day, and compare the two by day."""
    daily_comparison = repack_warehouse(
        Warehouse(spark, source), Warehouse(spark, warehouse, database)
    )
    _output_report(daily_comparison.orderBy("table_name", "day"), output)


@_register_command
def refresh_summary(spark: SparkSession, warehouse: str, output: str) -> None:
    """Incrementally update the daily summary with newly loaded quotes."""
    upkeep.refresh_daily_summary(stream_table(spark, warehouse, QUOTES.table), output)


@_register_command
def upsert_bars(spark: SparkSession, responses: str, output: str) -> None:
    """Upsert daily bars from price history responses."""
    daily_bars.upsert_daily_bars(
        read_parquet(spark, responses, SERIES_RESPONSES), output
    )


@_register_command
def run(
    spark: SparkSession,
    responses: str,
    root: str,
    rules: str | None = None,
    symbols: str | None = None,
    output: str | None = None,
) -> None:
    """Run every stage from provider responses to the warehouse, and show the latest prices."""
    deployment = Deployment(spark, root)
    deployment.run(
        _filter_by_symbols(read_parquet(spark, responses, QUOTE_RESPONSES), symbols),
        _load_rules(spark, rules),
    )
    _output_report(deployment.latest_prices().orderBy("symbol"), output)


# Streaming tables


@_register_command
def set_rules(spark: SparkSession, rule_book: str, rules: str | None = None) -> None:
    """Publish a new version of the alert rules. Streams that use the rule store pick it up without a restart."""
    log.info(
        "Rule version %d is in force",
        RuleStore(spark, rule_book).publish(_load_rules(spark, rules)),
    )


@_register_command
def stream_alerts(
    spark: SparkSession,
    topics: str,
    output: str,
    checkpoint: str,
    rules: str | None = None,
    rule_book: str | None = None,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Generate price alerts from the quote topic using static or versioned rules, and publish them to the output."""
    if rules and rule_book:
        raise ValueError("Give either fixed rules or a rule book.")
    records = open_topics(spark, topics).read_stream(batch_limit)
    target = open_topics(spark, output)
    if rule_book:
        _run_streaming_job(
            partial(
                start_versioned_alerts,
                records,
                RuleStore(spark, rule_book),
                target,
                checkpoint,
            ),
            drain,
        )
    else:
        _run_streaming_job(
            partial(
                start_price_alerts,
                records,
                _load_rules(spark, rules),
                target,
                checkpoint,
            ),
            drain,
        )


@_register_command
def stream_crossings(
    spark: SparkSession,
    topics: str,
    output: str,
    checkpoint: str,
    rules: str | None = None,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Record an event whenever a symbol leaves or re-enters its price band."""
    records = open_topics(spark, topics).read_stream(batch_limit)
    _run_streaming_job(
        partial(
            BandCrossings(spark, output).start,
            records,
            _load_rules(spark, rules),
            checkpoint,
        ),
        drain,
    )


@_register_command
def stream_matches(
    spark: SparkSession,
    topics: str,
    output: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Match alerts with the quotes that triggered them."""
    records = open_topics(spark, topics).read_stream(batch_limit)
    _run_streaming_job(
        partial(AlertMatches(spark, output).start, records, checkpoint), drain
    )


@_register_command
def stream_latest(
    spark: SparkSession,
    topics: str,
    output: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Maintain a table of the latest price per symbol."""
    records = open_topics(spark, topics).read_stream(batch_limit)
    _run_streaming_job(
        partial(LatestPrices(spark, output).start, records, checkpoint), drain
    )


@_register_command
def stream_dedupe(
    spark: SparkSession,
    topics: str,
    output: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Deduplicate live quotes and store each exactly once."""
    records = open_topics(spark, topics).read_stream(batch_limit)
    _run_streaming_job(
        partial(DistinctQuotes(spark, output).start, records, checkpoint), drain
    )


@_register_command
def stream_bars(
    spark: SparkSession,
    warehouse: str,
    output: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Aggregate quotes into five-minute bars as they arrive in the warehouse."""
    quotes = stream_table(spark, warehouse, QUOTES.table, batch_limit)
    _run_streaming_job(
        partial(LiveBars(spark, output).start, quotes, checkpoint), drain
    )


@_register_command
def stream_sessions(
    spark: SparkSession,
    warehouse: str,
    output: str,
    checkpoint: str,
    batch_limit: int = 0,
    drain: bool = False,
) -> None:
    """Maintain sessions of continuous quote activity per symbol."""
    quotes = stream_table(spark, warehouse, QUOTES.table, batch_limit)
    _run_streaming_job(
        partial(QuoteSessions(spark, output).start, quotes, checkpoint), drain
    )


# Reports


@_register_command
def dashboard(
    spark: SparkSession,
    warehouse: str,
    symbol: str | None = None,
    rules: str | None = None,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Build the dashboard tables from the warehouse, including a price chart if a symbol is given."""
    store = Warehouse(spark, warehouse)
    quotes = store.table(QUOTES).read()
    alerts = store.recent_days(ALERTS, as_of)
    reports = {
        "overview": figures.market_overview(
            quotes, alerts, _load_rules(spark, rules), as_of
        ),
        "tiles": figures.build_symbol_tiles(quotes),
        "recent_alerts": views.recent_alerts(alerts, as_of),
    }
    if symbol is not None:
        reports["chart"] = figures.build_price_series(quotes, symbol)
    _output_reports(reports, output)


@_register_command
def raw_dashboard(
    spark: SparkSession,
    raw_zone: str,
    day: date | None = None,
    file: str | None = None,
    symbol: str | None = None,
    output: str | None = None,
) -> None:
    """Build the file inventory, tiles and alert feed from the raw zone, plus a chart if a file or symbol is given."""
    quotes, alerts = (
        RawZone(spark, raw_zone).read(feed, [day] if day else None) for feed in FEEDS
    )
    reports = {
        "files": inventory.build_file_inventory(quotes, alerts),
        "quote_tiles": figures.build_file_tiles(quotes),
        "alert_tiles": figures.build_file_tiles(alerts),
        "alert_feed": figures.alert_feed(alerts),
    }
    if (file, symbol) != (None, None):
        charts = figures.build_file_chart(quotes, file, symbol).union(
            figures.build_file_chart(alerts, file, symbol)
        )
        reports["chart"] = charts.orderBy("file_path", "symbol", "point_no")
    _output_reports(reports, output)


@_register_command
def health(
    spark: SparkSession,
    topics: str,
    raw_zone: str,
    warehouse: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Report consumer lag, lost messages, unreadable files, data quality and freshness of a running deployment."""
    source = open_topics(spark, topics)
    zone = RawZone(spark, raw_zone)
    store = Warehouse(spark, warehouse)
    raw_dfs = [zone.read(feed) for feed in FEEDS]
    warehouse_dfs = read_warehouse_tables(spark, warehouse)
    find_gaps = (
        delivery.offset_gaps
        if source.numbers_records
        else partial(delivery.missing_messages, source.read())
    )
    reports = {
        "consumer_lag": delivery.consumer_lag(source.read(), raw_dfs),
        "offset_gaps": find_gaps([*raw_dfs, *warehouse_dfs]),
        "unreadable_files": union_all(
            FileLoader(zone, store, feed).unreadable_files() for feed in FEEDS
        ),
        "quality": quality.count_rule_failures(warehouse_dfs[0]),
        "freshness": quality.freshness(warehouse_dfs[0], as_of),
    }
    _output_reports(reports, output)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    **parameters: object,
) -> None:
    """Run a named query, and write its result to a new Parquet directory or show its first rows."""
    _output_report(discover_queries()[name](spark, data, **parameters), output)
