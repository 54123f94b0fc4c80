"""Batch loads from the raw zone into the warehouse. Invalid rows are quarantined and never fail a load."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, struct, when

from tickyard.functions.market_hours import list_days_between
from tickyard.operators.lookup import join_lookup, with_is_known
from tickyard.schemas import FEEDS, MESSAGE_ID, QUOTES, TOPIC_PARTITION, Feed
from tickyard.session import cached, materialize, run_concurrently
from tickyard.sources.tables import union_labelled
from tickyard.warehouse.convert import get_rejected_rows, convert_rows, get_valid_rows
from tickyard.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Reads a feed's raw rows for consecutive days, e.g. RawZone.read.
DayReader = Callable[[Feed, Sequence[date]], DataFrame]


def load(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> None:
    """Load the raw rows that haven't been loaded before. Each row is read and converted once."""
    with cached(convert_rows(raw, feed)) as converted_df:
        _write_feed_rows(
            warehouse,
            feed,
            get_valid_rows(converted_df),
            get_rejected_rows(converted_df),
        )


def set_aside(warehouse: Warehouse, feed: Feed, raw: DataFrame) -> None:
    """Quarantine the raw rows that fail validation, skipping those already quarantined."""
    warehouse.quarantine(feed).append_new(
        get_rejected_rows(convert_rows(raw, feed)), scope=raw
    )


def _write_feed_rows(
    warehouse: Warehouse, feed: Feed, valid_df: DataFrame, rejected_df: DataFrame
) -> None:
    writes = [
        partial(warehouse.insert, feed, valid_df),
        partial(warehouse.quarantine(feed).append_new, rejected_df),
    ]
    run_concurrently(warehouse.spark, writes)


def merge_quotes(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows by message ID and insert the messages missing from the quote table.

    Returns the row selected for each message, with the ``action`` taken: inserted or skipped.
    """
    existing_df = _filter_to_offset_ranges(raw, warehouse.table(QUOTES).read())
    action = when(col("is_known"), "skipped").otherwise("inserted").alias("action")
    with cached(convert_rows(raw, QUOTES)) as converted_df:
        valid_df = get_valid_rows(converted_df)
        row_struct = struct("raw_id", *valid_df.drop("raw_id", *MESSAGE_ID).columns)
        deduplicated_df = valid_df.groupBy("kafka_offset", *TOPIC_PARTITION).agg(
            F.min(row_struct).alias("row")
        )
        flagged_df = with_is_known(
            deduplicated_df, existing_df, MESSAGE_ID, serial="kafka_offset"
        )
        actions_df = materialize(flagged_df.select(*MESSAGE_ID, "row.*", action))
        _write_feed_rows(
            warehouse,
            QUOTES,
            actions_df.filter(col("action") == "inserted"),
            get_rejected_rows(converted_df),
        )
    return actions_df


def _filter_to_offset_ranges(raw: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter existing rows to the offset range that ``raw`` covers in each topic partition."""
    offset_ranges = raw.groupBy(*TOPIC_PARTITION).agg(
        F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")
    )
    return join_lookup(existing_df, offset_ranges, TOPIC_PARTITION).filter(
        "kafka_offset BETWEEN low AND high"
    )


def backfill(
    warehouse: Warehouse, read_days: DayReader, start: date, end: date
) -> DataFrame:
    """Load both feeds' daily partitions from ``start`` to ``end`` inclusive and return a per-day report.

    A day is marked as succeeded if both of its loads completed.
    """
    if end < start:
        raise ValueError("The backfill ends before it starts.")
    days = list_days_between(start, end)
    warehouse.create()
    failures = run_concurrently(
        warehouse.spark,
        [partial(_load_days, warehouse, feed, read_days, days) for feed in FEEDS],
    )
    failed_days = set().union(*failures)
    log.info(
        "Backfill succeeded for %d of %d days", len(days) - len(failed_days), len(days)
    )
    return _build_backfill_report(warehouse, start, end, failed_days)


def _load_days(
    warehouse: Warehouse, feed: Feed, read_days: DayReader, days: Sequence[date]
) -> set[date]:
    """Load the days in one job. On failure, bisect the range to isolate and return the failing days."""
    try:
        load(warehouse, feed, read_days(feed, days))
    except (PySparkException, Py4JJavaError):
        if len(days) == 1:
            log.exception("Could not load the %s of %s", feed.name, days[0])
            return set(days)
        halves = days[: len(days) // 2], days[len(days) // 2 :]
        return set().union(
            *(_load_days(warehouse, feed, read_days, half) for half in halves)
        )
    return set()


def _build_backfill_report(
    warehouse: Warehouse, start: date, end: date, failed_days: set[date]
) -> DataFrame:
    rows_by_outcome = {
        f"{feed.name}_{outcome}": table.read().select("folder_date")
        for feed in FEEDS
        for outcome, table in (
            ("loaded", warehouse.table(feed)),
            ("rejected", warehouse.quarantine(feed)),
        )
    }
    calendar = warehouse.spark.range(1).select(
        explode(sequence(lit(start), lit(end))).alias("folder_date")
    )
    return (
        union_labelled("origin", {"calendar": calendar, **rows_by_outcome})
        .filter(col("folder_date").between(start, end))
        .groupBy(col("folder_date").alias("load_date"))
        .agg(*(count_if(col("origin") == name).alias(name) for name in rows_by_outcome))
        .withColumn("succeeded", ~col("load_date").isin(sorted(failed_days)))
    )
