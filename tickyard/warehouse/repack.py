"""Compact the small files that frequent loads create in the warehouse.

Rewriting a plain Parquet directory in place would expose readers to duplicate or missing rows. Instead, rows are
copied to a second warehouse, which replaces the first once it has caught up.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, when

from tickyard.schemas import FEEDS, Feed
from tickyard.session import run_concurrently
from tickyard.sources.append_table import AppendTable
from tickyard.sources.tables import union_labelled
from tickyard.warehouse.store import Warehouse


def compact_warehouse(source: Warehouse, target: Warehouse) -> DataFrame:
    """Copy the typed and quarantined rows missing from the target into a few large files per day.

    Timestamps, lineage and the load log are preserved, so the loader can resume against the target. The job is
    idempotent: run it once while the source is still being loaded, and again to pick up the remaining rows.

    Returns one row per table and day, with row and file counts before and after compaction.
    """
    target.create()
    run_concurrently(
        source.spark, [partial(_copy_feed, source, target, feed) for feed in FEEDS]
    )
    files = union_labelled("side", {"before": _files(source), "after": _files(target)})
    metrics = (
        F.sum(when(col("side") == side, value).otherwise(0)).alias(f"{name}_{side}")
        for name, value in (("rows", col("count")), ("files", lit(1)))
        for side in ("before", "after")
    )
    return files.groupBy("table_name", "day").agg(*metrics)


def _copy_feed(source: Warehouse, target: Warehouse, feed: Feed) -> None:
    # Snapshot the load log first and write it last, so it never lists a file whose rows are missing from the target.
    load_log_df = source.load_log(feed).read()
    target.insert(feed, source.table(feed).read())
    target.quarantine(feed).append_new(source.quarantine(feed).read())
    target.load_log(feed).append_new(load_log_df)


def _files(warehouse: Warehouse) -> DataFrame:
    tables = {feed.table: warehouse.table(feed) for feed in FEEDS}
    tables |= {
        f"quarantine/{feed.raw_table}": warehouse.quarantine(feed) for feed in FEEDS
    }
    return union_labelled(
        "table_name",
        {name: _count_rows_per_file(table) for name, table in tables.items()},
    )


def _count_rows_per_file(table: AppendTable) -> DataFrame:
    [partition_column] = table.layout.partition_by
    return (
        table.read()
        .select(col(partition_column).alias("day"), input_file_name().alias("uri"))
        .groupBy("day", "uri")
        .count()
    )
