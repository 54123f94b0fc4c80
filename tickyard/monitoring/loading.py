"""Warehouse load reports: success rates, run history and end-to-end quote latency."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lag, lit, struct

from tickyard.functions.percentiles import approximate_percentiles
from tickyard.functions.times import (
    MILLISECOND,
    from_epoch,
    timestamp_or_now,
    period_start,
    seconds_between,
)
from tickyard.schemas import ALERTS, QUOTES
from tickyard.session import materialize
from tickyard.sources.tables import union_labelled
from tickyard.streaming.ingest import LOAD_INTERVAL
from tickyard.warehouse.convert import validate_rows

LATENCY_TARGET_SECONDS = 30
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Start and end timestamp columns for each pipeline hop.
_HOPS = {
    "publish": ("processed_at", "sent_at"),
    "land": ("sent_at", "ingested_at"),
    "load": ("ingested_at", "loaded_at"),
    "total": ("processed_at", "loaded_at"),
}


def success_rates(raw_quotes: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    """Compute the fraction of raw rows that pass load validation, per table, folder date and source."""
    validated = {
        QUOTES.raw_table: validate_rows(raw_quotes, QUOTES),
        ALERTS.raw_table: validate_rows(raw_alerts, ALERTS),
    }
    total_count = count("*")
    valid_count = count_if("is_good")
    return (
        union_labelled("raw_table", validated)
        .groupBy("raw_table", "folder_date", "data_source")
        .agg(
            total_count.alias("total_rows"),
            valid_count.alias("good_rows"),
            (total_count - valid_count).alias("bad_rows"),
            (valid_count / total_count).alias("success_rate"),
        )
    )


def run_history(
    quotes: DataFrame,
    alerts: DataFrame,
    as_of: datetime | None = None,
    interval: timedelta = LOAD_INTERVAL,
) -> DataFrame:
    """Return one row per table for each load interval that loaded rows, and for the interval containing ``as_of``.

    ``overdue_rows`` counts rows that were already in the raw zone two intervals earlier and so were loaded late.
    Combined with a high ``idle_seconds`` (time since the table's previous load), it indicates a stalled loader.
    An ongoing stall appears as zero loaded rows in the ``as_of`` interval.
    """
    wait_seconds = seconds_between(col("ingested_at"), col("loaded_at"))
    runs = materialize(
        union_labelled("table_name", {QUOTES.table: quotes, ALERTS.table: alerts})
        .withColumn("run_start", period_start("loaded_at", interval))
        .groupBy("table_name", "run_start")
        .agg(
            count("*").alias("loaded_rows"),
            count_if(col("ingested_at") < col("run_start") - lit(2 * interval)).alias(
                "overdue_rows"
            ),
            F.max(wait_seconds).alias("longest_wait_seconds"),
        )
    )
    current_runs = (
        runs.groupBy("table_name")
        .agg(F.max("run_start").alias("last_run"))
        .select("*", period_start(timestamp_or_now(as_of), interval).alias("run_start"))
    )
    stalled_runs = current_runs.filter("run_start > last_run").drop("last_run")
    runs = runs.unionByName(stalled_runs, allowMissingColumns=True).fillna(
        0, ["loaded_rows", "overdue_rows"]
    )
    # Window partitions stay small: one row per load interval, regardless of data volume.
    prev_run_start = lag("run_start").over(
        Window.partitionBy("table_name").orderBy("run_start")
    )
    return runs.withColumn(
        "idle_seconds", seconds_between(prev_run_start, col("run_start"))
    )


def latency_percentiles(quotes: DataFrame) -> DataFrame:
    """Compute producer-to-warehouse latency percentiles in seconds per load date, for each hop and end to end."""
    latencies = quotes.withColumn(
        "sent_at", from_epoch(col("kafka_timestamp"), MILLISECOND)
    ).withColumns(
        {
            hop: seconds_between(col(start), col(end))
            for hop, (start, end) in _HOPS.items()
        }
    )
    summaries = (
        struct(
            lit(hop).alias("stage"),
            count(hop).alias("row_count"),
            count_if(col(hop) > LATENCY_TARGET_SECONDS).alias(
                f"over_{LATENCY_TARGET_SECONDS}s"
            ),
            F.max(hop).alias("max_seconds"),
            approximate_percentiles(hop, _PERCENTILES.values()).alias("percentiles"),
        )
        for hop in _HOPS
    )
    return (
        latencies.groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(array(*summaries).alias("hops"))
        .select("load_date", inline("hops"))
        .filter("row_count > 0")
        .withColumns(
            {name: col("percentiles")[idx] for idx, name in enumerate(_PERCENTILES)}
        )
        .drop("percentiles")
    )
