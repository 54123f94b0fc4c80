"""Streaming jobs that incrementally maintain tables from a quote stream.

These tables accept arbitrarily late quotes, so a watermark can't be used to evict streaming state. Only the latest
prices (one row per symbol) use Spark's state store. The other jobs merge each micro-batch into the affected
partitions of the target table, so their cost doesn't grow with the table's history.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.prices import rounded_percent_change
from tickyard.functions.times import HOUR, format_month, to_epoch
from tickyard.landing.decode import decode_live_quotes
from tickyard.operators.bars import (
    BAR_ENDPOINTS,
    BAR_VALUES,
    QUOTE_ORDER,
    merge_bars,
    build_partial_bars,
    filter_valid_quotes,
)
from tickyard.operators.sessions import Sessionizer
from tickyard.session import materialize
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.layout import (
    EVENT_PRUNING_COLUMNS,
    EVENT_STEP_SECONDS,
    TableLayout,
    with_event_pruning_columns,
)
from tickyard.sources.versioned_table import VersionedTable
from tickyard.streaming import runner

REFRESH_INTERVAL = timedelta(seconds=30)

_LATEST_PRICE_SCHEMA = {
    "symbol": "string",
    "event_ts": "timestamp_ntz",
    "current_price": "double",
    "daily_change_pct": "double",
    "kafka_partition": "bigint",
    "kafka_offset": "bigint",
}
_QUOTE_CONTENT_SCHEMA = {
    "symbol": "string",
    "event_ts": "timestamp_ntz",
    "close_price": "double",
    "data_source": "string",
    "processed_at": "string",
}
_BAR_SCHEMA = {"symbol": "string", "bar_start": "timestamp_ntz", **BAR_VALUES}
_SESSION_SCHEMA = {
    "symbol": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "quote_count": "bigint",
    "session_low": "double",
    "session_high": "double",
}


@dataclass(frozen=True)
class LatestPrices:
    """Maintains the latest live quote per symbol from Kafka records. A late quote never overwrites a newer one."""

    spark: SparkSession
    path: str

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        every: timedelta | None = REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that overwrites the table from the aggregation state after each micro-batch."""
        latest_quote = F.max(
            struct(
                "event_ts",
                "kafka_offset",
                "kafka_partition",
                "close_price",
                "open_price",
            )
        )
        quotes = (
            decode_live_quotes(records)
            .groupBy("symbol")
            .agg(latest_quote.alias("quote"))
            .select("symbol", "quote.*")
        )
        price = col("close_price")
        prices = quotes.withColumns(
            {
                "current_price": price,
                "daily_change_pct": rounded_percent_change(price, col("open_price")),
            }
        )
        return runner.start(
            prices,
            lambda batch_df, _: self._table().rebuild(batch_df),
            checkpoint,
            every,
            "complete",
        )

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, TableLayout(_LATEST_PRICE_SCHEMA, sort_by=["symbol"])
        )


@dataclass(frozen=True)
class DistinctQuotes:
    """Deduplicates live quotes from Kafka records, regardless of how far apart the duplicates arrive."""

    spark: SparkSession
    path: str

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        every: timedelta | None = REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that appends quotes not already in the table."""
        return runner.start(
            decode_live_quotes(records).select(*_QUOTE_CONTENT_SCHEMA),
            self._write,
            checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        return self._table().read().select(*_QUOTE_CONTENT_SCHEMA)

    def _table(self) -> AppendTable:
        layout = TableLayout(
            _QUOTE_CONTENT_SCHEMA | EVENT_PRUNING_COLUMNS,
            ["event_date"],
            sort_by=["event_second"],
        )
        return AppendTable(
            self.spark,
            self.path,
            layout,
            list(_QUOTE_CONTENT_SCHEMA),
            "event_second",
            clock_step=EVENT_STEP_SECONDS,
        )

    def _write(self, quotes: DataFrame, batch: MicroBatch) -> None:
        self._table().append_new(
            with_event_pruning_columns(materialize(quotes.distinct()))
        )


@dataclass(frozen=True)
class LiveBars:
    """Maintains OHLC bars from a stream of typed quotes, updating them when late quotes arrive.

    Each micro-batch rewrites the affected partitions. ``folder_span`` must not change once the table exists.
    """

    spark: SparkSession
    path: str
    length: timedelta = timedelta(minutes=5)
    folder_span: timedelta = HOUR

    def start(
        self,
        quotes: DataFrame,
        checkpoint: str,
        every: timedelta | None = REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch into the stored bars."""
        valid_quotes = filter_valid_quotes(quotes).select(
            "symbol", *QUOTE_ORDER, "volume"
        )
        return runner.start(valid_quotes, self._write, checkpoint, every)

    def read(self) -> DataFrame:
        return self._table().read().select(*_BAR_SCHEMA)

    def _table(self) -> VersionedTable:
        layout = TableLayout(
            {**_BAR_SCHEMA, **BAR_ENDPOINTS, "period": "bigint"},
            ["period"],
            sort_by=["symbol", "bar_start"],
        )
        return VersionedTable(self.spark, self.path, layout)

    def _write(self, quotes: DataFrame, batch: MicroBatch) -> None:
        def with_partition_column(bars: DataFrame) -> DataFrame:
            return bars.withColumn(
                "period", to_epoch(col("bar_start"), self.folder_span)
            )

        self._table().upsert(
            with_partition_column(build_partial_bars(quotes, self.length)),
            lambda partial_bars: with_partition_column(merge_bars(partial_bars)),
            batch,
        )


@dataclass(frozen=True)
class QuoteSessions:
    """Sessionizes a stream of typed quotes by symbol and inactivity gap. A late quote can merge two sessions."""

    spark: SparkSession
    path: str
    gap: timedelta = timedelta(minutes=30)

    def start(
        self,
        quotes: DataFrame,
        checkpoint: str,
        every: timedelta | None = REFRESH_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch into the affected sessions."""
        events = filter_valid_quotes(quotes).selectExpr(
            "symbol",
            "event_ts",
            "1 AS quote_count",
            "close_price AS session_low",
            "close_price AS session_high",
        )
        return runner.start(events, self._write, checkpoint, every)

    def read(self) -> DataFrame:
        return self._table().read().select(*_SESSION_SCHEMA)

    def _table(self) -> VersionedTable:
        layout = TableLayout(
            {**_SESSION_SCHEMA, "end_month": "string"},
            ["end_month"],
            sort_by=["symbol", "session_start"],
        )
        return VersionedTable(self.spark, self.path, layout)

    def _write(self, events: DataFrame, batch: MicroBatch) -> None:
        def with_partition_column(sessions: DataFrame) -> DataFrame:
            return sessions.withColumn("end_month", format_month(col("session_end")))

        aggregations = {
            "quote_count": F.sum,
            "session_low": F.min,
            "session_high": F.max,
        }
        table = self._table()
        sessionizer = Sessionizer(["symbol"], self.gap, aggregations)
        new_sessions, candidate_partitions = (
            with_partition_column(sessionizer.sessions(events, "event_ts")),
            table.partitions(),
        )
        if candidate_partitions:
            new_sessions = materialize(new_sessions)
            # Sessions that ended more than one gap before the batch's earliest quote can't be affected.
            cutoff_df = new_sessions.agg(
                (F.min("session_start") - lit(self.gap)).alias("session_end")
            )
            min_partition = (
                with_partition_column(cutoff_df)
                .select(table.layout.partition())
                .first()[0]
            )
            candidate_partitions = [
                partition
                for partition in candidate_partitions
                if partition >= min_partition
            ]
        table.upsert(
            new_sessions,
            lambda sessions: with_partition_column(sessionizer.merge(sessions)),
            batch,
            candidate_partitions,
        )
