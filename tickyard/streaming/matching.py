"""Streaming interval join between alerts and quotes."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.times import SECOND, from_epoch, to_epoch
from tickyard.landing.decode import decode_price_events
from tickyard.operators.lookup import join_lookup
from tickyard.schemas import ALERTS, QUOTES, Feed
from tickyard.session import materialize, run_concurrently
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.layout import (
    EVENT_PRUNING_COLUMNS,
    EVENT_STEP_SECONDS,
    TableLayout,
    with_event_pruning_columns,
)
from tickyard.streaming import runner
from tickyard.streaming.alerts import ALERT_INTERVAL

_EVENT_SCHEMA = {
    "kafka_partition": "bigint",
    "kafka_offset": "bigint",
    "symbol": "string",
    "price": "double",
    "event_ts": "timestamp_ntz",
    **EVENT_PRUNING_COLUMNS,
}
_EVENT_KEY = ["kafka_partition", "kafka_offset"]
_MATCHED_QUOTE_SCHEMA = {
    "quote_partition": "bigint",
    "quote_offset": "bigint",
    "quote_ts": "timestamp_ntz",
}
_JOIN_KEY = ["symbol", "price", "slot"]
# Number of salt buckets: alerts with the same join key are spread across at most this many tasks.
_NUM_BUCKETS = 64


@dataclass(frozen=True)
class AlertMatches:
    """Joins alerts to the quotes that triggered them, regardless of how late either side arrives.

    A quote matches an alert with the same symbol and price that occurs at most ``tolerance`` after it.

    Spark's stream-stream outer join requires a watermark, which drops late rows and delays the most recent alerts.
    Instead, both sides are persisted and each batch is joined to the stored rows close to it in event time. The
    ``alerts`` table holds every alert and ``pairs`` every match, so a late quote never invalidates a stored row.
    """

    spark: SparkSession
    path: str
    tolerance: timedelta = timedelta(seconds=10)

    def start(
        self,
        records: DataFrame,
        checkpoint: str,
        every: timedelta | None = ALERT_INTERVAL,
    ) -> StreamingQuery:
        """Start consuming a stream of records from both topics."""
        events = with_event_pruning_columns(decode_price_events(records))
        return runner.start(
            events.select("kafka_topic", *_EVENT_SCHEMA), self._write, checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return one row per alert-quote match, plus one row with null quote columns per unmatched alert."""
        matches = self._pairs().read().select(*_EVENT_KEY, *_MATCHED_QUOTE_SCHEMA)
        return (
            self._events(ALERTS)
            .read()
            .join(matches, _EVENT_KEY, "left")
            .selectExpr(
                "kafka_partition AS alert_partition",
                "kafka_offset AS alert_offset",
                "symbol",
                "price AS current_price",
                "event_ts AS alert_ts",
                *_MATCHED_QUOTE_SCHEMA,
            )
        )

    def _pairs(self) -> AppendTable:
        layout = TableLayout(
            _EVENT_SCHEMA | _MATCHED_QUOTE_SCHEMA,
            ["event_date"],
            sort_by=["event_second"],
        )
        dedup_key = [*_EVENT_KEY, *_MATCHED_QUOTE_SCHEMA]
        return AppendTable(
            self.spark,
            f"{self.path}/pairs",
            layout,
            dedup_key,
            "event_second",
            clock_step=EVENT_STEP_SECONDS,
        )

    def _events(self, feed: Feed) -> AppendTable:
        layout = TableLayout(_EVENT_SCHEMA, ["event_date"], sort_by=["event_second"])
        path = f"{self.path}/{feed.name}"
        return AppendTable(
            self.spark,
            path,
            layout,
            _EVENT_KEY,
            "event_second",
            "kafka_offset",
            EVENT_STEP_SECONDS,
        )

    def _write(self, batch_events: DataFrame, batch: MicroBatch) -> None:
        events = materialize(batch_events.distinct())
        alerts, quotes = (
            events.filter(col("kafka_topic") == feed.topic).select(*_EVENT_SCHEMA)
            for feed in (ALERTS, QUOTES)
        )
        new_alert_matches = self._match(
            alerts, quotes.union(self._stored_near(self._events(QUOTES), alerts))
        )
        stored_alert_matches = self._match(
            self._stored_near(self._events(ALERTS), quotes), quotes
        )
        matches = materialize(new_alert_matches.union(stored_alert_matches).distinct())
        writes = [
            (self._pairs(), matches),
            (self._events(ALERTS), alerts),
            (self._events(QUOTES), quotes),
        ]
        run_concurrently(
            self.spark, (partial(table.append_new, df) for table, df in writes)
        )

    def _stored_near(self, table: AppendTable, events: DataFrame) -> DataFrame:
        """Read stored events from the time ranges within ``tolerance`` of the given events."""
        if table.is_empty():
            return events.limit(0)
        event_second = col("event_second")
        margin = self.tolerance // SECOND + 1
        lookup_seconds = (
            events.select(event_second)
            .distinct()
            .select(explode(sequence(event_second - margin, event_second + margin)))
        )
        candidates, _ = table.stored_near(
            with_event_pruning_columns(
                lookup_seconds.select(from_epoch(col("col"), SECOND).alias("event_ts"))
            )
        )
        return candidates.select(*_EVENT_SCHEMA)

    def _match(self, alerts: DataFrame, quotes: DataFrame) -> DataFrame:
        """Join alerts to quotes on symbol, price and time slot, keeping pairs within the tolerance.

        The slot avoids comparing every pair of events for a price that recurs all day. Alerts are salted (``lane``)
        to handle skew when a price doesn't change. Each quote is replicated only to the salt buckets that hold an
        alert with its join key, so quotes with no candidate alert are dropped before the shuffle.
        """
        event_ts = col("event_ts")
        tolerance = lit(self.tolerance)
        slot_length = max(3 * self.tolerance, SECOND)
        slot = to_epoch(event_ts, slot_length)
        salted_alerts = alerts.withColumns(
            {"slot": slot, "lane": pmod(F.hash(*_EVENT_KEY), lit(_NUM_BUCKETS))}
        )
        quotes_by_slot = quotes.select(
            "symbol",
            "price",
            explode(sequence(slot, to_epoch(event_ts + tolerance, slot_length))).alias(
                "slot"
            ),
            *(
                col(name).alias(alias)
                for name, alias in zip([*_EVENT_KEY, "event_ts"], _MATCHED_QUOTE_SCHEMA)
            ),
        )
        key_aliases = {name: f"quote_{name}" for name in [*_JOIN_KEY, "lane"]}
        salted_quotes = join_lookup(
            quotes_by_slot, salted_alerts.select(*key_aliases).distinct(), _JOIN_KEY
        ).withColumnsRenamed(key_aliases)
        key_conditions = [
            col(name) == col(alias) for name, alias in key_aliases.items()
        ]
        within_tolerance = event_ts.between(
            col("quote_ts"), col("quote_ts") + tolerance
        )
        return salted_alerts.join(
            salted_quotes, [*key_conditions, within_tolerance]
        ).select(*_EVENT_SCHEMA, *_MATCHED_QUOTE_SCHEMA)
