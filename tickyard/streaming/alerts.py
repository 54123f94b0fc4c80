"""Streaming price alerts, emitted either for every quote outside its price band or only on band crossings."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct
from pyspark.sql.streaming import StreamingQuery

from tickyard.feeds.messages import serialize_alert, to_topic_records
from tickyard.landing.decode import decode_live_quotes
from tickyard.operators.lookup import join_lookup
from tickyard.operators.ordering import filter_with_lag
from tickyard.operators.rules import generate_alerts, with_band
from tickyard.schemas import ALERTS
from tickyard.session import materialize
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import Folder
from tickyard.sources.layout import TableLayout
from tickyard.sources.rule_book import RuleStore
from tickyard.sources.topics import Topics
from tickyard.sources.versioned_table import VersionedTable
from tickyard.streaming import runner

ALERT_INTERVAL = timedelta(seconds=5)

# State is tracked per symbol and Kafka partition; quotes are processed in blocks of 2 ** 16 offsets.
_STATE_KEY_SCHEMA = {"symbol": "string", "kafka_partition": "bigint"}
_OFFSET_BLOCK_BITS = 16
_QUOTE_COLUMNS = (*_STATE_KEY_SCHEMA, "kafka_offset", "event_ts", "close_price")
_NOTIFICATION_SCHEMA = {
    "kafka_partition": "bigint",
    "kafka_offset": "bigint",
    "symbol": "string",
    "from_state": "string",
    "to_state": "string",
    "event_ts": "timestamp_ntz",
    "current_price": "double",
}


def start_price_alerts(
    records: DataFrame,
    rules: DataFrame,
    topics: Topics,
    checkpoint: str,
    every: timedelta | None = ALERT_INTERVAL,
) -> StreamingQuery:
    """Publish an alert for every live quote outside its symbol's price band."""

    def write_batch(quotes: DataFrame, batch: MicroBatch) -> None:
        topics.publish(
            ALERTS.topic,
            to_topic_records(generate_alerts(quotes, rules), serialize_alert()),
            batch,
        )

    return runner.start(
        decode_live_quotes(records).select(*_QUOTE_COLUMNS, "kafka_timestamp"),
        write_batch,
        checkpoint,
        every,
    )


def start_versioned_alerts(
    records: DataFrame,
    rules: RuleStore,
    topics: Topics,
    checkpoint: str,
    every: timedelta | None = ALERT_INTERVAL,
) -> StreamingQuery:
    """Like ``start_price_alerts``, but use the current rules for each batch and tag alerts with ``rule_version``.

    The rule version is persisted before each batch is processed, so a replay applies the same rules.
    """
    versions_dir = Folder(records.sparkSession, f"{checkpoint}/rule-versions")

    def write_batch(quotes: DataFrame, batch: MicroBatch) -> None:
        if not versions_dir.holds(version_file := str(batch.number)):
            versions_dir.publish_text(version_file, str(rules.version()))
        version = int(versions_dir.read_text(version_file))
        alerts = generate_alerts(quotes, rules.read(version)).withColumn(
            "rule_version", lit(version)
        )
        topics.publish(
            ALERTS.topic,
            to_topic_records(alerts, serialize_alert("rule_version")),
            batch,
        )

    return runner.start(
        decode_live_quotes(records).select(*_QUOTE_COLUMNS, "kafka_timestamp"),
        write_batch,
        checkpoint,
        every,
    )


@dataclass(frozen=True)
class BandCrossings:
    """Emit a notification whenever a symbol leaves or re-enters its price band, processing quotes in offset order.

    Each symbol's latest offset and band state are stored in a table alongside the notifications rather than in
    Spark's keyed state, which would send a high-volume symbol's entire backlog through a single task.
    """

    spark: SparkSession
    path: str

    def start(
        self,
        records: DataFrame,
        rules: DataFrame,
        checkpoint: str,
        every: timedelta | None = ALERT_INTERVAL,
    ) -> StreamingQuery:
        """Start consuming topic records, which are expected in offset order within each partition.

        A quote that arrives after one with a higher offset is stale and triggers no notification.
        """
        quotes = decode_live_quotes(records).select(*_QUOTE_COLUMNS)
        return runner.start(quotes, partial(self._write, rules), checkpoint, every)

    def read(self) -> DataFrame:
        """Return the notifications written so far, each with the symbol's previous and new band state."""
        return self._notices().read().select(*_NOTIFICATION_SCHEMA)

    def _notices(self) -> AppendTable:
        layout = TableLayout(
            {**_NOTIFICATION_SCHEMA, "event_date": "date"},
            ["event_date"],
            sort_by=["symbol", "kafka_offset"],
        )
        return AppendTable(
            self.spark,
            f"{self.path}/notices",
            layout,
            ["kafka_partition", "kafka_offset"],
            clock="kafka_offset",
        )

    def _states(self) -> VersionedTable:
        layout = TableLayout(
            {
                **_STATE_KEY_SCHEMA,
                "seen": "struct<kafka_offset bigint, band_state string>",
            }
        )
        return VersionedTable(self.spark, f"{self.path}/states", layout)

    def _write(self, rules: DataFrame, quotes: DataFrame, batch: MicroBatch) -> None:
        offset = col("kafka_offset")
        state = col("band_state")
        quotes_with_state = join_lookup(
            with_band(quotes, rules),
            self._states().read(),
            list(_STATE_KEY_SCHEMA),
            "left",
        )
        is_new = col("seen").isNull() | (offset > col("seen.kafka_offset"))
        new_quotes = materialize(
            quotes_with_state.filter(is_new)
            .select(*_QUOTE_COLUMNS, state, "seen")
            .distinct()
        )
        new_quotes = new_quotes.withColumn("event_date", col("event_ts").cast("date"))

        prev_state = coalesce("previous", "seen.band_state", lit("NORMAL"))
        offset_block = shiftright(offset, _OFFSET_BLOCK_BITS)
        transitions = filter_with_lag(
            new_quotes,
            list(_STATE_KEY_SCHEMA),
            ["kafka_offset"],
            offset_block,
            "band_state",
            keep=state != prev_state,
        )
        notification_columns = {
            "from_state": prev_state,
            "to_state": state,
            "current_price": col("close_price"),
        }
        # Write notifications before state: if the job fails in between, the batch is replayed from the old state.
        self._notices().append_new(
            transitions.withColumns(notification_columns), scope=new_quotes
        )
        self._states().upsert(
            _get_latest_state(new_quotes.withColumn("seen", struct(offset, state))),
            _get_latest_state,
        )


def _get_latest_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_STATE_KEY_SCHEMA).agg(F.max("seen").alias("seen"))
