"""Quote and alert topics, backed by Kafka or the file system.

Both backends return records in the ``topic_records`` schema, so every job runs unchanged on either.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import DataStreamReader

from tickyard.functions.offsets import offset_block_index
from tickyard.schemas import MESSAGE_ID, TOPIC_RECORDS, TOPICS, to_ddl
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import Folder
from tickyard.sources.layout import TableLayout

KAFKA_SCHEME = "kafka://"
# Maximum records per task, so that a large backlog in one topic partition is split across tasks.
KAFKA_RECORDS_PER_TASK = 1_000_000

_TOPIC_RECORDS_LAYOUT = TableLayout(
    {**TOPIC_RECORDS, "batch_key": "string", "block": "bigint"}, ["block"]
)


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by Parquet files. Reads are recursive; writes are partitioned by topic and offset block.

    There is no broker to assign offsets. Records keep the partition and offset set by their producer, and
    existing records are not published again. Offsets may therefore have gaps and arrive out of order.
    Concurrent producers are supported.
    """

    spark: SparkSession
    path: str
    numbers_records = False

    def read(self) -> DataFrame:
        """Read all currently available records."""
        return self._load(self.spark.read)

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream records from the beginning, reading at most ``batch_limit`` files per micro-batch."""
        limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
        return self._load(self.spark.readStream.options(**limit_options))

    def publish(
        self, topic: str, records: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Append records, skipping duplicates. When a streaming ``batch`` is given, duplicate records are kept."""
        rows = records.withColumns(
            {"kafka_topic": lit(topic), "block": offset_block_index()}
        )
        if batch:
            self._table(topic).append_batch(rows, batch)
        else:
            self._table(topic).append_new(rows)

    def published_near(self, topic: str, offsets: DataFrame) -> DataFrame | None:
        """Return the records near the given ``kafka_offset`` values, or None if the topic is empty."""
        table = self._table(topic)
        return (
            None
            if table.is_empty()
            else table.stored_near(offsets.withColumn("block", offset_block_index()))[0]
        )

    def _table(self, topic: str) -> AppendTable:
        path = f"{self.path}/{topic}"
        return AppendTable(
            self.spark,
            path,
            _TOPIC_RECORDS_LAYOUT,
            MESSAGE_ID,
            clock="kafka_offset",
            serial="kafka_offset",
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        Folder(self.spark, self.path).create()
        return (
            reader.schema(to_ddl(TOPIC_RECORDS))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics backed by a Kafka cluster, with at-least-once publishing. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    numbers_records = True

    def read(self) -> DataFrame:
        """Read all records that the brokers still retain."""
        return self._load(self.spark.read)

    def read_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offsets, reading at most ``batch_limit`` records per micro-batch."""
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        return self._load(self.spark.readStream.options(**limit_options))

    def publish(
        self, topic: str, records: DataFrame, batch: MicroBatch | None = None
    ) -> None:
        """Write records to Kafka. A batch replayed after a restart is sent again."""
        to_kafka(records).write.format("kafka").options(
            **self.write_options(), topic=topic
        ).save()

    def published_near(self, topic: str, offsets: DataFrame) -> None:
        """Return None: Kafka doesn't preserve producer-assigned offsets, so they can't be used for lookups."""

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(TOPICS),
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(KAFKA_RECORDS_PER_TASK),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return from_kafka(reader.format("kafka").options(**self.read_options()).load())


Topics = FolderTopics | KafkaTopics


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Return the Kafka backend for ``kafka://host:port[,host:port]``, and the file backend for any other location."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopics(spark, location)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return df.select(
        col("topic").alias("kafka_topic"),
        col("partition").cast("bigint").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        unix_millis("timestamp").alias("kafka_timestamp"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to rows for Spark's Kafka sink. Kafka partitions them by key and assigns offsets."""
    return records.sortWithinPartitions("kafka_timestamp", "kafka_offset").select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )
