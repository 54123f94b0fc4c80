"""Raw zone: landed messages stored as string columns, partitioned as ``feed=<type>/year=YYYY/month=MM/day=DD``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    current_timestamp,
    dayofmonth,
    lit,
    lpad,
    month,
    substring_index,
    unix_micros,
    when,
    year,
)

from tickyard.functions.times import format_iso_timestamp, utc_now
from tickyard.operators.lookup import join_lookup
from tickyard.schemas import ALERTS, MESSAGE_ID, QUOTES, RAW_ROW_ID, Feed, to_ddl
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import list_parquet_files
from tickyard.sources.layout import TableLayout
from tickyard.sources.tables import empty_table
from tickyard.sources.versioned_table import VersionedTable

# Partition values are strings to preserve the leading zero in months and days.
_DAY_PARTITION_SCHEMA = {"year": "string", "month": "string", "day": "string"}
# Both feeds share a fixed file schema, so a single write covers both. price is the message's main price as a number.
_FILE_COLUMNS = {
    **QUOTES.raw_schema,
    **ALERTS.raw_schema,
    "price": "double",
    "batch_key": "string",
}
_LAYOUT = TableLayout(
    {**_FILE_COLUMNS, "feed": "string", **_DAY_PARTITION_SCHEMA},
    ["feed", *_DAY_PARTITION_SCHEMA],
    rebalance=False,
)
# Lineage columns: the batch that wrote the row and, on the first row of each small file only, the file name.
_LANDING_COLUMNS = {"batch_key": "string", "opens_file": "string"}


def raw_days_table(spark: SparkSession, path: str, feed: Feed) -> VersionedTable:
    """Return a versioned table of a feed's raw rows, partitioned by day."""
    layout = TableLayout(
        {**feed.raw_schema, **_LANDING_COLUMNS},
        ["folder_date"],
        sort_by=["symbol", "raw_id"],
    )
    return VersionedTable(spark, f"{path}/{feed.raw_table}", layout)


@dataclass(frozen=True)
class RawZone:
    """Raw message storage. Each flush appends small files; once compacted, reads use the larger daily files instead."""

    spark: SparkSession
    path: str

    @property
    def landed(self) -> AppendTable:
        """The append-only table of flushed rows from both feeds, including the partition columns."""
        return AppendTable(
            self.spark,
            self.path,
            _LAYOUT,
            [*MESSAGE_ID, *RAW_ROW_ID],
            clock="kafka_timestamp",
        )

    def compacted(self, feed: Feed) -> VersionedTable:
        """Return the feed's compacted table. Its source files remain until retention deletes them."""
        return raw_days_table(self.spark, f"{self.path}/_compacted", feed)

    def land(self, messages: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append decoded messages as one flush. Without a streaming ``batch``, skip messages that already exist."""
        rows = messages.withColumns(
            {"feed": col("data_type"), **_day_partition_columns()}
        )
        audit_columns = {
            "ingested_at": format_iso_timestamp(utc_now()),
            "flush_id": unix_micros(current_timestamp()),
        }
        if batch:
            self.landed.append_batch(rows, batch, audit_columns)
        else:
            self.landed.append_new(rows.withColumns(audit_columns))

    def import_rows(self, feed: Feed, raw_rows: DataFrame) -> None:
        """Append externally landed rows unchanged, skipping those already imported."""
        self.landed.append_new(
            raw_rows.withColumns(
                {"feed": lit(feed.data_type), **_day_partition_columns()}
            )
        )

    def read(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """Read a feed's raw rows with year, month and day columns. Partitions outside ``days`` are pruned before listing."""
        compacted_rows = self._compacted_rows(feed, days).withColumns(
            _day_partition_columns()
        )
        if not self.compacted(feed).partitions():
            return compacted_rows.unionByName(
                self._small_rows(feed, self._folders(feed, days)).drop("name")
            )
        partition_path = concat(
            lit(f"feed={feed.data_type}/"),
            substring_index("name", "/", len(_DAY_PARTITION_SCHEMA)),
        )
        uncompacted_partitions = (
            self.flush_files(feed, days)
            .filter("NOT is_replaced")
            .agg(collect_set(partition_path))
            .first()[0]
        )
        if not uncompacted_partitions:
            return compacted_rows
        small_file_rows = self._small_rows(
            feed, self.landed.folders(uncompacted_partitions)
        )
        return compacted_rows.unionByName(
            join_lookup(
                small_file_rows, self._replaced(feed, days), ["name"], "left_anti"
            ).drop("name")
        )

    def files(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """List the URI, name and size of a feed's small files.

        Names are prefixed with the day's partition path, because a flush that spans several days uses the same
        file name in each partition.
        """
        relative_path = substring_index("uri", "/", -1 - len(_DAY_PARTITION_SCHEMA))
        return list_parquet_files(self.spark, self._folders(feed, days)).withColumn(
            "name", relative_path
        )

    def flush_files(self, feed: Feed, days: Sequence[date] | None = None) -> DataFrame:
        """List a feed's small files. ``is_replaced`` flags those already compacted, which can be deleted once loaded."""
        replaced_files = self._replaced(feed, days).withColumn("is_replaced", lit(True))
        return (
            self.files(feed, days)
            .join(replaced_files, "name", "left")
            .fillna({"is_replaced": False})
        )

    def read_files(
        self, feed: Feed, paths: Sequence[str], skip_unreadable: bool = False
    ) -> DataFrame:
        """Read a feed's raw rows from the given files or directories, with the source file in the ``name`` column."""
        options = {
            "basePath": self.path,
            "pathGlobFilter": "*.parquet",
            "ignoreCorruptFiles": skip_unreadable,
        }
        return _to_raw_rows(
            self.spark.read.schema(to_ddl(_LAYOUT.schema))
            .options(**options)
            .parquet(*paths),
            feed,
        )

    def _small_rows(self, feed: Feed, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(
                self.spark,
                {
                    **feed.raw_schema,
                    **_LANDING_COLUMNS,
                    **_DAY_PARTITION_SCHEMA,
                    "name": "string",
                },
            )
        return self.read_files(feed, paths)

    def _replaced(self, feed: Feed, days: Sequence[date] | None) -> DataFrame:
        return (
            self._compacted_rows(feed, days)
            .filter("opens_file IS NOT NULL")
            .selectExpr("opens_file AS name")
        )

    def _folders(self, feed: Feed, days: Sequence[date] | None) -> list[str]:
        root = f"feed={feed.data_type}"
        partitions = (
            [root]
            if days is None
            else [f"{root}/{day:year=%Y/month=%m/day=%d}" for day in days]
        )
        return self.landed.folders(partitions)

    def _compacted_rows(self, feed: Feed, days: Sequence[date] | None) -> DataFrame:
        return self.compacted(feed).read(
            None if days is None else [f"folder_date={day}" for day in days]
        )


def _day_partition_columns() -> dict[str, Column]:
    return {
        "year": year("folder_date").cast("string"),
        "month": lpad(month("folder_date"), 2, "0"),
        "day": lpad(dayofmonth("folder_date"), 2, "0"),
    }


def _to_raw_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Add lineage columns. Imported rows keep their IDs; landed rows are identified by file path and row index."""
    partition_segments = (
        concat(lit(f"{column}="), column) for column in _DAY_PARTITION_SCHEMA
    )
    relative_path = concat_ws("/", *partition_segments, "_metadata.file_name")
    lineage_columns = {
        "raw_id": coalesce("raw_id", "_metadata.row_index"),
        "file_path": coalesce(
            "file_path", concat(lit(f"raw/{feed.data_type}/"), relative_path)
        ),
        "opens_file": when(col("_metadata.row_index") == 0, relative_path),
        "name": relative_path,
    }
    return df.withColumns(lineage_columns).select(
        *feed.raw_schema, *_LANDING_COLUMNS, *_DAY_PARTITION_SCHEMA, "name"
    )
