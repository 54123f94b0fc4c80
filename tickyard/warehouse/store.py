"""Warehouse storage: a typed table and a quarantine table per feed, plus catalog registration."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tickyard.functions.times import utc_now
from tickyard.schemas import (
    ALERTS,
    FEEDS,
    QUOTES,
    RAW_LINEAGE_COLUMNS,
    RAW_ROW_ID,
    Feed,
    to_ddl,
)
from tickyard.sources.append_table import AppendTable
from tickyard.sources.files import Folder
from tickyard.sources.layout import TableLayout
from tickyard.sources.tables import union_all
from tickyard.warehouse import views
from tickyard.warehouse.convert import VALIDATION_ERRORS_TYPE

VIEW_NAMES = ("latest_stock_prices", "daily_stock_summary", "recent_alerts")
_LOAD_LOG_LAYOUT = TableLayout(
    {"uri": "string", "error": "string", "turn": "bigint", "tried_at": "timestamp_ntz"}
)


@dataclass(frozen=True)
class Warehouse:
    """Manages tables partitioned by event date (bar date for daily bars), with each file sorted by symbol and time.

    Every row carries its raw row ID, and no raw row is stored twice. Scheduled loads, single-day loads and
    backfills can therefore process the same files, provided they run sequentially. If ``database`` is set, the
    tables and views are also registered in that catalog database for SQL users. The warehouse directory can also
    be used as the data directory for the named queries.
    """

    spark: SparkSession
    path: str
    database: str | None = None

    def table(self, feed: Feed) -> AppendTable:
        """Return the feed's typed table. Filters on event_date prune partitions."""
        schema = {**feed.warehouse_schema, **RAW_LINEAGE_COLUMNS, "event_date": "date"}
        layout = TableLayout(
            schema, ["event_date"], sort_by=["symbol", "event_ts"], cluster_by="symbol"
        )
        return self._stored(f"{feed.table}.parquet", layout)

    def quarantine(self, feed: Feed) -> AppendTable:
        """Return the quarantine table, which holds rejected raw rows in full with their validation errors."""
        layout = TableLayout(
            {**feed.raw_schema, "faults": VALIDATION_ERRORS_TYPE}, ["folder_date"]
        )
        return self._stored(f"quarantine/{feed.raw_table}", layout)

    def load_log(self, feed: Feed) -> AppendTable:
        """Return the load log, with one row per attempt to load a raw file. ``error`` is null on success."""
        path = f"{self.path}/load_log/{feed.raw_table}"
        return AppendTable(
            self.spark, path, _LOAD_LOG_LAYOUT, ["uri", "tried_at"], clock="turn"
        )

    def recent_days(self, feed: Feed, as_of: datetime | None = None) -> DataFrame:
        """Read the feed's date partitions from the start of the lookback window onward."""
        return self.table(feed).read().filter(_build_recent_days_predicate(as_of))

    def create(self, as_of: datetime | None = None) -> None:
        """Create any missing directories and catalog objects, and define the views. Existing data is preserved.

        ``as_of`` pins the recent alerts view to a fixed timestamp; by default it uses the current time at query time.
        """
        for feed in FEEDS:
            Folder(self.spark, self.table(feed).path).create()
        if self.database:
            self._register(as_of)

    def insert(self, feed: Feed, df: DataFrame) -> None:
        """Append typed rows not already in the table, adding a loaded_at timestamp if the column is missing."""
        audit_columns = {} if "loaded_at" in df.columns else {"loaded_at": utc_now()}
        event_date = coalesce(
            *(
                col(name).cast("date")
                for name in ("event_ts", "bar_date")
                if name in df.columns
            )
        )
        self.table(feed).append_new(
            df.withColumns({"event_date": event_date, **audit_columns})
        )
        if self.database:
            self.spark.catalog.recoverPartitions(self.name_of(feed.table))

    def import_files(self, feed: Feed, parquet_df: DataFrame) -> None:
        """Import a typed table read from Parquet files, identifying each row by file path and row index."""
        lineage_columns = {
            "file_path": col("_metadata.file_path"),
            "raw_id": col("_metadata.row_index"),
        }
        self.insert(feed, parquet_df.withColumns(lineage_columns))

    def name_of(self, table_or_view: str) -> str:
        """Return the database-qualified name of a warehouse table or view."""
        return f"`{self.database}`.{table_or_view}"

    def row_counts(self) -> DataFrame:
        """Return the row count of each registered table and view."""
        object_types = {feed.table: "table" for feed in FEEDS} | dict.fromkeys(
            VIEW_NAMES, "view"
        )
        return union_all(
            self.spark.table(self.name_of(name)).agg(
                lit(name).alias("object_name"),
                lit(object_type).alias("object_type"),
                count("*").alias("row_count"),
            )
            for name, object_type in object_types.items()
        )

    def _stored(self, relative_path: str, layout: TableLayout) -> AppendTable:
        path = f"{self.path}/{relative_path}"
        return AppendTable(
            self.spark,
            path,
            layout,
            RAW_ROW_ID,
            clock="kafka_timestamp",
            serial="raw_id",
        )

    def _register(self, as_of: datetime | None) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {self._location(self.path)}"
        )
        for feed in FEEDS:
            table = self.table(feed)
            name = self.name_of(feed.table)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.layout.schema)}) USING parquet "
                f"PARTITIONED BY (event_date) LOCATION {self._location(table.path)}"
            )
            if not table.is_empty():
                self.spark.catalog.recoverPartitions(name)
        quotes_table = self.name_of(QUOTES.table)
        alerts_subquery = f"(SELECT * FROM {self.name_of(ALERTS.table)} WHERE {_build_recent_days_predicate(as_of)})"
        view_queries = (
            views.latest_prices_sql(quotes_table),
            views.daily_summary_sql(quotes_table),
            views.recent_alerts_sql(alerts_subquery, as_of),
        )
        for name, query in zip(VIEW_NAMES, view_queries):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {query}")

    def _location(self, path: str) -> str:
        return "'{}'".format(
            Folder(self.spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
        )


def _build_recent_days_predicate(as_of: datetime | None) -> str:
    return f"event_date >= date({views.recent_cutoff_sql(as_of)})"
