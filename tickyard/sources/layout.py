"""Physical table layout: partitioning, clustering and sort order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, pmod

from tickyard import settings
from tickyard.functions.times import SECOND, to_epoch
from tickyard.operators.lookup import estimate_plan_bytes
from tickyard.schemas import Schema, to_ddl
from tickyard.sources.tables import empty_table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CLUSTERS = 8
EVENT_PRUNING_COLUMNS = {"event_date": "date", "event_second": "bigint"}
# Tables with these pruning columns are scanned in hourly buckets.
EVENT_STEP_SECONDS = 3600


def with_event_pruning_columns(df: DataFrame) -> DataFrame:
    """Derive event_date (for partition pruning) and event_second (for data skipping) from event_ts."""
    event_ts = col("event_ts")
    return df.withColumns(
        {
            "event_date": event_ts.cast("date"),
            "event_second": to_epoch(event_ts, SECOND),
        }
    )


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and sort order within files.

    Partition columns hold calendar values, fixed labels or coarse buckets of sequence numbers, so their
    cardinality is low and partition paths need no escaping.

    With ``rebalance``, a write shuffles rows into a few large files. Tables whose rows arrive in time order
    disable it, since each task only writes to one or two partitions anyway. Large writes also hash
    ``cluster_by`` into separate file groups, so that a query filtering on one value can skip the other groups.
    """

    schema: Schema
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    cluster_by: str | None = None

    def partition(self) -> Column:
        """Build an expression for a row's partition path, such as ``year=2025/month=01``."""
        path_segments = (
            concat(
                lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in self.partition_by
        )
        return concat_ws("/", *path_segments)

    def conform(self, df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
        """Select and cast the schema's columns, or the subset in ``only``. Missing columns are filled with nulls."""
        source_exprs = dict.fromkeys(self.schema, "NULL") | {
            name: name for name in df.columns
        }
        columns = (name for name in self.schema if only is None or name in only)
        return df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {self.schema[name]}) AS {name}"
                for name in columns
            )
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Conform to the schema and sort within each Spark partition by the partition and sort columns."""
        sort_columns = [*self.partition_by, *self.sort_by]
        return (
            self.conform(df).sortWithinPartitions(*sort_columns)
            if sort_columns
            else self.conform(df)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing. Rebalancing assigns a small partition to one task and a large one to many."""
        if not self.rebalance:
            return self.sort(df)
        if self.cluster_by and estimate_plan_bytes(df) >= settings.CLUSTER_BYTES.of(df):
            clustered_df = df.withColumn(
                "_cluster", pmod(F.hash(self.cluster_by), lit(CLUSTERS))
            )
            return self.sort(
                clustered_df.hint("rebalance", *self.partition_by, "_cluster")
            )
        return self.sort(df.hint("rebalance", *self.partition_by))

    def read(
        self, spark: SparkSession, base_path: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read the given files or folders of the table at ``base_path``, ignoring incomplete uploads."""
        if not paths:
            return empty_table(spark, self.schema)
        reader = spark.read.schema(to_ddl(self.schema)).options(
            basePath=base_path, pathGlobFilter="*.parquet"
        )
        return reader.parquet(*paths).selectExpr(*self.schema)
