"""Append-only partitioned Parquet tables with support for idempotent writes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickyard import settings
from tickyard.functions.times import floor_div
from tickyard.operators.lookup import join_lookup, prefilter_by_hash, with_is_known
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import Folder
from tickyard.sources.layout import TableLayout

# Maximum number of range predicates on the clock column per scan. Above this, the closest ranges are merged.
_MAX_RANGES = 64


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in plain Parquet. Concurrent writes are safe unless they contain the same rows.

    ``identity`` lists the deduplication key columns. If one of them is a consecutive sequence number,
    passing it as ``serial`` makes deduplication much cheaper.

    ``clock`` names the column used for data skipping. It must be equal across duplicates of a row and increase
    over time, so that each file covers a narrow range. It must be an integer because Spark doesn't skip files on
    TIMESTAMP_NTZ columns. For late-arriving data, ``clock_step`` sets a bucket width for this column, and only
    buckets that contain incoming rows are scanned.
    """

    spark: SparkSession
    path: str
    layout: TableLayout
    identity: Sequence[str]
    clock: str
    serial: str | None = None
    clock_step: int | None = None

    def is_empty(self) -> bool:
        return Folder(self.spark, self.path).is_empty()

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the existing paths for the given partitions, or for the whole table."""
        if partitions is None or not self.layout.partition_by:
            return [] if self.is_empty() else [self.path]
        return [
            f"{self.path}/{name}"
            for name in filter(Folder(self.spark, self.path).holds, partitions)
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self.layout.read(self.spark, self.path, self.folders(partitions))

    def append_new(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Append rows whose key is not yet in the table. This also completes an interrupted append.

        If ``df`` is expensive to compute, ``scope`` can provide a cheaper superset of its ``identity``, ``clock``
        and partition values, which is used to select the existing rows to deduplicate against.
        """
        df = self.layout.conform(df)
        if not self.is_empty():
            df = self._not_stored(df, df if scope is None else scope)
        self.append(df)

    def append_batch(
        self,
        df: DataFrame,
        batch: MicroBatch,
        audit_columns: Mapping[str, Column] | None = None,
    ) -> None:
        """Append a micro-batch exactly once, preserving duplicates within the batch.

        Rows are tagged with ``batch_key``. When a batch is replayed after a restart, rows written by the earlier
        attempt are excluded. ``audit_columns`` are extra columns whose values may differ between attempts.
        """
        if batch.may_be_repeat and not self.is_empty():
            existing_df, _ = self.stored_near(df)
            written_df = existing_df.filter(col("batch_key") == batch.key).select(
                *df.columns
            )
            if not written_df.isEmpty():
                df = df.exceptAll(written_df)
        self.append(
            df.withColumns({**(audit_columns or {}), "batch_key": lit(batch.key)})
        )

    def stored_near(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return existing rows in the same partitions and ``clock`` ranges as ``df``, and the row count of ``df``.

        File statistics let the scan skip nearly all of a large table.
        """
        time_col = col(self.clock)
        bucket_cols = [floor_div(time_col, self.clock_step)] if self.clock_step else []
        agg_exprs = (
            F.min(time_col).alias("low"),
            F.max(time_col).alias("high"),
            count("*").alias("rows"),
        )
        stats = (
            df.groupBy(self.layout.partition().alias("folder"), *bucket_cols)
            .agg(*agg_exprs)
            .collect()
        )
        ranges = _joined(
            [(stat.low, stat.high) for stat in stats if stat.low is not None]
        )
        range_filter = reduce(
            or_, (time_col.between(*bounds) for bounds in ranges), time_col.isNull()
        )
        return self.read({stat.folder for stat in stats}).filter(range_filter), sum(
            stat.rows for stat in stats
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        with Folder(self.spark, self.path).staging() as staging_path:
            self.layout.arrange(df).write.partitionBy(
                *self.layout.partition_by
            ).parquet(staging_path)

    def _not_stored(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        scope = self.layout.conform(
            scope, only=[*self.identity, self.clock, *self.layout.partition_by]
        )
        existing_df, incoming_count = self.stored_near(scope)
        if self.serial:
            return with_is_known(df, existing_df, self.identity, self.serial).filter(
                "NOT is_known"
            )
        if incoming_count <= settings.BROADCAST_HASHES.of(df):
            existing_df = prefilter_by_hash(
                existing_df, scope, self.identity, incoming_count
            )
        return join_lookup(
            df,
            existing_df.select(*self.identity).distinct(),
            self.identity,
            "left_anti",
        )


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges into at most _MAX_RANGES covering ranges, preserving the widest gaps between them."""
    starts = sorted(start for start, _ in ranges)
    ends = sorted(end for _, end in ranges)
    gaps = [
        (end, next_start)
        for end, next_start in zip(ends, starts[1:])
        if next_start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [*starts[:1], *(bound for gap in widest_gaps for bound in gap), *ends[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))
