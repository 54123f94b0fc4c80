"""Raw zone maintenance: compact small files and retain only the latest flush of each file."""

from datetime import date
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickyard.operators.lookup import join_lookup
from tickyard.schemas import RAW_ROW_ID
from tickyard.session import materialize
from tickyard.sources.versioned_table import VersionedTable

ROWS_PER_FILE = 4_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted row counts don't match the source."""


def compact(
    raw: DataFrame, target: VersionedTable, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact each date partition into evenly sized files, committing only if the row counts match.

    Rows are range-partitioned by symbol within each date, so a symbol's rows are colocated and a large
    symbol spans adjacent files. The file count for a date never increases.
    """
    sizes = materialize(
        raw.groupBy("folder_date", "symbol").agg(count("*").alias("symbol_rows"))
    )
    file_counts = _plan_file_counts(raw, rows_per_file)
    if not file_counts:
        return
    row_position = col("rows_before") + pmod(xxhash64(*RAW_ROW_ID), col("symbol_rows"))
    file_index = col("first_file") + floor(row_position / col("file_rows"))
    raw_with_offsets = join_lookup(
        raw, _with_symbol_row_offsets(sizes, file_counts), ["folder_date", "symbol"]
    )
    partitioned_by_file = raw_with_offsets.repartitionById(
        sum(file_counts.values()), file_index.cast("int")
    )
    target.replace(partitioned_by_file, verify=partial(_verify_row_counts, sizes))


def _plan_file_counts(raw: DataFrame, rows_per_file: int) -> dict[date, int]:
    """Return the target file count for each date, capped at its current count."""
    required_files = ceil(count("*") / rows_per_file)
    current_files = count_distinct("file_path", "flush_id")
    return dict(
        raw.groupBy("folder_date").agg(least(required_files, current_files)).collect()
    )


def _with_symbol_row_offsets(
    sizes: DataFrame, file_counts: dict[date, int]
) -> DataFrame:
    """Add each date's first file index and rows per file, and each symbol's starting row offset within the date."""
    dates, counts = zip(*file_counts.items())
    file_plan = pa.table(
        {
            "folder_date": dates,
            "files": counts,
            "first_file": list(accumulate(counts[:-1], initial=0)),
        }
    )
    date_window = Window.partitionBy("folder_date")
    return sizes.join(
        sizes.sparkSession.createDataFrame(file_plan), "folder_date"
    ).withColumns(
        {
            "rows_before": F.sum("symbol_rows").over(date_window.orderBy("symbol"))
            - col("symbol_rows"),
            "file_rows": ceil(F.sum("symbol_rows").over(date_window) / col("files")),
        }
    )


def _verify_row_counts(sizes: DataFrame, written: DataFrame) -> None:
    count_deltas = sizes.select("folder_date", "symbol_rows").union(
        written.select("folder_date", lit(-1))
    )
    mismatches = (
        count_deltas.groupBy("folder_date")
        .agg(F.sum("symbol_rows").alias("missing"))
        .filter("missing != 0")
    )
    if dates := sorted(str(row.folder_date) for row in mismatches.collect()):
        raise CompactionError(
            f"Row counts differ on {', '.join(dates)}; the old files stay in use."
        )


def build_compaction_report(target: VersionedTable) -> DataFrame:
    """Summarize the compacted data per date, including file counts before and after compaction."""
    new_file = col("_metadata.file_name") if target.partitions() else lit("")
    return (
        target.read()
        .withColumn("new_file", new_file)
        .groupBy("folder_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            count_distinct("file_path", "flush_id").alias("files_before"),
            F.min("raw_id").alias("first_raw_id"),
            F.max("raw_id").alias("last_raw_id"),
            count_distinct("new_file").alias("files_after"),
        )
    )


def upsert_latest_flush(raw: DataFrame, target: VersionedTable) -> DataFrame:
    """Upsert the latest flush of each file, matching the behavior of a writer that overwrites its files.

    The upsert is idempotent and order-independent. Returns the retained rows for the input files,
    with ``replaced_rows``, the number of input rows that belong to an older flush of the same file.
    """
    latest_rows = materialize(_get_latest_flush_rows(raw))
    target.upsert(latest_rows, lambda df: _get_latest_flush_rows(df).distinct())
    input_counts = latest_rows.groupBy(
        "file_path", col("flush_id").alias("given_flush"), "file_rows"
    ).agg(count("*").alias("flush_rows"))
    retained_count = when(
        col("flush_id") == col("given_flush"), col("flush_rows")
    ).otherwise(0)
    return join_lookup(target.read(), input_counts, ["file_path"]).select(
        *target.layout.schema,
        (col("file_rows") - retained_count).alias("replaced_rows"),
    )


def _get_latest_flush_rows(df: DataFrame) -> DataFrame:
    """Return the rows of each file's latest flush, with the file's row count across all flushes as ``file_rows``."""
    file_stats = df.groupBy("file_path").agg(
        F.max("flush_id").alias("flush_id"), count("*").alias("file_rows")
    )
    return join_lookup(df, file_stats, ["file_path", "flush_id"])
