"""Raw zone inventory reports, per file and per flush."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, split, when

from tickyard.sources.tables import union_all


def is_committed_file() -> Column:
    """Check whether the file is committed. In-progress uploads have a different extension."""
    return col("file_path").endswith(".parquet")


def build_file_inventory(raw_quotes: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    """Return version, row and symbol counts for each committed file."""
    return (
        union_all([raw_quotes, raw_alerts])
        .filter(is_committed_file())
        .groupBy("file_path")
        .agg(
            F.min("folder_date").alias("folder_date"),
            count_distinct("flush_id").alias("versions"),
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
        .select(
            "file_path",
            when(col("file_path").like("%/%/%"), split("file_path", "/")[1]).alias(
                "folder"
            ),
            "folder_date",
            "versions",
            "row_count",
            "symbol_count",
        )
    )


def count_records_per_flush(raw_quotes: DataFrame, raw_alerts: DataFrame) -> DataFrame:
    """Count quotes and alerts per flush and symbol, and add each flush's total row count."""
    records = union_all(
        [
            raw_quotes.withColumn("is_quote", lit(True)),
            raw_alerts.withColumn("is_quote", lit(False)),
        ]
    )
    counts = records.groupBy("flush_id", "symbol").agg(
        count_if("is_quote").alias("quote_rows"),
        count_if(~col("is_quote")).alias("alert_rows"),
    )
    flush_row_count = F.sum(col("quote_rows") + col("alert_rows")).over(
        Window.partitionBy("flush_id")
    )
    return counts.withColumn("flush_rows", flush_row_count)
