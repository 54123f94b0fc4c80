"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickyard.schemas import FEEDS, TABLES, Schema, to_ddl
from tickyard.sources.files import Folder


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, avoiding the footer read for schema inference."""
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLES[name])


def read_raw_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the raw quote and alert tables."""
    return [read_table(spark, data_dir, feed.raw_table) for feed in FEEDS]


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the warehouse quote and alert tables."""
    return [read_table(spark, data_dir, feed.table) for feed in FEEDS]


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, batch_limit: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory tree, reading at most ``batch_limit`` files per micro-batch."""
    if Folder(spark, path).is_file():
        # The streaming file source only accepts directories and globs, so wrap the file name in braces to form a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, maxFileAge="36500d", **limit_options
    )
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_limit: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLES[name], batch_limit
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending a column with each row's source label."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
