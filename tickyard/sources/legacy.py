"""Read Parquet folders whose files have inconsistent schemas.

A writer that infers types per file may store a timestamp as an integer, a double or a string, and omit columns
that have no values. Spark can neither merge these schemas nor read the folder as one table. Instead, executors
read each file with its own schema and emit each value in an intermediate column for its source type.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, when

from tickyard.functions.text_forms import PARSERS_BY_TYPE
from tickyard.functions.times import SECOND, from_epoch
from tickyard.schemas import MESSAGE_FIELDS, Schema, to_ddl
from tickyard.sources.files import list_parquet_files
from tickyard.sources.tables import read_parquet

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
# Maps each intermediate Spark SQL type to its Arrow type and a predicate for the source types it accepts.
_ARROW_TYPES = {
    "bigint": (pa.int64(), pa.types.is_integer),
    "double": (pa.float64(), pa.types.is_floating),
    "timestamp_ntz": (pa.timestamp("us"), pa.types.is_timestamp),
    "date": (pa.date32(), pa.types.is_date),
    "string": (pa.string(), lambda source_type: not pa.types.is_nested(source_type)),
}


def read_mixed_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    column_mapping: Mapping[str, str] = MESSAGE_FIELDS,
) -> DataFrame:
    """Recursively read all ``*.parquet`` files into a single schema. Missing columns are filled with nulls."""
    intermediate_schema = {
        f"{name}_as_{dtype}": dtype for name in schema for dtype in _ARROW_TYPES
    }

    def normalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            field: pa.nulls(len(batch), _ARROW_TYPES[dtype][0])
            for field, dtype in intermediate_schema.items()
        }
        for name, values in zip(map(str.lower, batch.schema.names), batch.columns):
            dtype = next(
                (
                    dtype
                    for dtype, (_, accepts) in _ARROW_TYPES.items()
                    if accepts(values.type)
                ),
                None,
            )
            if (field := f"{column_mapping.get(name, name)}_as_{dtype}") in columns:
                columns[field] = values.cast(columns[field].type, safe=False)
        return pa.record_batch(columns)

    def read_files(uri_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in uri_batches for uri in batch["uri"].to_pylist()):
            fs, file_path = pyarrow.fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )
            with pyarrow.parquet.ParquetFile(
                file_path, filesystem=fs, coerce_int96_timestamp_unit="us"
            ) as file:
                yield from map(normalize_batch, file.iter_batches(use_threads=False))

    def coalesce_column(name: str) -> Column:
        return coalesce(
            *(
                _convert(col(f"{name}_as_{dtype}"), dtype, schema[name])
                for dtype in _ARROW_TYPES
            )
        )

    df = (
        list_parquet_files(spark, [path])
        .select("uri")
        .mapInArrow(read_files, to_ddl(intermediate_schema))
    )
    return df.select(*(coalesce_column(name).alias(name) for name in schema))


def migrate_legacy_folder(
    spark: SparkSession, source_path: str, target_path: str, schema: Schema
) -> DataFrame:
    """Rewrite a legacy folder to a new location with a uniform schema and return the migrated table."""
    read_mixed_parquet(spark, source_path, schema).write.parquet(target_path)
    return read_parquet(spark, target_path, schema)


def _convert(value: Column, source_type: str, target_type: str) -> Column:
    numeric_types = ("bigint", "double")
    if target_type == "timestamp_ntz" and source_type in numeric_types:
        return when(value.between(*_EPOCH_RANGE), from_epoch(floor(value), SECOND))
    if target_type in PARSERS_BY_TYPE and source_type == "string":
        return PARSERS_BY_TYPE[target_type](value)
    if "string" not in (source_type, target_type) and (
        source_type in numeric_types
    ) == (target_type in ("date", "timestamp_ntz")):
        return lit(None).cast(target_type)
    return value.try_cast(target_type)
