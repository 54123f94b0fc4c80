"""Helpers for running NumPy over size-bounded text batches and summing fixed-size count arrays across tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 21
_NUM_CHUNKS = 256
_TASKS_PER_SUM = 1024
_CHUNK_SCHEMA = "slab long, cells binary"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with 2 MB batches, unless the session already configures a batch size in bytes.

    The default batch has 10,000 rows. With long texts, every task would then fill several buffers of tens of MB.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(_BATCH_BYTES)))
    return df.mapInArrow(func, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about SLICE_BYTES of ``text``, so arrays fit in CPU cache."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice. It returns the columns of any number of rows; ``text`` must be non-null."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(list(func(batch)), schema=output_schema)

    return map_batches(df, process_partition, schema)


def aggregate_corpus_counts(
    df: DataFrame, size: int, update: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Return an array of ``size`` counters, accumulated by calling ``update(counts, texts)`` over all texts.

    Each task builds its own partial counts. These are split into chunks and summed in a two-stage aggregation, so
    neither a task nor the driver ever holds more than a few full arrays' worth of data.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in slice_text_batches(batches):
            update(counts, batch["text"])
        if counts.any():
            chunks = [chunk.tobytes() for chunk in np.array_split(counts, _NUM_CHUNKS)]
            yield pa.record_batch({"slab": np.arange(_NUM_CHUNKS), "cells": chunks})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(chunk.as_py(), np.int64) for chunk in chunks["cells"]
        )
        return pa.table({"slab": chunks["slab"][:1], "cells": [counts.tobytes()]})

    chunks_df = map_batches(df.select("text"), count_partition, _CHUNK_SCHEMA)
    task_groups_df = chunks_df.withColumn(
        "team", floor(spark_partition_id() / _TASKS_PER_SUM)
    )
    partial_sums_df = task_groups_df.groupBy("slab", "team").applyInArrow(
        sum_chunks, _CHUNK_SCHEMA
    )
    totals = (
        partial_sums_df.groupBy("slab")
        .applyInArrow(sum_chunks, _CHUNK_SCHEMA)
        .toArrow()
        .sort_by("slab")
    )
    return np.frombuffer(
        b"".join(totals["cells"].to_pylist()) or bytes(8 * size), np.int64
    )


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values."""
    lengths = pc.list_value_length(lists).to_numpy()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        pc.list_flatten(lists).to_numpy(),
    )
