"""Hash-partitioned lookups across corpus parts that shuffle only the lookup records, not the parts themselves."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tickyard.llm.tasks import arrow_schema, map_batches
from tickyard.session import materialize_as_parquet

_SHUFFLE_BLOCK_SCHEMA = "part long, bucket long, count long, records binary"


def flat_map_parts(
    parts_df: DataFrame, build_columns: Callable[[dict], Sequence], schema: str
) -> DataFrame:
    """Map each row (one whole part) to zero or more rows, which ``build_columns`` returns in columnar form."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.record_batch(list(build_columns(row)), schema=output_schema)

    return map_batches(parts_df, process_batches, schema)


def shuffle_lookup(
    parts_df: DataFrame,
    output_col: str,
    request_fn: Callable,
    lookup_fn: Callable,
    num_buckets: int,
) -> DataFrame:
    """Return one row per ``part`` with requests, with its lookup results packed into ``output_col`` in request order.

    ``request_fn(row)`` returns 64-bit hashes in ascending order and one record per hash. Records with equal hashes are
    shuffled to the same bucket. ``lookup_fn`` takes a bucket's records as rows of bytes and returns a value for each.
    """

    def partition_requests(row: dict) -> tuple:
        hashes, records = request_fn(row)
        bucket_ids, counts = np.unique(
            (hashes >> 32) * num_buckets >> 32, return_counts=True
        )
        return (
            np.full(len(counts), row["part"]),
            bucket_ids.astype(np.int64),
            counts,
            _split_and_compress(records, counts),
        )

    def process_bucket(blocks: pa.Table) -> pa.Table:
        compressed = _split_and_compress(
            lookup_fn(_joined(blocks)), blocks["count"].to_numpy()
        )
        return blocks.drop_columns("records").append_column("records", compressed)

    def merge_results(blocks: pa.Table) -> pa.Table:
        compressed = zstandard.compress(_joined(blocks.sort_by("bucket")).tobytes())
        return pa.table({"part": blocks["part"][:1], output_col: [compressed]})

    results_df = (
        flat_map_parts(parts_df, partition_requests, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(process_bucket, _SHUFFLE_BLOCK_SCHEMA)
    )
    return materialize_as_parquet(
        results_df.groupBy("part").applyInArrow(
            merge_results, f"part long, {output_col} binary"
        ),
        output_col,
    )


def unpack_lookup_results(compressed: bytes | None, dtype: type) -> np.ndarray:
    """Decompress one part's ``shuffle_lookup`` results into an array."""
    return np.frombuffer(zstandard.decompress(compressed) if compressed else b"", dtype)


def _split_and_compress(records: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split records into chunks sized by ``counts`` and compress each by byte plane (all first bytes, then second, etc.)."""
    record_size = records[:1].nbytes
    byte_planes = (
        np.frombuffer(records.tobytes(), np.uint8).reshape(len(records), record_size).T
    )
    compress = zstandard.ZstdCompressor().compress
    offsets = [0, *np.cumsum(counts).tolist()]
    return pa.array(
        [
            compress(byte_planes[:, start:end].tobytes())
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


def _joined(blocks: pa.Table) -> np.ndarray:
    chunks = zip(
        map(zstandard.ZstdDecompressor().decompress, blocks["records"].to_pylist()),
        blocks["count"],
    )
    return np.hstack(
        [
            np.frombuffer(chunk, np.uint8).reshape(-1, count.as_py())
            for chunk, count in chunks
        ]
    ).T.copy()
