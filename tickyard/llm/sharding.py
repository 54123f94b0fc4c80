"""A uniformly random shuffle into shards of exact sizes (Gustedt, "Efficient sampling of random permutations", 2008).

Rows are grouped into source partitions, and shards are split into segments. A communication matrix specifies how many
rows each partition sends to each segment; it is sampled from the hypergeometric distribution induced by a uniform
permutation. Each partition permutes its rows and distributes them according to its matrix row, and each segment
permutes the rows it receives. For n rows, partitions and segments hold about sqrt(n) rows each, so no single task has
to process a whole shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, lit, pmod, row_number, xxhash64

from tickyard.llm.tasks import map_batches

# NumPy's hypergeometric sampler only supports populations below this size.
_NUMPY_MAX_POPULATION = 10**9
# Hypergeometric tail mass beyond this many standard deviations is negligible at double precision.
_TAIL_DEVIATIONS = 10


def sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, draws: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size, given as ``counts`` per category."""
    total = int(counts.sum())
    if total < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(counts, draws)
    if len(counts) == 1:
        return np.array([draws])
    left, right = np.array_split(counts, 2)
    left_draws = _sample_hypergeometric(rng, int(left.sum()), int(right.sum()), draws)
    halves = ((left, left_draws), (right, draws - left_draws))
    return np.concatenate(
        [
            sample_without_replacement(rng, half, half_draws)
            for half, half_draws in halves
        ]
    )


def _sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, draws: int
) -> int:
    mean = draws * n_good // (n_good + n_bad)
    radius = _TAIL_DEVIATIONS * (math.isqrt(mean) + 4)
    support = np.arange(
        max(draws - n_bad, mean - radius, 0),
        min(n_good, draws, mean + radius) + 1,
        dtype=np.float64,
    )
    k = support[:-1]
    log_ratios = np.log(
        (n_good - k) * (draws - k) / ((k + 1) * (n_bad - draws + k + 1))
    )
    log_mass = np.cumulative_sum(log_ratios, include_initial=True)
    return int(support[np.argmax(log_mass + rng.gumbel(size=len(support)))])


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each partition to each segment, given the marginal totals ``sends`` and ``receives``.

    The matrix is never materialised. The partition range is bisected recursively, with a separate seed for each split,
    so any task can compute a partition's matrix row in a logarithmic number of draws and get the same result.
    """

    sends: np.ndarray
    receives: np.ndarray
    seed: int

    def line(self, partition: int) -> np.ndarray:
        low = 0
        high = len(self.sends)
        counts = self.receives
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left = sample_without_replacement(
                rng, counts, int(self.sends[low:middle].sum())
            )
            low, high, counts = (
                (low, middle, left)
                if partition < middle
                else (middle, high, counts - left)
            )
        return counts

    def tickets(self, partition: int) -> np.ndarray:
        """Return the target segment and a random sort key within it for each row of a partition, in row order."""
        rng = np.random.default_rng([self.seed, partition, partition + 1])
        segments = rng.permutation(
            np.repeat(np.arange(len(self.receives)), self.line(partition))
        )
        return np.stack([segments, rng.integers(1 << 63, size=len(segments))])


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return all rows and columns, adding a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the larger shards first. If there are fewer rows than shards, the last
    shards are empty. Rows are repartitioned by hash regardless of the input partitioning, so the result depends only
    on the rows and the seed, across clusters and retries. Rows with nulls and duplicate rows are assigned
    individually like any other row. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot")
    num_rows = df.count()
    sqrt_rows = math.isqrt(num_rows) + 1
    payload_cols = [f"column_{index}" for index in range(len(df.columns))]
    hashable_cols = [
        name
        for name, (_, dtype) in zip(payload_cols, df.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = df.toDF(*payload_cols).withColumn("hash", xxhash64(*hashable_cols))
    partitioned = hashed.withColumn("partition", pmod("hash", lit(sqrt_rows)))

    partition_counts = partitioned.groupBy("partition").count().toArrow()
    partition_sizes = np.zeros(sqrt_rows, np.int64)
    partition_sizes[partition_counts["partition"].to_numpy()] = partition_counts[
        "count"
    ].to_numpy()
    shard_sizes = num_rows // num_shards + (
        np.arange(num_shards) < num_rows % num_shards
    )
    segments_per_shard = int(shard_sizes[0]) // sqrt_rows + 1
    segment_sizes = np.clip(
        shard_sizes[:, None] - sqrt_rows * np.arange(segments_per_shard), 0, sqrt_rows
    ).ravel()

    assigned = _assign_segments(
        partitioned, CommunicationMatrix(partition_sizes, segment_sizes, seed)
    )
    offset = (
        row_number().over(Window.partitionBy("segment").orderBy("order", "hash")) - 1
    )
    shard = floor(col("segment") / segments_per_shard).cast("int")
    slot = col("segment") % segments_per_shard * sqrt_rows + offset
    return assigned.select(*payload_cols, shard, slot).toDF(
        *df.columns, "shard", "slot"
    )


def _assign_segments(df: DataFrame, matrix: CommunicationMatrix) -> DataFrame:
    def assign_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition, remaining = None, None
        for batch in batches:
            assignments = []
            for partition, count in zip(
                *np.unique(batch["partition"].to_numpy(), return_counts=True)
            ):
                if partition != current_partition:
                    current_partition = partition
                    remaining = matrix.tickets(int(partition))
                if count > remaining.shape[1]:
                    raise RuntimeError(
                        "The rows changed after they were counted. Store them before sharding."
                    )
                assignments.append(remaining[:, :count])
                remaining = remaining[:, count:]
            segment, order = np.concatenate(assignments, axis=1)
            yield batch.append_column("segment", pa.array(segment)).append_column(
                "order", pa.array(order)
            )

    schema = df.withColumns({"segment": col("hash"), "order": col("hash")}).schema
    return map_batches(
        df.repartition("partition").sortWithinPartitions("partition", "hash"),
        assign_rows,
        schema,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``shuffle_into_shards`` output to a new directory as Parquet files partitioned by shard, sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
