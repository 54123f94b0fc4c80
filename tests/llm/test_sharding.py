"""Test exact shard sizes and the uniformity and determinism of the shuffle, using synthetic rows."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import values
from tickyard.llm.sharding import (
    CommunicationMatrix,
    sample_without_replacement,
    shuffle_into_shards,
    write_shards,
)

ROWS = [
    (doc_id, "copy" if doc_id % 3 == 0 else f"text {doc_id}") for doc_id in range(1000)
] + EDGE_CASE_ROWS


@pytest.mark.parametrize("scale", [1, 10**9])
def test_matrix_row_and_column_sums_match_send_and_receive_counts(scale):
    send_counts = np.array([5, 0, 17, 1, 9]) * scale
    receive_counts = np.array([8, 8, 0, 8, 7, 1]) * scale
    matrix = np.array(
        [
            CommunicationMatrix(send_counts, receive_counts, 1).line(partition)
            for partition in range(5)
        ]
    )
    assert np.array_equal(matrix.sum(axis=1), send_counts) and np.array_equal(
        matrix.sum(axis=0), receive_counts
    )
    assert matrix.min() >= 0


def test_large_population_samples_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    population_counts = np.array([10**9, 3 * 10**9])
    samples = [
        sample_without_replacement(rng, population_counts, 1600)[0] for _ in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(400, abs=1.5) and np.var(
        samples
    ) == pytest.approx(300, rel=0.1)


def test_permutations_of_four_rows_are_uniformly_distributed():
    def sample_permutation(seed: int) -> tuple:
        matrix = CommunicationMatrix(np.array([3, 1]), np.array([2, 1, 1]), seed)
        return tuple(
            np.lexsort(np.hstack([matrix.tickets(0), matrix.tickets(1)])[::-1])
        )

    counts = np.array(list(Counter(map(sample_permutation, range(2400))).values()))
    # 49.7 is the chi-square critical value at p = 0.001 (23 degrees of freedom).
    assert len(counts) == 24 and ((counts - 100) ** 2 / 100).sum() < 49.7


@pytest.mark.parametrize(("rows", "shards"), [(len(ROWS), 24), (len(ROWS), 1), (5, 24)])
def test_all_rows_get_contiguous_slots_in_balanced_shards(
    spark, tmp_path, rows, shards
):
    docs_df = create_documents_df(spark, ROWS[:rows])
    write_shards(shuffle_into_shards(docs_df, shards), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored_df, *docs_df.columns) == values(docs_df, *docs_df.columns)
    assert values(stored_df, "slot", "shard") == [
        divmod(i, shards) for i in range(rows)
    ]


def test_shard_assignments_depend_on_seed_not_partitioning(spark, settings):
    def get_assignments(rows: list[tuple], seed: int) -> list[tuple]:
        return values(
            shuffle_into_shards(create_documents_df(spark, rows), 7, seed),
            "shard",
            "slot",
            "doc_id",
        )

    baseline = get_assignments(ROWS, 0)
    reseeded = get_assignments(ROWS, 1)
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        }
    )
    assert get_assignments(ROWS[::-1], 0) == baseline != reseeded
