"""Test source targets, shard quotas and the mixed output on synthetic sources."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, split_words
from tests.support import get_physical_plan, values
from tickyard.llm.mixing import mix_sources, compute_source_targets, split_quotas

SOURCE_SIZES_SQL = (
    "VALUES ('B', 10L), ('a', 1000L), ('é', 0L), (NULL, 190L) AS sizes(source, size)"
)


@pytest.mark.parametrize(
    ("weights", "share", "expected"),
    [
        ((1, 2, 3), 1.0, {"B": 30, "a": 780, "é": 0, None: 390}),
        ((1, 2, 3), 2.0, {"B": 30, "a": 1800, "é": 0, None: 570}),
        ((1, 2, 3), 9.0, {"B": 30, "a": 3000, "é": 0, None: 570}),
        ({"a": 3, None: 1}, 0.5, {"B": 0, "a": 450, "é": 0, None: 150}),
    ],
)
def test_redistributes_excess_target_from_capped_sources(
    spark, weights, share, expected
):
    targets_df = compute_source_targets(
        spark.sql(SOURCE_SIZES_SQL), weights, share, max_epochs=3
    )
    assert dict(values(targets_df, "source", "target")) == pytest.approx(expected)


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = {"a": 1000, "b": 0, "c": 1, "d": 333}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source string, quota long")
    allocations_pdf = split_quotas(quotas_df, shards=7, seed=0).toPandas()
    assert set(allocations_pdf.groupby("mix_shard").quota.sum()) == {190, 191}
    for source, group in allocations_pdf.groupby("source"):
        blocks = [
            block
            for first, count in zip(group["first"], group.quota)
            for block in range(first, first + count)
        ]
        assert sorted(blocks) == list(range(quotas[source]))


def test_split_quotas_has_hypergeometric_variance(spark):
    quotas_df = spark.range(1500).select(
        col("id").cast("string").alias("source"), lit(40).cast("long").alias("quota")
    )
    first_shard_quotas = values(
        split_quotas(quotas_df, shards=2, seed=1).where("mix_shard = 0"), "quota"
    )
    assert sum(first_shard_quotas) == 30_000 and np.var(
        first_shard_quotas
    ) == pytest.approx(10, rel=0.12)


def test_each_source_is_within_half_a_document_of_target_size(spark, settings):
    sources = ["hot"] * 12 + ["middling"] * 5 + [None] * 2 + ["rare"]
    rows = [
        (doc_id, "word " * (doc_id % 41), "aa", sources[doc_id % 20])
        for doc_id in range(3000)
    ]
    mix = mix_sources(create_documents_df(spark, rows), (1, 2, 3), shards=3)
    mixed_rows = mix.rows.collect()
    for source, size, target in values(mix.targets, "source", "source_size", "target"):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(sum(len(split_words(row.text)) for row in source_rows) - target) <= 20
        )
        assert {row.epoch for row in source_rows} == set(
            range(int(np.ceil(target / size)))
        )
        assert {row.mix_shard for row in source_rows} == {0, 1, 2}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert not any(
        operator in get_physical_plan(mix.rows)
        for operator in ("Python", "InArrow", "InPandas")
    )

    settings({"spark.sql.shuffle.partitions": 3})
    assert set(
        mix_sources(
            create_documents_df(spark, rows[::-1]), (1, 2, 3), shards=3
        ).rows.collect()
    ) == set(mixed_rows)


def test_every_row_appears_once_per_epoch_at_max_epochs(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    mixed_df = mix_sources(docs, [1], share=2, max_epochs=2).rows
    assert values(mixed_df, *docs.columns) == values(docs.union(docs), *docs.columns)
