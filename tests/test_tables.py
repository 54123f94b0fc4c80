"""Tests for retried, interrupted and concurrent table writes, and for the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, values
from tickyard.session import (
    materialize,
    scratch_folder,
    get_shared_folder,
    run_concurrently,
)
from tickyard.settings import BROADCAST_BYTES, BROADCAST_HASHES
from tickyard.sources.append_table import AppendTable
from tickyard.sources.batches import MicroBatch
from tickyard.sources.layout import TableLayout
from tickyard.sources.versioned_table import VersionedTable

LAYOUT = TableLayout({"name": "string", "amount": "bigint", "day": "date"}, ["day"])
MONDAY = date(2025, 1, 13)
TUESDAY = date(2025, 1, 14)


@pytest.fixture
def rows(spark):
    def create_df(*records: tuple):
        schema = pa.schema(
            {"name": pa.string(), "amount": pa.int64(), "day": pa.date32()}
        )
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*records))), schema=schema)
        )

    return create_df


@pytest.fixture
def growing(spark, tmp_path):
    return AppendTable(spark, str(tmp_path), LAYOUT, ["name", "amount"], clock="amount")


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), LAYOUT)


def add_up(parts):
    return parts.groupBy("name", "day").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_append_new_completes_a_partial_append(
    growing, rows, settings, broadcast_limit
):
    settings(
        {BROADCAST_HASHES.key: broadcast_limit, BROADCAST_BYTES.key: broadcast_limit}
    )
    records = [
        (None, None, None),
        ("a", 2, MONDAY),
        ("b", 2, MONDAY),
        ("c", 3, TUESDAY),
    ]
    for attempt in (records[:2], records, records):
        growing.append_new(rows(*attempt))
    assert values(growing.read(), *LAYOUT.schema) == records


def test_retried_batch_appends_only_missing_rows(spark, tmp_path, rows):
    layout = TableLayout({**LAYOUT.schema, "batch_key": "string"}, ["day"])
    table = AppendTable(spark, str(tmp_path), layout, ["name"], clock="amount")
    duplicate_row = ("a", 1, MONDAY)
    table.append_batch(rows(duplicate_row), MicroBatch("stream", 0))
    table.append_batch(
        rows(duplicate_row, duplicate_row, ("b", 2, MONDAY)), MicroBatch("stream", 0)
    )
    table.append_batch(rows(duplicate_row), MicroBatch("stream", 1))
    assert values(table.read(), "name") == ["a", "a", "a", "b"]


def test_orphaned_staging_files_are_not_committed(growing, rows, tmp_path):
    staging_dir = (
        tmp_path / "_temporary/0/task_202501140000_0001_m_000000" / f"day={MONDAY}"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"name": ["a"], "amount": [1]}), staging_dir / "part-0.parquet"
    )
    growing.append_new(rows(("a", 1, MONDAY)))
    assert growing.read().count() == 1


def test_upsert_rewrites_only_affected_partitions(versioned, rows):
    versioned.upsert(rows(("a", 1, MONDAY), ("a", 2, TUESDAY), ("a", 4, None)), add_up)
    previous_snapshot = versioned.read()
    monday_files = versioned.read([f"day={MONDAY}"]).inputFiles()
    versioned.upsert(rows(("a", 10, TUESDAY), ("a", 20, None)), add_up)
    assert values(versioned.read(), "day", "amount") == [
        (None, 24),
        (MONDAY, 1),
        (TUESDAY, 12),
    ]
    assert versioned.read([f"day={MONDAY}"]).inputFiles() == monday_files
    assert values(previous_snapshot, "amount") == [1, 2, 4]


def test_upsert_is_idempotent_per_batch(versioned, rows):
    for batch in (
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("one", 1),
        MicroBatch("other", 0),
        MicroBatch("one", 1),
    ):
        versioned.upsert(rows(("a", 1, MONDAY)), add_up, batch)
    assert values(versioned.read(), "amount") == [3]


def test_write_is_not_committed_when_validation_fails(versioned, rows):
    def fail_validation(staged_df):
        raise RuntimeError(f"{staged_df.count()} rows are wrong")

    versioned.replace(rows(("a", 1, MONDAY)))
    with pytest.raises(RuntimeError, match="2 rows"):
        versioned.replace(rows(("b", 2, MONDAY), ("c", 3, TUESDAY)), fail_validation)
    assert values(versioned.read(), "name") == ["a"]


def test_concurrent_write_conflict_fails_later_commit(versioned, rows):
    with pytest.raises(FileExistsError):
        versioned.replace(
            rows(("slow", 1, MONDAY)),
            lambda _: versioned.replace(rows(("fast", 1, MONDAY))),
        )
    assert values(versioned.read(), "name") == ["fast"]


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    versioned, rows, tmp_path
):
    versioned.replace(rows(("a", 1, MONDAY), ("b", 1, TUESDAY)))
    old_files = list_data_files(tmp_path)
    versioned.rebuild(rows(("c", 1, MONDAY)))
    assert values(versioned.read(), "name") == ["c"]
    assert (
        set().union(
            *(
                list_data_files(Path(folder))
                for folder in versioned.superseded_folders()
            )
        )
        == old_files
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark, "test").startswith(shared_folder)
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(5).count())]
        )
    assert finished == [5]
