"""Versioned Parquet tables for mutable data: summaries, bars and streaming state.

Overwriting a partition in place loses data if the job fails between the delete and the rename. Instead, each
write goes to a new directory under ``data/``, and then a small manifest under ``commits/`` records the current
directory of every partition. Writes are atomic, and existing files are never modified.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from tickyard.session import materialize
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import Folder
from tickyard.sources.layout import TableLayout


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    write_of_partition: dict[str, str] = field(default_factory=dict)
    last_batch_of_stream: dict[str, int] = field(default_factory=dict)

    def writes_of(self, partitions: Iterable[str] | None) -> dict[str, str]:
        write_dirs = self.write_of_partition
        return (
            write_dirs
            if partitions is None
            else {name: write_dirs[name] for name in partitions if name in write_dirs}
        )


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table with at most one partition column. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def partitions(self) -> list[str]:
        """Return the sorted partition names, such as ``bar_date=2025-01-14``."""
        return sorted(self._latest().write_of_partition)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect the result."""
        return self._read(self._latest().writes_of(partitions))

    def upsert(
        self,
        updates: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Merge updates into the table, rewriting only the affected partitions.

        ``merge`` reduces the union of existing rows and updates to the new rows; ``updates`` must already be
        reduced in the same way. A streaming ``batch`` is applied at most once. Pass ``partitions`` to select the
        existing partitions to merge with when updates can affect partitions other than their own.
        """
        base_commit = self._latest()
        if batch and batch.number <= base_commit.last_batch_of_stream.get(
            batch.stream_id, -1
        ):
            return
        if (
            partitions is None
            and base_commit.write_of_partition
            and self.layout.partition_by
        ):
            updates = materialize(updates)
            partitions = updates.agg(collect_set(self.layout.partition())).first()[0]
        existing_dirs = base_commit.writes_of(partitions)
        merged = (
            merge(self._read(existing_dirs).unionByName(self.layout.conform(updates)))
            if existing_dirs
            else updates
        )
        self._commit(
            base_commit,
            self._write(self.layout.arrange(merged)),
            replaced=existing_dirs,
            batch=batch,
        )

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, writing one file per task and partition.

        ``verify`` receives the written rows before the commit and can raise to abort it.
        """
        base_commit = self._latest()
        staged_dirs = self._write(self.layout.sort(df))
        if verify:
            verify(self._read(staged_dirs))
        self._commit(base_commit, staged_dirs)

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        base_commit = self._latest()
        self._commit(
            base_commit,
            self._write(self.layout.arrange(df)),
            replaced=base_commit.write_of_partition,
        )

    def superseded_folders(self) -> list[str]:
        """List directories the current version doesn't reference. Retention may delete them only while no write is running."""
        current_dirs = self._latest().write_of_partition
        return [
            f"{self.path}/data/{write_dir}/{partition}"
            for write_dir in Folder(self.spark, f"{self.path}/data").names()
            for partition in self._partitions_of(write_dir)
            if current_dirs.get(partition) != write_dir
        ]

    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")

    def _latest(self) -> _Commit:
        commits = self._commits()
        # Versions are contiguous, so an exponential search finds the latest without listing the whole commit log.
        version, step = 0, 1
        while step:
            if commits.holds(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            _Commit(**json.loads(commits.read_text(f"{version}.json")))
            if version
            else _Commit()
        )

    def _read(self, write_dirs: dict[str, str]) -> DataFrame:
        paths = [
            f"{self.path}/data/{write_dir}/{partition}"
            for partition, write_dir in write_dirs.items()
        ]
        return self.layout.read(self.spark, f"{self.path}/data", paths)

    def _partitions_of(self, write_dir: str) -> list[str]:
        return (
            Folder(self.spark, f"{self.path}/data/{write_dir}").names()
            if self.layout.partition_by
            else [""]
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*self.layout.partition_by).parquet(
            f"{self.path}/data/{write_dir}"
        )
        return dict.fromkeys(self._partitions_of(write_dir), write_dir)

    def _commit(
        self,
        base_commit: _Commit,
        staged_dirs: dict[str, str],
        replaced: Iterable[str] = (),
        batch: MicroBatch | None = None,
    ) -> None:
        retained_dirs = {
            name: write_dir
            for name, write_dir in base_commit.write_of_partition.items()
            if name not in replaced
        }
        progress = {batch.stream_id: batch.number} if batch else {}
        commit = _Commit(
            base_commit.version + 1,
            retained_dirs | staged_dirs,
            base_commit.last_batch_of_stream | progress,
        )
        self._commits().publish_text(
            f"{commit.version}.json", json.dumps(asdict(commit))
        )
