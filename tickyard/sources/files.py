"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def list_parquet_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the URI, name and size of each completed Parquet file, without opening any files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return reader.load(list(folders)).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_name AS name",
        "_metadata.file_size AS size",
    )


class Folder:
    """A handle to a folder that may not exist yet. It never overwrites and deletes only its own staging folders."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, excluding hidden entries."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def is_empty(self) -> bool:
        """Return whether the folder has no visible entries. Listing stops at the first one found."""
        if self._files.exists(self._path):
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                if not entries.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                    return False
        return True

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a hidden staging path. On success, move its files into this folder, preserving relative paths.

        Jobs that write directly to the same folder share its ``_temporary`` directory. The first job to finish
        deletes it, along with the other jobs' uncommitted files.
        """
        staging_path = self._child(f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_path.toString()
            self._move_contents(staging_path, self._path)
        finally:
            self._files.delete(staging_path, True)

    def _move_contents(self, source, target) -> None:
        for entry in self._files.listStatus(source):
            path = entry.getPath()
            if (name := path.getName()).startswith(_HIDDEN_PREFIXES):
                continue
            target_path = self._path_type(target, name)
            if entry.isDirectory():
                self._files.mkdirs(target_path)
                self._move_contents(path, target_path)
            elif not self._files.rename(path, target_path):
                raise OSError(f"Could not move a new file to {target_path.toString()}.")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._child(f"_{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"Another writer has already published {self._child(name).toString()}."
            )
