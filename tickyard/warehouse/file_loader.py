"""Scheduled incremental loader. Each run loads the pending raw files and reports any that are unreadable."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, max_by

from tickyard.functions.times import utc_now
from tickyard.schemas import Feed
from tickyard.session import run_concurrently
from tickyard.sources.append_table import AppendTable
from tickyard.sources.raw_zone import RawZone
from tickyard.warehouse.loads import load
from tickyard.warehouse.store import Warehouse

log = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000
# Spark's error class for a failure to read a specific input file.
_READ_FAILURE_ERROR_CLASS = "FAILED_READ_FILE"


@dataclass(frozen=True)
class FileLoader:
    """Loads a feed's files in batches of ``files_per_load``.

    A file is recorded in the load log after it is loaded. If the job fails in between, the next run reloads the
    file and inserts only the missing rows.
    """

    zone: RawZone
    warehouse: Warehouse
    feed: Feed
    files_per_load: int = FILES_PER_LOAD

    @property
    def attempts(self) -> AppendTable:
        return self.warehouse.load_log(self.feed)

    def unreadable_files(self) -> DataFrame:
        """Return the files that were attempted but never loaded, each with its latest error."""
        attempts_by_uri = self.attempts.read().groupBy("uri")
        latest_attempts = attempts_by_uri.agg(
            max_by("error", "tried_at").alias("error"),
            F.max("tried_at").alias("tried_at"),
        )
        return latest_attempts.dropna(subset="error")

    def take_turn(self, run_number: int) -> None:
        loaded_files = self.attempts.read().filter("error IS NULL")
        pending_files = (
            self.zone.files(self.feed)
            .join(loaded_files, "uri", "left_anti")
            .orderBy("uri")
            .toLocalIterator()
        )
        while files := list(islice(pending_files, self.files_per_load)):
            errors = self._take(files)
            for uri, error in errors.items():
                log.error("Could not read %s: %s", uri, error)
            uris = [file.uri for file in files]
            log_entries = pa.table(
                {"uri": uris, "error": pa.array(map(errors.get, uris), pa.string())}
            )
            audit_columns = {"turn": lit(run_number), "tried_at": utc_now()}
            self.attempts.append(
                self.zone.spark.createDataFrame(log_entries).withColumns(audit_columns)
            )

    def _take(self, files: Sequence[Row]) -> dict[str, str]:
        """Load the files and return read errors keyed by URI.

        A footer scan first identifies files that yield no rows. These are either empty or truncated.
        """
        nonempty_names = set(
            self._read(files, skip_unreadable=True).agg(collect_set("name")).first()[0]
        )
        suspect_files = [file for file in files if file.name not in nonempty_names]
        probe_errors = run_concurrently(
            self.zone.spark,
            (
                partial(_run_and_capture_read_error, self._read([file]).take, 1)
                for file in suspect_files
            ),
        )
        errors = {
            file.uri: error for file, error in zip(suspect_files, probe_errors) if error
        }
        return errors | self._load([file for file in files if file.uri not in errors])

    def _load(self, files: Sequence[Row]) -> dict[str, str]:
        """Load the files in one job. On a read error, bisect the list to isolate the corrupt files."""
        error = files and _run_and_capture_read_error(
            load, self.warehouse, self.feed, self._read(files)
        )
        if not error:
            return {}
        if len(files) == 1:
            return {files[0].uri: error}
        return self._load(files[: len(files) // 2]) | self._load(
            files[len(files) // 2 :]
        )

    def _read(self, files: Sequence[Row], skip_unreadable: bool = False) -> DataFrame:
        return self.zone.read_files(
            self.feed, [unquote(file.uri) for file in files], skip_unreadable
        )


def _run_and_capture_read_error(job: Callable, *arguments: object) -> str | None:
    """Run a job and return the root cause of a file read failure, or None on success. Re-raise other errors."""
    try:
        job(*arguments)
    except (PySparkException, Py4JJavaError) as exc:
        if _READ_FAILURE_ERROR_CLASS not in str(exc):
            raise
        return [_READ_FAILURE_ERROR_CLASS, *re.findall("Caused by: (.*)", str(exc))][-1]
    return None
