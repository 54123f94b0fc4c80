"""Streaming ingestion from the topics to the raw zone, and from the raw zone to the warehouse."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickyard.landing.decode import decode_raw_messages
from tickyard.landing.recovery import filter_unlanded_records
from tickyard.schemas import FEEDS
from tickyard.session import run_concurrently
from tickyard.sources.batches import MicroBatch
from tickyard.sources.raw_zone import RawZone
from tickyard.streaming import runner
from tickyard.warehouse.file_loader import FILES_PER_LOAD, FileLoader
from tickyard.warehouse.store import Warehouse

log = logging.getLogger(__name__)

LANDING_INTERVAL = timedelta(seconds=60)
LOAD_INTERVAL = timedelta(minutes=10)


def start_landing(
    records: DataFrame,
    zone: RawZone,
    checkpoint: str,
    every: timedelta | None = LANDING_INTERVAL,
) -> StreamingQuery:
    """Stream both topics into the raw zone, writing each delivered record exactly once, even across restarts.

    Messages already landed by a catch-up job, or by a stream whose checkpoint was lost, are skipped.
    """

    def land_batch(batch_records: DataFrame, batch: MicroBatch) -> None:
        zone.land(
            decode_raw_messages(
                filter_unlanded_records(batch_records, zone, batch.stream_id)
            ),
            batch,
        )

    return runner.start(records, land_batch, checkpoint, every)


def start_loading(
    zone: RawZone,
    warehouse: Warehouse,
    checkpoint: str,
    every: timedelta | None = LOAD_INTERVAL,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load unprocessed raw files from both feeds into the warehouse on each trigger.

    Batches run on a schedule rather than on file arrival, so unreadable files are retried even when no new data
    has landed. If a whole batch fails, the error is logged and the next batch catches up. When ``every`` is None,
    there is no next batch, so the error is raised.
    """
    loaders = [
        FileLoader(zone, warehouse, feed, files_per_batch or FILES_PER_LOAD)
        for feed in FEEDS
    ]

    def load_batch(_: DataFrame, batch: MicroBatch) -> None:
        try:
            run_concurrently(
                zone.spark,
                (partial(loader.take_turn, batch.number) for loader in loaders),
            )
        except Exception:
            if every is None:
                raise
            log.exception("Load turn %d failed", batch.number)

    warehouse.create()
    trigger_stream = (
        zone.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return runner.start(trigger_stream, load_batch, checkpoint, every)
