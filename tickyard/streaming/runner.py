"""Helpers for starting and draining streaming queries that write through ``foreachBatch``."""

from collections.abc import Callable
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.times import format_interval
from tickyard.sources.batches import MicroBatch
from tickyard.sources.files import Folder

# Spark sets this local property on the stream's thread to the query ID stored in the checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def start(
    stream: DataFrame,
    write: Callable[[DataFrame, MicroBatch], object],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes a micro-batch immediately and then at the trigger interval ``every``.

    If ``every`` is None, process the available data and stop.
    """
    # Spark records each batch in the offset log before running it, and replays uncommitted batches after a restart.
    started_batch_ids = Folder(stream.sparkSession, f"{checkpoint}/offsets").names()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = (
            batch_df.sparkSession.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)
            or checkpoint
        )
        write(
            batch_df,
            MicroBatch(
                stream_id, batch_id, may_be_repeat=str(batch_id) in started_batch_ids
            ),
        )

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_queries(*queries: StreamingQuery, until: Event | None = None) -> None:
    """Block until all queries terminate or ``until`` is set. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running and not (until and until.is_set()):
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def run_until_shutdown(
    start_job: Callable[..., StreamingQuery], shutdown: Event
) -> None:
    """Run a job at its default trigger interval until ``shutdown`` is set, then drain the remaining input.

    ``start_job`` is one of this package's start functions with all arguments but ``every`` bound.
    """
    if not shutdown.is_set():
        await_queries(start_job(), until=shutdown)
    await_queries(start_job(every=None))
