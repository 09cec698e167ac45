"""Running a handler over the micro-batches of a stream.

Spark's ``foreachBatch`` hands each micro-batch to the handler with its batch
number. The checkpoint records offsets and batch numbers, so after a stop the
query resumes after the last finished batch and retries an unfinished one with
the same number; handlers that write output keyed by that number are
therefore idempotent.
"""

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Handler = Callable[[DataFrame, int], None]

# Trigger intervals of the deployed jobs.
ALERT_INTERVAL = "30 seconds"
ARCHIVE_INTERVAL = "1 second"


def skip_empty(handler: Handler) -> Handler:
    """Wrap a handler so that a batch without rows is not handed over at all.

    Emptiness is checked first, before any rule load or write, so an empty
    batch leaves no file, folder or message behind.
    """
    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # the check and the handler share one read of the source
        try:
            if not batch.isEmpty():
                handler(batch, epoch)
        finally:
            batch.unpersist()
    return run


def start_batches(stream: DataFrame, handler: Handler, checkpoint: str, *, interval: str = ALERT_INTERVAL,
                  bounded: bool = False, name: str | None = None) -> StreamingQuery:
    """Start the stream with ``handler`` per micro-batch.

    Live mode triggers every ``interval`` of processing time until stopped;
    bounded mode processes what is available when it starts, then stops.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if bounded else writer.trigger(processingTime=interval)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_bounded(stream: DataFrame, handler: Handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now and wait for the stream to stop; re-raise its failure."""
    q = start_batches(stream, handler, checkpoint, bounded=True, name=name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")
