"""Streaming sinks for writing to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from turnmeter.storage.manifests import retry_on_conflict
from turnmeter.storage.table import Progress, Table


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, Progress], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start the stream, calling ``handler`` with each micro-batch and its progress marker.

    Spark retries the same batch after a failure. A handler can detect the retry by committing the
    marker with its write. The marker is keyed by query ID, which has the same lifetime as the
    checkpoint, so a stream with a new checkpoint is not mistaken for an earlier one.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, {f"stream {query_id or checkpoint}": batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint)
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def stream_to_table(
    changes: DataFrame, table: Table, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Write each batch to a table. Writes must be safe to repeat, e.g. upserting totals into a keyed table."""
    return for_each_batch(
        changes,
        lambda batch, _: retry_on_conflict(lambda: table.add(batch)),
        checkpoint,
        every,
    )
