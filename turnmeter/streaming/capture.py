"""Streaming ingestion of inbox events and editor feeds into the event store.

Records are deduplicated against the keys already in the store, so duplicates of any age are dropped
and the streams hold no state in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.sources import editor
from turnmeter.sources.inbox import inbox_records
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.table import Progress
from turnmeter.streaming.sinks import for_each_batch


def capture_inbox(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Validate inbox events, quarantine the invalid ones, and append the new ones."""
    records = inbox_records(stream_landed(spark, landing, "event_inbox"))
    return _stream_to_store(records, EventStore(spark, store_path), checkpoint, every)


def capture_editor(
    spark: SparkSession,
    turn_end_landing: str,
    usage_page_landing: str,
    daily_page_landing: str,
    store_path: str,
    checkpoint: str,
    *,
    pattern: str = TASK_ID_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest turn ends, productivity rows, and billing rows that belong to the user who pulled them."""
    turn_end_records = editor.turn_end_records(
        stream_landed(spark, turn_end_landing, "turn_ends"), pattern
    )
    billing_records = editor.billing_records(
        stream_landed(spark, usage_page_landing, "usage_pages"), own_rows_only=True
    )
    productivity_records = editor.productivity_records(
        stream_landed(spark, daily_page_landing, "daily_pages")
    )
    records = turn_end_records.unionByName(billing_records).unionByName(
        productivity_records
    )
    return _stream_to_store(records, EventStore(spark, store_path), checkpoint, every)


def _stream_to_store(
    records: DataFrame, store: EventStore, checkpoint: str, every: str | None
) -> StreamingQuery:
    def process_batch(batch: DataFrame, progress: Progress) -> None:
        if not store.has_loaded(progress):
            store.load(batch, progress=progress)

    return for_each_batch(records, process_batch, checkpoint, every)
