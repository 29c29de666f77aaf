"""Streaming ingestion of transcript lines into the event store.

A turn's latency is measured from the previous line, which may have arrived in an earlier batch. Each
file's most recently landed line with a timestamp (its *clock*) is therefore saved in a state table under
the checkpoint directory and prepended to the file's next lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.functions.times import non_negative_elapsed_ms
from turnmeter.linking.offers import all_offers, offer_table
from turnmeter.linking.timeline import assign_tasks_as_of
from turnmeter.operators.dedupe import last_per_key
from turnmeter.operators.ordered import (
    previous_non_null,
    with_ordered_scans,
    time_chunk,
)
from turnmeter.operators.reuse import cached
from turnmeter.sources import transcripts
from turnmeter.sources.tables import stream_landed
from turnmeter.sources.transcript_files import stream_transcript_segments
from turnmeter.storage.event_store import ORIGIN_ORDER, EventStore
from turnmeter.storage.table import Progress, Table
from turnmeter.streaming.sinks import for_each_batch, stream_to_table

_CLOCK_SCHEMA = {
    "transcript_path": "string",
    "landed_at": "timestamp_ntz",
    "line_no": "bigint",
    "ts": "timestamp_ntz",
}
_FILE_KEYS = ["transcript_path"]


def capture_offers(
    spark: SparkSession,
    start_landing: str,
    prompt_landing: str,
    offers_path: str,
    checkpoint: str,
    *,
    pattern: str = TASK_ID_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Store candidate tasks (offers) from session starts and prompts, for ``capture_transcripts`` to assign."""
    starts = stream_landed(spark, start_landing, "session_starts", any_order=True)
    prompts = stream_landed(spark, prompt_landing, "user_prompts", any_order=True)
    return stream_to_table(
        all_offers(starts, prompts, pattern),
        offer_table(spark, offers_path),
        checkpoint,
        every,
    )


def capture_transcripts(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    *,
    offers_path: str | None = None,
    segments: bool = False,
    pattern: str = TASK_ID_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest events from transcript lines in Parquet files, or in text files if ``segments`` is set.

    Each event is assigned its session's task using the offers available when its batch runs, falling
    back to the task ID in its branch name.
    """
    store = EventStore(spark, store_path)
    state_table = Table(
        spark,
        f"{checkpoint}/transcript_clocks",
        _CLOCK_SCHEMA,
        keys=_FILE_KEYS,
        bucket_by=_FILE_KEYS,
    )

    def store_events(lines_with_latency: DataFrame, progress: Progress) -> None:
        record_lines = transcripts.fill_missing_timestamps(
            lines_with_latency.filter(transcripts.produces_records())
        )
        lines_with_task = transcripts.with_task_id_from_branch(record_lines, pattern)
        if offers_path:
            lines_with_task = assign_tasks_as_of(
                lines_with_task,
                offer_table(spark, offers_path)
                .snapshot()
                .read_matching(lines_with_task),
            )
        records = transcripts.build_line_records(
            lines_with_task, keep=["landed_at", "is_repeat"]
        )
        store.load(
            records, order=["landed_at", *ORIGIN_ORDER, "is_repeat"], progress=progress
        )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        state_snapshot = state_table.snapshot()
        if state_snapshot.has_reached(progress):
            return
        lines = transcripts.event_lines(batch).unionByName(
            state_snapshot.read_matching(batch), allowMissingColumns=True
        )
        with cached(
            _with_latency_in_arrival_order(lines), eager=True
        ) as lines_with_latency:
            # Commit the state table last so that a retried batch reads the same state.
            if not store.has_loaded(progress):
                store_events(lines_with_latency, progress)
            timestamped_lines = lines_with_latency.filter(
                F.col("ts").isNotNull()
            ).select(*_CLOCK_SCHEMA)
            state_snapshot.add(
                last_per_key(timestamped_lines, _FILE_KEYS, ["landed_at", "line_no"]),
                progress,
            )

    if segments:
        return for_each_batch(
            stream_transcript_segments(spark, landing), process_batch, checkpoint, every
        )
    return for_each_batch(
        stream_landed(spark, landing, "transcript_lines"),
        process_batch,
        checkpoint,
        every,
    )


def _with_latency_in_arrival_order(lines: DataFrame) -> DataFrame:
    """Add ``latency_ms``, processing each file's lines in arrival order.

    Arrival order matches line order unless a file is rewritten. The rewritten lines then sort after all
    the old ones, and the first has no previous line. ``is_repeat`` flags a duplicate of the previous line.
    """
    previous_line = previous_non_null(
        F.expr("if(ts is null, null, struct(line_no, ts))")
    )
    chunk = F.struct(
        time_chunk("landed_at").alias("landing"),
        transcripts.line_chunk().alias("lines"),
    )
    latency = non_negative_elapsed_ms(
        F.expr("if(tick.line_no < line_no, tick.ts, null)"), F.col("ts")
    )
    with_previous_line = with_ordered_scans(
        lines, _FILE_KEYS, chunk, ["landed_at", "line_no"], tick=previous_line
    )
    return with_previous_line.withColumns(
        {"latency_ms": latency, "is_repeat": F.expr("tick.line_no <=> line_no")}
    ).drop("tick")
