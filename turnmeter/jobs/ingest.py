"""Ingest landed feeds into the event store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.functions.times import time_literal
from turnmeter.operators.reuse import cached
from turnmeter.sources import editor
from turnmeter.sources.inbox import inbox_records, with_validation_errors
from turnmeter.sources.tables import SCHEMAS
from turnmeter.sources.transcript_files import TRANSCRIPT_SUFFIX, read_transcript_files
from turnmeter.sources.transcripts import build_transcript_records
from turnmeter.storage.event_store import EventStore, LoadResult
from turnmeter.storage.table import Table

# Input tables for ``rebuild_store``, in argument order.
RAW_FEEDS = ("transcript_lines", "usage_pages", "daily_pages", "turn_ends")


def backfill_transcripts(
    spark: SparkSession,
    transcripts: DataFrame | str,
    store_path: str,
    run_time: datetime,
    task_id_pattern: str = TASK_ID_PATTERN,
) -> LoadResult:
    """Backfill ``.jsonl`` transcripts from a DataFrame of lines or a directory tree.

    Session state is unavailable for past sessions, so task IDs come from each line's branch. Lines
    without a parseable timestamp default to ``run_time``.
    """
    if isinstance(transcripts, DataFrame):
        jsonl_lines = transcripts.filter(
            F.col("transcript_path").endswith(TRANSCRIPT_SUFFIX)
        )
        lines = jsonl_lines.withColumn("landed_at", time_literal(run_time))
    else:
        lines = read_transcript_files(spark, transcripts, run_time)
    return EventStore(spark, store_path).load(
        build_transcript_records(lines, task_id_pattern)
    )


def backfill_usage_api(
    usage_pages: DataFrame, daily_pages: DataFrame, store_path: str
) -> LoadResult:
    """Backfill the whole team's rows from landed billing and productivity pages."""
    records = editor.billing_records(usage_pages).unionByName(
        editor.productivity_records(daily_pages)
    )
    return EventStore(usage_pages.sparkSession, store_path).load(records)


def append_inbox(inbox: DataFrame, store_path: str) -> LoadResult:
    """Validate inbox events, append the valid ones with defaults applied, and quarantine the rest."""
    return EventStore(inbox.sparkSession, store_path).load(inbox_records(inbox))


def rebuild_store(
    transcript_lines: DataFrame,
    usage_pages: DataFrame,
    daily_pages: DataFrame,
    turn_ends: DataFrame,
    store_path: str,
    task_id_pattern: str = TASK_ID_PATTERN,
) -> LoadResult:
    """Atomically overwrite the store with the events from all raw feeds.

    The same feeds always produce the same events and IDs. Readers see the old store until the new
    one is complete. Event IDs are reset, so summaries that track progress by ID must also be rebuilt.
    """
    feeds = [
        build_transcript_records(transcript_lines, task_id_pattern),
        editor.billing_records(usage_pages),
        editor.productivity_records(daily_pages),
        editor.turn_end_records(turn_ends, task_id_pattern),
    ]
    return EventStore(turn_ends.sparkSession, store_path).load(
        reduce(DataFrame.unionByName, feeds), from_empty=True
    )


def split_inbox(
    inbox: DataFrame, valid_path: str, rejected_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected rows as is to separate tables, adding errors to rejected rows; return both."""
    spark = inbox.sparkSession
    schema = SCHEMAS["event_inbox"]
    with cached(with_validation_errors(inbox)) as validated:
        valid = Table(spark, valid_path, schema).replace(validated.filter("is_valid"))
        rejected = Table(spark, rejected_path, {**schema, "faults": "string"}).replace(
            validated.filter("not is_valid")
        )
    return valid.read(), rejected.read()
