"""Entry points for the batch jobs.

Each reads the input tables in ``data_dir`` without modifying them, writes its output tables to the
shared scratch directory, and returns a result read back from those tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.events import EVENT_SCHEMA
from turnmeter.jobs import (
    ingest,
    productivity,
    receipts,
    reconcile,
    relink,
    rollup,
    snapshot,
)
from turnmeter.sources.arrival import arrival_load_filters
from turnmeter.sources.tables import AS_OF, read_events, read_table
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.scratch import new_scratch_path


def create_scratch_store(spark: SparkSession, data_dir: str) -> EventStore:
    """Create an event store in the scratch directory, seeded from the ``usage_events`` table."""
    store = EventStore(spark, new_scratch_path(spark, "store"))
    store.publish(read_events(spark, data_dir))
    return store


def event_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to a store partitioned by day, and return its daily control totals."""
    return receipts.control_totals(create_scratch_store(spark, data_dir).read())


def transcript_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Backfill all transcripts into the store, and return the newly inserted events."""
    lines = read_table(spark, data_dir, "transcript_lines")
    load_result = ingest.backfill_transcripts(
        spark, lines, create_scratch_store(spark, data_dir).path, run_time
    )
    return receipts.transcript_events(load_result.written)


def usage_api_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all billing and productivity pages, and return daily counts of rows read and inserted."""
    pages = (
        read_table(spark, data_dir, table) for table in ("usage_pages", "daily_pages")
    )
    return receipts.summarize_load(
        ingest.backfill_usage_api(*pages, create_scratch_store(spark, data_dir).path)
    )


def event_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid inbox events to the store, and return the newly inserted events."""
    load_result = ingest.append_inbox(
        read_table(spark, data_dir, "event_inbox"),
        create_scratch_store(spark, data_dir).path,
    )
    return load_result.written.select(
        F.col("origin_no").alias("inbox_id"), *EVENT_SCHEMA
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected inbox events separately, and return each event's status and invalid columns."""
    inbox = read_table(spark, data_dir, "event_inbox")
    output_dir = new_scratch_path(spark, "checked_inbox")
    valid, rejected = ingest.split_inbox(
        inbox, f"{output_dir}/valid", f"{output_dir}/rejected"
    )
    validation_results = valid.withColumn("faults", F.lit("")).unionByName(rejected)
    return validation_results.select(
        "inbox_id", (F.col("faults") == "").alias("is_valid"), "faults"
    )


def rebuild_store_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store from all raw feeds, and return its daily tokens and cost per source."""
    feeds = (read_table(spark, data_dir, table) for table in ingest.RAW_FEEDS)
    load_result = ingest.rebuild_store(*feeds, new_scratch_path(spark, "store"))
    return receipts.daily_totals(load_result.snapshot.read())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw messages with the store by source and day: matched, missing or with mismatched counters."""
    tables = (
        read_table(spark, data_dir, table)
        for table in ("transcript_lines", "usage_pages", "usage_events")
    )
    return reconcile.reconcile(*tables, new_scratch_path(spark, "findings"))


def untracked_event_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign untracked events to their session's task, and return the relinked usage per task."""
    store = create_scratch_store(spark, data_dir)
    changes = relink.relink_untracked(
        read_table(spark, data_dir, "task_states"), store.path, f"{store.path}/relinked"
    )
    return relink.summarize_relink(store.read(), changes)


def productivity_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert productivity pages in arrival order, and return the latest row per user and day."""
    pages = read_table(spark, data_dir, "daily_pages")
    path = new_scratch_path(spark, "productivity")
    for load_filter in arrival_load_filters(pages):
        productivity.upsert_productivity(pages.filter(load_filter), path)
    return (
        productivity.productivity_table(spark, path).read().drop("page_id", "position")
    )


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge events into the daily rollup in write order, and return the rollup."""
    events = read_events(spark, data_dir)
    path = new_scratch_path(spark, "daily_rollup")
    for load_filter in arrival_load_filters(events):
        rollup.refresh_rollup(events.filter(load_filter), path)
    return rollup.rollup_table(spark, path).read()


def report_snapshot_export(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Export every report for every period as JSON, and return each document's entry count."""
    path = new_scratch_path(spark, "report_snapshot")
    snapshot.export_snapshot(read_events(spark, data_dir), now, path)
    return snapshot.read_snapshot(spark, path).selectExpr(
        "period", "report", "bigint(size(entries)) as entries"
    )
