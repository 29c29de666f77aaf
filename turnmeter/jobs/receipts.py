"""Load audit summaries computed from the event store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    is_event_type,
    session_count,
    spend_aggs,
    sum_or_zero,
    tokens,
)
from turnmeter.operators.json_objects import with_meta
from turnmeter.sources.inbox import INBOX_ORIGIN
from turnmeter.storage.event_store import EventStore, LoadResult


def transcript_events(events: DataFrame) -> DataFrame:
    """Return stored transcript events with their source line, token count and latency."""
    return with_meta(
        events, {"latency_ms": "bigint"}, only=is_event_type("message")
    ).select(
        F.col("origin").alias("transcript_path"),
        F.col("origin_no").alias("line_no"),
        "event",
        "ext_id",
        "session_id",
        "ts",
        "task_id",
        "tool",
        tokens().alias("tokens"),
        "latency_ms",
    )


def summarize_load(load: LoadResult) -> DataFrame:
    """Return a load's sent and written row counts, and totals of the written rows, per event type and day."""
    written = (
        with_meta(
            load.written, {"linesAdded": "bigint"}, only=is_event_type("productivity")
        )
        .groupBy("event", "event_day")
        .agg(
            F.count("*").alias("written"),
            *spend_aggs(),
            sum_or_zero("linesAdded").alias("lines_added")
        )
    )
    return load.sent_per_day().join(written, ["event", "event_day"], "left").fillna(0)


def inbox_outcomes(inbox: DataFrame, store: EventStore) -> DataFrame:
    """Count received, rejected, duplicate and inserted events per inbox batch."""
    from_inbox = F.col("origin") == INBOX_ORIGIN
    inserted = (
        store.read()
        .filter(from_inbox)
        .selectExpr("origin_no as inbox_id", "true as kept")
    )
    rejected = (
        store.quarantine.read()
        .filter(from_inbox)
        .selectExpr("origin_no as inbox_id", "false as kept")
    )
    is_inserted = F.col("kept")
    return (
        inbox.join(inserted.unionByName(rejected), "inbox_id", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("received"),
            F.count_if(~is_inserted).alias("rejected"),
            F.count_if(is_inserted.isNull()).alias("duplicates"),
            F.count_if(is_inserted).alias("inserted"),
        )
    )


def events_per_user(events: DataFrame) -> DataFrame:
    """Return event, session and token counts per user and event type."""
    return events.groupBy("user_name", "event").agg(
        F.count("*").alias("events"), session_count(), F.sum(tokens()).alias("tokens")
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Return message, stop and productivity counts, with token and cost totals, per source and day."""
    event_types = {
        "messages": "message",
        "stops": "stop",
        "productivity_rows": "productivity",
    }
    counts = [
        F.count_if(is_event_type(event)).alias(name)
        for name, event in event_types.items()
    ]
    return (
        events.filter(is_event_type(*event_types.values()))
        .groupBy("source", "event_day")
        .agg(*counts, *spend_aggs())
    )


def control_totals(events: DataFrame) -> DataFrame:
    """Return daily control totals for detecting lost or modified rows in a copy of the store."""
    return events.groupBy("event_day").agg(
        F.count("*").alias("events"),
        F.count("ext_id").alias("keyed"),
        F.count_if(F.col("project").isNull()).alias("null_projects"),
        F.sum(tokens()).alias("tokens"),
        F.sum(F.octet_length("meta")).alias("meta_bytes"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )
