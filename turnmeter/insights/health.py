"""Data quality checks: key conflicts, schema drift, rejected records and untracked usage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, EVENT_KEY
from turnmeter.functions.measures import (
    in_known_session,
    is_event_type,
    coalesce_zero,
    sum_or_zero,
    sum_columns,
    time_span_aggs,
    tokens,
)
from turnmeter.functions.times import week_start
from turnmeter.operators.json_objects import with_member_types


def key_conflicts(events: DataFrame, inbox: DataFrame) -> DataFrame:
    """Find event keys received with conflicting payloads, of which the store keeps only the first.

    Keys are unique in the store, so only keys that appear in the inbox can conflict.
    """
    payload_cols = ("session_id", "event", "task_id", "model", *COUNTERS, "cost_usd")
    stored_events, inbox_events = (
        df.dropna(subset=list(EVENT_KEY)).select(
            *EVENT_KEY, *payload_cols, F.lit(is_stored).alias("in_store")
        )
        for df, is_stored in ((events, True), (inbox, False))
    )
    return (
        stored_events.join(
            inbox_events.select(*EVENT_KEY).distinct(), list(EVENT_KEY), "left_semi"
        )
        .unionByName(inbox_events)
        .withColumns({counter: coalesce_zero(counter) for counter in COUNTERS})
        .groupBy(*EVENT_KEY, *payload_cols)
        .agg(F.count("*").alias("copies"), F.bool_or("in_store").alias("in_store"))
        .groupBy(*EVENT_KEY)
        .agg(
            *sum_columns("copies"),
            F.count("*").alias("versions"),
            F.bool_or("in_store").alias("in_store"),
            F.min(tokens()).alias("min_tokens"),
            F.max(tokens()).alias("max_tokens"),
        )
        .filter(F.col("versions") > 1)
    )


def meta_profile(events: DataFrame) -> DataFrame:
    """Profile top-level ``meta`` fields by source and event type: JSON type, event count and time range."""
    meta_fields = with_member_types(events.filter(F.col("meta") != "{}"), F.col("meta"))
    return meta_fields.groupBy("source", "event", "member", "json_type").agg(
        F.count("*").alias("events"), *time_span_aggs()
    )


def rejection_summary(records_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count the records a load would reject, by feed and reason, with their share of the feed.

    A record with multiple comma-separated errors in ``reason`` is counted under each.
    """
    feeds = (
        records.select(F.lit(feed).alias("feed"), "reason")
        for feed, records in records_by_feed.items()
    )
    return (
        reduce(DataFrame.unionByName, feeds)
        .groupBy("feed", "reason")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share",
            F.col("records") / F.sum("records").over(Window.partitionBy("feed")),
        )
        .withColumn("reason", F.explode(F.split("reason", ",")))
        .groupBy("feed", "reason")
        .agg(*sum_columns("records", "share"))
    )


def tracking_coverage(events: DataFrame) -> DataFrame:
    """Compute each project's weekly share of task-linked tokens and count untracked and multi-task sessions."""
    is_known_session = in_known_session()
    task_count = F.col("tasks")
    sessions = (
        events.filter(is_event_type("message"))
        .groupBy(week_start().alias("week_start"), "project", "session_id", "task_id")
        .agg(F.sum(tokens()).alias("tokens"))
        .groupBy("week_start", "project", "session_id")
        .agg(
            *sum_columns("tokens"),
            sum_or_zero(F.when(F.col("task_id").isNotNull(), F.col("tokens"))).alias(
                "tracked_tokens"
            ),
            F.count("task_id").alias("tasks"),
        )
    )
    return sessions.groupBy("week_start", "project").agg(
        *sum_columns("tokens", "tracked_tokens"),
        F.try_divide(F.sum("tracked_tokens"), F.sum("tokens")).alias("tracked_share"),
        F.count_if(is_known_session).alias("sessions"),
        F.count_if(is_known_session & (task_count == 0)).alias("untracked_sessions"),
        F.count_if(is_known_session & (task_count > 1)).alias("multi_task_sessions"),
    )
