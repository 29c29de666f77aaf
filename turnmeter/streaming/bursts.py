"""Sessionize each user's activity into bursts of work separated by idle gaps.

Spark's session windows need a watermark to close, so they would drop a late event that connects two
old bursts. Instead, the bursts table holds the state and new events are merged into it.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.functions.measures import is_activity, is_event_type, sum_columns, tokens
from turnmeter.functions.times import interval, partition_date, time_bucket
from turnmeter.insights.activity import IDLE_GAP
from turnmeter.operators.joins import prefilter_by_keys
from turnmeter.operators.partitioning import repartition_by_day
from turnmeter.operators.reuse import staged
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.table import Progress, Snapshot, Table, collect_distinct_days
from turnmeter.streaming.sinks import for_each_batch

_METRIC_COLUMNS = ("events", "tool_uses", "tokens")


def burst_table(spark: SparkSession, path: str) -> Table:
    """Return the bursts table, partitioned by end day since events cannot affect bursts that ended much earlier."""
    span_schema = {
        "user_name": "string",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
    }
    return Table(
        spark,
        path,
        {**span_schema, **dict.fromkeys(_METRIC_COLUMNS, "bigint"), "end_day": "date"},
        day_column="end_day",
    )


def track_bursts(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    *,
    idle_gap: timedelta = IDLE_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the bursts table, removing bursts that are merged into others."""
    table = burst_table(spark, path)

    def process_batch(spans: DataFrame, progress: Progress) -> None:
        snapshot = table.snapshot()
        if snapshot.has_reached(progress):
            return
        with staged(merge_spans(spans, idle_gap)) as new_spans:
            if days := _find_affected_days(snapshot, new_spans, idle_gap):
                merged = merge_spans(
                    snapshot.read(days).drop("end_day").unionByName(new_spans), idle_gap
                )
                with_end_day = merged.withColumn("end_day", partition_date("ended"))
                snapshot.replace(
                    repartition_by_day(with_end_day, "end_day"), days, progress
                )

    activity = stream_landed(spark, landing, "usage_events", any_order=True).filter(
        is_activity()
    )
    event_spans = activity.select(
        "user_name",
        F.col("ts").alias("started"),
        F.col("ts").alias("ended"),
        F.lit(1).alias("events"),
        is_event_type("tool_use").cast("int").alias("tool_uses"),
        tokens().alias("tokens"),
    )
    return for_each_batch(event_spans, process_batch, checkpoint, every)


def merge_spans(spans: DataFrame, idle_gap: timedelta = IDLE_GAP) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``idle_gap`` apart."""
    slots = _assign_slots_to_bursts(spans, idle_gap, sum_columns(*_METRIC_COLUMNS))
    return (
        slots.groupBy("user_name", "burst")
        .agg(*_span_bounds(), *sum_columns(*_METRIC_COLUMNS))
        .drop("burst")
    )


def _find_affected_days(
    snapshot: Snapshot, new_spans: DataFrame, idle_gap: timedelta
) -> list[date]:
    """Return the partitions to rewrite: the end days of new spans and of the stored bursts they merge with."""
    (first_day,) = new_spans.agg(
        partition_date(F.min("started") - interval(idle_gap))
    ).first()
    if not first_day:
        return []
    existing_bursts = prefilter_by_keys(
        snapshot.read([day for day in snapshot.days() if day >= first_day]),
        new_spans,
        ["user_name"],
    )
    all_spans = existing_bursts.unionByName(
        new_spans.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    aggs = [
        F.bool_or("is_new").alias("is_new"),
        F.collect_set(partition_date("ended")).alias("days"),
    ]
    is_affected = F.bool_or("is_new").over(Window.partitionBy("user_name", "burst"))
    slots = _assign_slots_to_bursts(all_spans, idle_gap, aggs).withColumn(
        "touched", is_affected
    )
    return collect_distinct_days(
        slots.filter("touched").select(F.explode("days").alias("day")), "day"
    )


def _assign_slots_to_bursts(
    spans: DataFrame, idle_gap: timedelta, aggs: Sequence[Column]
) -> DataFrame:
    """Aggregate spans by user and time slot, and assign each slot a ``burst`` number.

    Slots are ``idle_gap`` wide, so spans that start in the same slot always merge. Pre-aggregating them
    limits the window input to one row per slot, even for the most active user.
    """
    user_window = Window.partitionBy("user_name").orderBy("started")
    previous_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(
            "user_name", time_bucket(F.col("started"), idle_gap).alias("slot")
        )
        .agg(*_span_bounds(), *aggs)
        .withColumn(
            "follows_gap", F.col("started") > previous_max_end + interval(idle_gap)
        )
        .withColumn("burst", F.count_if("follows_gap").over(user_window))
    )


def _span_bounds() -> list[Column]:
    return [F.min("started").alias("started"), F.max("ended").alias("ended")]
