"""Incrementally maintain a daily rollup so that reports can avoid scanning the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    is_event_type,
    sum_or_zero,
    sum_columns,
    tokens,
    type_counts,
)
from turnmeter.functions.times import partition_date
from turnmeter.operators.partitioning import repartition_by_day
from turnmeter.operators.reuse import staged
from turnmeter.storage.table import Table

_KEY_SCHEMA = {
    "event_day": "date",
    "source": "string",
    "project": "string",
    "model": "string",
}
_METRIC_SCHEMA = {
    **dict.fromkeys(("events", "messages", "tool_uses", "errors", "tokens"), "bigint"),
    "cost_usd": "double",
}
_HIGH_WATERMARK_KEY = "last_event_id"


def rollup_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, {**_KEY_SCHEMA, **_METRIC_SCHEMA}, day_column="event_day")


def refresh_rollup(events: DataFrame, path: str) -> list[date]:
    """Merge events above the ``event_id`` high watermark into the rollup and return the updated days.

    Late-arriving events update the partition for their event time. The watermark is committed atomically
    with the aggregates, so an interrupted run never double-counts or skips events.
    """
    snapshot = rollup_table(events.sparkSession, path).snapshot()
    if _HIGH_WATERMARK_KEY in snapshot.progress:
        events = events.filter(
            F.col("event_id") > snapshot.progress[_HIGH_WATERMARK_KEY]
        )
    is_message = is_event_type("message")
    increments = (
        events.withColumn("event_day", partition_date())
        .groupBy(*_KEY_SCHEMA)
        .agg(
            F.count("*").alias("events"),
            *type_counts(),
            sum_or_zero(F.when(is_message, tokens())).alias("tokens"),
            sum_or_zero(F.when(is_message, F.col("cost_usd"))).alias("cost_usd"),
            F.max("event_id").alias("last_id"),
        )
    )
    with staged(increments) as increments:
        max_id_by_day = dict(
            increments.groupBy("event_day").agg(F.max("last_id")).collect()
        )
        if days := sorted(max_id_by_day):
            merged = (
                snapshot.read(days)
                .unionByName(increments.drop("last_id"))
                .groupBy(*_KEY_SCHEMA)
                .agg(*sum_columns(*_METRIC_SCHEMA))
            )
            snapshot.replace(
                repartition_by_day(merged, "event_day"),
                days,
                {_HIGH_WATERMARK_KEY: max(max_id_by_day.values())},
            )
    return days
