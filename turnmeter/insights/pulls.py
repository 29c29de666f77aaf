"""Billing API pull scheduling, coverage gaps and arrival delays."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import sum_or_zero
from turnmeter.functions.times import (
    MILLISECOND,
    day_of,
    interval,
    time_bucket,
    non_negative_elapsed_ms,
)
from turnmeter.operators.ordered import (
    next_non_null,
    max_before,
    with_time_ordered_scans,
)
from turnmeter.operators.percentiles import exact_percentiles
from turnmeter.operators.reuse import materialize
from turnmeter.operators.throttle import throttle
from turnmeter.sources.editor import filter_valid_pages, billing_rows, filter_valid_rows
from turnmeter.sources.records import column_or_default

# Minimum interval between pulls for the same user, and the lookback window of each pull.
PULL_THROTTLE_INTERVAL = timedelta(seconds=120)
PULL_LOOKBACK = timedelta(minutes=30)


def pull_schedule(
    turn_ends: DataFrame,
    min_interval: timedelta = PULL_THROTTLE_INTERVAL,
    lookback: timedelta = PULL_LOOKBACK,
) -> DataFrame:
    """Return the turn ends that trigger a pull, with each pull's window and count of throttled turn ends."""
    fired_at = F.col("fired_at")
    pulled_at = F.col("window_end")
    turns = turn_ends.select("turn_end_id", column_or_default("user_name"), fired_at)
    pulls = throttle(turns, "user_name", "fired_at", min_interval).withColumnRenamed(
        "fired_at", "window_end"
    )
    # A throttle interval overlaps two time buckets of the same width, so each turn joins at most two pulls.
    bucketed_pulls = pulls.withColumn(
        "slot",
        F.explode(
            F.array(
                time_bucket(pulled_at, min_interval),
                time_bucket(pulled_at, min_interval) + 1,
            )
        ),
    )
    return (
        turns.distinct()
        .withColumn("slot", time_bucket(fired_at, min_interval))
        .join(bucketed_pulls, ["user_name", "slot"])
        .filter(
            (fired_at >= pulled_at) & (fired_at < pulled_at + interval(min_interval))
        )
        .groupBy("user_name", pulled_at)
        .agg(
            F.min(F.when(fired_at == pulled_at, F.col("turn_end_id"))).alias(
                "turn_end_id"
            ),
            (F.count("*") - 1).alias("throttled"),
        )
        .select(
            "turn_end_id",
            "user_name",
            (pulled_at - interval(lookback)).alias("window_start"),
            pulled_at,
            "throttled",
        )
    )


def pull_gaps(usage_pages: DataFrame, turn_ends: DataFrame) -> DataFrame:
    """Find the gaps in each user's pull coverage that contain at least one of their turn ends.

    Pull windows need not be merged. A turn is covered if the latest end among windows already started
    is at or after it; otherwise its gap runs from that end to the start of the next window.
    """
    user_pages = usage_pages.filter(
        F.col("user_name").isNotNull() & (F.col("window_start") <= F.col("pulled_at"))
    )
    pull_windows = filter_valid_pages(user_pages).groupBy(
        "user_name", F.col("window_start").alias("at")
    )
    turns = turn_ends.select(
        "user_name", F.col("fired_at").alias("at"), "turn_end_id"
    ).distinct()
    is_turn = F.col("turn_end_id").isNotNull()
    # Pull windows have a null turn_end_id, so they sort before turns with the same timestamp.
    timeline = with_time_ordered_scans(
        pull_windows.agg(F.max("pulled_at").alias("until")).unionByName(
            turns, allowMissingColumns=True
        ),
        ["user_name"],
        ["at", "turn_end_id"],
        gap_start=max_before(F.col("until")),
        gap_end=next_non_null(F.when(~is_turn, F.col("at"))),
    )
    uncovered_turns = timeline.filter(
        is_turn & (F.col("gap_start").isNull() | (F.col("gap_start") < F.col("at")))
    )
    return uncovered_turns.groupBy("user_name", "gap_start", "gap_end").agg(
        F.count("*").alias("turns")
    )


def arrival_delays(
    usage_pages: DataFrame, lookback: timedelta = PULL_LOOKBACK
) -> DataFrame:
    """Compute daily percentiles of the delay from request to first pull, and count delays over ``lookback``."""
    requests = (
        filter_valid_rows(billing_rows(usage_pages))
        .groupBy("ext_id", "ts")
        .agg(F.min("pulled_at").alias("first_pulled"))
    )
    delay = non_negative_elapsed_ms(F.col("ts"), F.col("first_pulled"))
    delay_counts = materialize(
        requests.groupBy(day_of().alias("event_day"), delay.alias("delay_ms")).count()
    )
    is_late = F.col("delay_ms") > lookback // MILLISECOND
    late_counts = delay_counts.groupBy("event_day").agg(
        sum_or_zero(F.when(is_late, F.col("count"))).alias("beyond_lookback")
    )
    percentiles = exact_percentiles(
        delay_counts,
        ["event_day"],
        "delay_ms",
        {"p50_ms": 50, "p95_ms": 95},
        weight=F.col("count"),
    )
    return percentiles.join(late_counts, "event_day").selectExpr(
        "event_day",
        "count as requests",
        "beyond_lookback",
        "p50_ms",
        "p95_ms",
        "max as max_ms",
    )
