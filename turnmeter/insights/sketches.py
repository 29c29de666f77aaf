"""Aggregations based on sketches, whose size is bounded regardless of the number of events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import is_event_type, sum_columns, tokens
from turnmeter.functions.times import day_of
from turnmeter.plans.latency import turns_with_latency
from turnmeter.plans.parameters import explode_periods
from turnmeter.storage.table import Table

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
# HyperLogLog with 2^14 registers takes 8 KB and has a standard error of 0.8%.
HLL_BITS = 14
COUNTERS_PER_DIMENSION = 2**16

_DISTINCT_COLUMNS = {"sessions": "session_id", "users": "user_name", "tasks": "task_id"}
_SPENDER_COLUMNS = {
    "session": "session_id",
    "user": "user_name",
    "project": "project",
    "task": "task_id",
}


def latency_estimates(events: DataFrame) -> DataFrame:
    """Estimate latency percentiles per project and model, with the exact turn count and maximum latency."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "latency_ms", list(quantiles.values()), RANK_ACCURACY
    )
    percentiles = [estimates[index].alias(name) for index, name in enumerate(quantiles)]
    return (
        turns_with_latency(events)
        .groupBy("project", "model")
        .agg(
            F.count("*").alias("turns"),
            *percentiles,
            F.max("latency_ms").alias("max_ms"),
        )
    )


def daily_sketch_table(spark: SparkSession, path: str) -> Table:
    schema = {
        "event_day": "date",
        "source": "string",
        "events": "bigint",
        **dict.fromkeys(_DISTINCT_COLUMNS, "binary"),
    }
    return Table(spark, path, schema, keys=["event_day", "source"])


def write_daily_sketches(events: DataFrame, path: str) -> None:
    """Upsert sketches by day and source. Matching rows are replaced, so ``events`` must cover full days."""
    # Hash the values first, because an HLL sketch of strings ignores the empty string.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_BITS
        ).alias(name)
        for name, column in _DISTINCT_COLUMNS.items()
    ]
    summaries = events.groupBy(day_of().alias("event_day"), "source").agg(
        F.count("*").alias("events"), *sketches
    )
    daily_sketch_table(events.sparkSession, path).add(summaries)


def distinct_by_period(spark: SparkSession, path: str, now: datetime) -> DataFrame:
    """Merge daily sketches by period and source to count events and estimate distinct sessions, users and tasks."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COLUMNS
    ]
    summaries = explode_periods(daily_sketch_table(spark, path).read(), now)
    return summaries.groupBy("period", "source").agg(*sum_columns("events"), *estimates)


def heavy_spenders(events: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the sessions, users, projects and tasks with at least ``min_percent`` of all message tokens.

    The first pass sums tokens into a fixed number of counters by hashing each name. A heavy hitter's
    counter always meets the threshold, so the second pass computes exact totals only for names in those counters.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {min_percent}")
    dimension_cols = [
        F.col(column).alias(dimension) for dimension, column in _SPENDER_COLUMNS.items()
    ]
    usage = (
        events.filter(is_event_type("message") & (tokens() > 0))
        .select(tokens().alias("tokens"), *dimension_cols)
        .unpivot("tokens", list(_SPENDER_COLUMNS), "dimension", "name")
        .withColumn(
            "counter", F.pmod(F.xxhash64("name"), F.lit(COUNTERS_PER_DIMENSION))
        )
    )
    meets_threshold = (
        F.col("tokens").cast("decimal(19,0)") * 100
        >= F.col("all_tokens").cast("decimal(19,0)") * min_percent
    )
    candidate_counters = (
        usage.groupBy("dimension", "counter")
        .agg(*sum_columns("tokens"))
        .withColumn("all_tokens", F.sum("tokens").over(Window.partitionBy("dimension")))
        .filter(meets_threshold)
        .drop("tokens")
    )
    # Safe to broadcast: at most 100 counters per dimension can each hold 1% of the tokens.
    return (
        usage.filter(F.col("name").isNotNull())
        .join(F.broadcast(candidate_counters), ["dimension", "counter"])
        .groupBy("dimension", "name")
        .agg(*sum_columns("tokens"), F.max("all_tokens").alias("all_tokens"))
        .filter(meets_threshold)
    )
