"""Pre-aggregated daily summaries that period reports can read instead of raw events.

Each row has a weight, the number of same-day events it represents, and has ``meta`` fields flattened into columns.
Periods start at midnight, so a day is always entirely inside or outside a period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import WEIGHT_COLUMN, is_event_type, sum_columns
from turnmeter.functions.times import day_of
from turnmeter.operators.json_objects import with_meta
from turnmeter.plans.reports import PRODUCTIVITY_SUMS, WEB_CALLS


def by_kind(events: DataFrame) -> DataFrame:
    """Aggregate events for the daily count, token, latency and productivity reports, and the tool and stop reason reports."""
    numeric_fields = dict.fromkeys(
        ("latency_ms", *WEB_CALLS, *PRODUCTIVITY_SUMS.values()), "bigint"
    )
    meta_fields = {"stop_reason": "string", "day": "string", **numeric_fields}
    parsed_df = with_meta(
        events, meta_fields, only=is_event_type("message", "productivity")
    )
    return parsed_df.groupBy(
        day_of().alias("event_day"), "event", "tool", "stop_reason", "latency_ms", "day"
    ).agg(
        F.min("ts").alias("ts"),
        F.count("*").alias(WEIGHT_COLUMN),
        *sum_columns(*COUNTERS, "cost_usd", *PRODUCTIVITY_SUMS.values(), *WEB_CALLS),
    )


def by_session(events: DataFrame) -> DataFrame:
    """Aggregate events for the session and task reports.

    Each group yields two rows: one for its first event with zero weight, and one for its last with the full weight.
    """
    keys = "session_id", "task_id", "event"
    daily_df = events.groupBy(day_of(), *keys).agg(
        F.min("ts").alias("first_ts"),
        F.max(F.struct("ts", "event_id", "user_name", "project")).alias("last"),
        F.count("*").alias(WEIGHT_COLUMN),
        *sum_columns(*COUNTERS),
    )
    return daily_df.withColumn("is_last", F.explode(F.lit([False, True]))).selectExpr(
        *keys,
        "if(is_last, last.ts, first_ts) as ts",
        *(f"last.{name}" for name in ("event_id", "user_name", "project")),
        *(f"if(is_last, {name}, 0) as {name}" for name in (WEIGHT_COLUMN, *COUNTERS)),
    )
