"""Cumulative effort per task, with an exact distinct session count.

Streaming aggregations do not support exact distinct counts, a per-task set would grow without bound for
a hot key, and a streaming ``dropDuplicates`` sends all rows of a hot session to one Spark task. Instead,
each batch is aggregated by task and session, and a ledger of previously seen pairs identifies new sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import TYPE_COUNTS, effort_aggs, sum_columns
from turnmeter.operators.joins import prefilter_by_keys
from turnmeter.operators.reuse import staged
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.table import Progress, Table
from turnmeter.streaming.sinks import for_each_batch

_TASK_SESSION_KEYS = ["task_id", "session_id"]
_COUNT_COLUMNS = ("sessions", *TYPE_COUNTS, "tokens")


def task_effort_table(spark: SparkSession, path: str) -> Table:
    metric_schema = {
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    }
    return Table(
        spark,
        f"{path}/tasks",
        {"task_id": "string", **metric_schema},
        keys=["task_id"],
        bucket_by=["task_id"],
    )


def track_task_effort(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert effort totals for the tasks in each batch. State never expires."""
    table = task_effort_table(spark, path)
    ledger = Table(
        spark,
        f"{path}/ledger",
        dict.fromkeys(_TASK_SESSION_KEYS, "string"),
        bucket_by=_TASK_SESSION_KEYS,
    )

    def process_batch(events: DataFrame, progress: Progress) -> None:
        task_snapshot = table.snapshot()
        ledger_snapshot = ledger.snapshot()
        seen_sessions = ledger_snapshot.read_matching(events).withColumn(
            "sessions", F.lit(0)
        )
        with staged(
            events.groupBy(*_TASK_SESSION_KEYS)
            .agg(*effort_aggs())
            .join(seen_sessions, _TASK_SESSION_KEYS, "left")
            .fillna(1, "sessions")
        ) as session_totals:
            # Commit the ledger last so that a retried batch identifies the same task-session pairs as new.
            if not task_snapshot.has_reached(progress):
                task_snapshot.add(
                    _merge_task_totals(
                        task_snapshot.read_matching(session_totals), session_totals
                    ),
                    progress,
                )
            ledger_snapshot.add(session_totals.filter(F.col("sessions") == 1))

    linked_events = stream_landed(
        spark, landing, "usage_events", any_order=True
    ).filter(F.col("task_id").isNotNull())
    return for_each_batch(
        linked_events.select(*_TASK_SESSION_KEYS, "event", "ts", *COUNTERS),
        process_batch,
        checkpoint,
        every,
    )


def _merge_task_totals(
    existing_totals: DataFrame, session_totals: DataFrame
) -> DataFrame:
    return (
        existing_totals.join(
            session_totals.select("task_id").distinct(), "task_id", "left_semi"
        )
        .unionByName(session_totals.drop("session_id"))
        .groupBy("task_id")
        .agg(
            *sum_columns(*_COUNT_COLUMNS),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
