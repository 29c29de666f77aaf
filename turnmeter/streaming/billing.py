"""Streaming hourly spend and per-turn cost, computed from overlapping billing pulls.

Both jobs deduplicate against a ledger of processed rows, partitioned by day. A request's key includes
its timestamp, so a duplicate of any age can be detected by reading a single partition.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import spend_aggs, sum_or_zero, sum_columns, tokens
from turnmeter.functions.times import HOUR, day_of, interval, bucket_start, time_bucket
from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.ordered import next_non_null, with_ordered_scans
from turnmeter.operators.partitioning import repartition_by_day
from turnmeter.operators.reuse import staged
from turnmeter.sources.editor import LANDING_ORDER, billing_rows, filter_valid_rows
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.table import (
    Progress,
    Snapshot,
    Table,
    expand_days,
    collect_distinct_days,
)
from turnmeter.streaming.sinks import for_each_batch

# Maximum time between a request and the end of its turn.
MAX_TURN_LENGTH = timedelta(minutes=10)

_SPEND_SCHEMA = {"requests": "bigint", "tokens": "bigint", "cost_usd": "double"}
_HOURLY_KEY_SCHEMA = {"hour_start": "timestamp_ntz", "model": "string"}
_SEEN_REQUESTS_SCHEMA = {"ext_id": "string", "event_day": "date"}
# Shared by requests and turn ends. Only turn ends have a non-null turn_end_id.
_ACTIVITY_SCHEMA = {
    "conversation": "string",
    "ts": "timestamp_ntz",
    "turn_end_id": "bigint",
    "tokens": "bigint",
    "cost_usd": "double",
    **_SEEN_REQUESTS_SCHEMA,
}


def hourly_spend_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        f"{path}/hours",
        {**_HOURLY_KEY_SCHEMA, **_SPEND_SCHEMA},
        keys=list(_HOURLY_KEY_SCHEMA),
    )


def track_billed_spend(
    spark: SparkSession,
    usage_page_landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests and maintain request, token and cost totals per hour and model."""
    hourly_table = hourly_spend_table(spark, path)
    ledger = Table(
        spark, f"{path}/ledger", _SEEN_REQUESTS_SCHEMA, day_column="event_day"
    )

    def process_batch(requests: DataFrame, progress: Progress) -> None:
        ledger_snapshot = ledger.snapshot()
        hourly_snapshot = hourly_table.snapshot()
        with staged(first_per_key(requests, ["ext_id"], LANDING_ORDER)) as deduplicated:
            days = collect_distinct_days(deduplicated, "event_day")
            new_requests = _filter_new_requests(deduplicated, ledger_snapshot, days)
            # Commit the ledger last so that a retried batch identifies the same requests as new.
            if not hourly_snapshot.has_reached(progress):
                batch_totals = new_requests.groupBy(*_HOURLY_KEY_SCHEMA).agg(
                    F.count("*").alias("requests"), *spend_aggs()
                )
                existing_totals = hourly_snapshot.read().filter(
                    day_of("hour_start").cast("string").isin([str(day) for day in days])
                )
                hourly_snapshot.add(
                    existing_totals.unionByName(batch_totals)
                    .groupBy(*_HOURLY_KEY_SCHEMA)
                    .agg(*sum_columns(*_SPEND_SCHEMA)),
                    progress,
                )
            ledger_snapshot.add(
                repartition_by_day(
                    new_requests.select(*_SEEN_REQUESTS_SCHEMA), "event_day"
                )
            )

    request_stream = _read_request_stream(spark, usage_page_landing).withColumn(
        "hour_start", bucket_start(F.col("ts"), HOUR)
    )
    projected = request_stream.select(
        *_SEEN_REQUESTS_SCHEMA,
        *LANDING_ORDER,
        *_HOURLY_KEY_SCHEMA,
        *COUNTERS,
        "cost_usd",
    )
    return for_each_batch(projected, process_batch, checkpoint, every)


def turn_cost_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        f"{path}/turns",
        {"turn_end_id": "bigint", **_SPEND_SCHEMA},
        keys=["turn_end_id"],
    )


def track_turn_costs(
    spark: SparkSession,
    turn_end_landing: str,
    usage_page_landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain request, token and cost totals per turn, regardless of which input arrives first.

    Each request is assigned to the next turn end in its conversation. A late turn end can reassign
    requests from another turn, and a stream-stream join could not retract the earlier matches.
    Each batch therefore recomputes the affected turns from the ledger, which is idempotent.
    """
    cost_table = turn_cost_table(spark, path)
    ledger = Table(spark, f"{path}/ledger", _ACTIVITY_SCHEMA, day_column="event_day")

    def process_batch(activity: DataFrame, _: Progress) -> None:
        ledger_snapshot = ledger.snapshot()
        with staged(
            first_per_key(activity, ["ext_id"], LANDING_ORDER).select(*_ACTIVITY_SCHEMA)
        ) as deduplicated:
            days = collect_distinct_days(deduplicated, "event_day")
            ledger_snapshot = ledger_snapshot.add(
                repartition_by_day(
                    _filter_new_requests(deduplicated, ledger_snapshot, days),
                    "event_day",
                )
            )
            cost_table.add(
                _compute_affected_turn_costs(
                    deduplicated, ledger_snapshot.read(expand_days(days, 1))
                )
            )

    turn_ends = stream_landed(spark, turn_end_landing, "turn_ends").select(
        F.col("turn_end_id").cast("string").alias("ext_id"),
        "turn_end_id",
        "conversation_id",
        F.col("fired_at").alias("ts"),
        day_of("fired_at").alias("event_day"),
    )
    requests = _read_request_stream(spark, usage_page_landing).withColumn(
        "tokens", tokens()
    )
    # Fall back to ext_id when conversation_id is null, so that the row matches no other row.
    conversation_key = F.expr("coalesce('conversation ' || conversation_id, ext_id)")
    activity_stream = turn_ends.unionByName(
        requests, allowMissingColumns=True
    ).withColumn("conversation", conversation_key)
    return for_each_batch(
        activity_stream.select(*_ACTIVITY_SCHEMA, *LANDING_ORDER),
        process_batch,
        checkpoint,
        every,
    )


def _compute_affected_turn_costs(changes: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the cost of every turn that the changed rows may have affected.

    Time is bucketed into slots of ``MAX_TURN_LENGTH``. A row can affect turns ending in its own slot
    or the next, and the requests of those turns can go back one more slot.
    """
    slot = time_bucket(F.col("ts"), MAX_TURN_LENGTH)
    slots = (
        changes.selectExpr("*", "explode(array(-1, 0, 1)) as offset")
        .groupBy("conversation", (slot + F.col("offset")).alias("slot"))
        .agg(F.expr("bool_or(offset >= 0) as affected"))
    )
    candidates = (
        activity.withColumn("slot", slot)
        .join(slots, ["conversation", "slot"])
        .drop(*_SEEN_REQUESTS_SCHEMA)
    )
    turn_struct = F.expr(
        "if(turn_end_id is null, null, struct(turn_end_id, ts, affected))"
    )
    # Requests have a null turn_end_id, so they sort before turn ends with the same timestamp.
    with_next_turn = with_ordered_scans(
        candidates,
        ["conversation"],
        F.col("slot"),
        ["ts", "turn_end_id"],
        next_turn=next_non_null(turn_struct),
    )
    return (
        with_next_turn.withColumn("turn", F.coalesce(turn_struct, "next_turn"))
        .filter(
            F.col("turn.affected")
            & (F.col("turn.ts") <= F.col("ts") + interval(MAX_TURN_LENGTH))
        )
        .groupBy(F.col("turn.turn_end_id").alias("turn_end_id"))
        .agg(
            F.count("tokens").alias("requests"),
            *(sum_or_zero(name).alias(name) for name in ("tokens", "cost_usd")),
        )
    )


def _read_request_stream(spark: SparkSession, landing: str) -> DataFrame:
    return filter_valid_rows(
        billing_rows(stream_landed(spark, landing, "usage_pages"))
    ).withColumn("event_day", day_of())


def _filter_new_requests(
    df: DataFrame, ledger_snapshot: Snapshot, days: Collection[date]
) -> DataFrame:
    return df.join(ledger_snapshot.read(days).select("ext_id"), "ext_id", "left_anti")
