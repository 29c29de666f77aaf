"""Full-history task reports for a single task, active tasks or all tasks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import (
    TYPE_COUNTS,
    effort_aggs,
    is_event_type,
    coalesce_zero,
    session_count,
    sum_columns,
    tokens,
)
from turnmeter.functions.ratios import rounded_ratio
from turnmeter.functions.times import day_of
from turnmeter.linking.state import active_links, active_task, task_state_table
from turnmeter.operators.joins import prefilter_by_keys
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.reuse import materialize
from turnmeter.plans.latency import (
    LATENCY_PERCENTS,
    aggregate_latency,
    turns_with_latency,
)
from turnmeter.plans.reports import task_totals
from turnmeter.storage.event_store import EventStore

TOOLS_PER_TASK = 8


def task_summaries(events: DataFrame) -> DataFrame:
    """Compute totals, error rate and latency for each task with at least one message."""
    task_events = events.filter(F.col("task_id").isNotNull())
    # Two distinct counts make Spark expand its input 3x, so pre-aggregate by session and day.
    session_days = task_events.groupBy(
        "task_id", "session_id", day_of().alias("day")
    ).agg(*effort_aggs(), *sum_columns(*COUNTERS))
    totals = session_days.groupBy("task_id").agg(
        session_count(),
        *sum_columns(*TYPE_COUNTS, *COUNTERS, "tokens"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("day").alias("days_active"),
    )
    latency = aggregate_latency(turns_with_latency(task_events), ["task_id"]).select(
        "task_id", *LATENCY_PERCENTS, "avg_ms"
    )
    return (
        totals.filter(F.col("messages") > 0)
        .withColumn(
            "error_pct",
            coalesce_zero(rounded_ratio(F.col("errors") * 100, F.col("tool_uses"), 1)),
        )
        .join(latency, "task_id", "left")
    )


def task_breakdowns(events: DataFrame) -> DataFrame:
    """Rank each task's models by tokens and top tools by call count, in ``model`` and ``tool`` sections."""
    is_message = is_event_type("message")
    is_tool_call = is_event_type("tool_use") & F.col("tool").isNotNull()
    section = F.when(is_message, "model").otherwise("tool")
    name = F.when(is_message, F.col("model")).otherwise(F.col("tool"))
    sort_order = [F.coalesce("tokens", "events").desc(), F.asc_nulls_last("name")]
    rank = F.row_number().over(
        Window.partitionBy("task_id", "section").orderBy(*sort_order)
    )
    return (
        events.filter(F.col("task_id").isNotNull() & (is_message | is_tool_call))
        .groupBy("task_id", section.alias("section"), name.alias("name"))
        .agg(
            F.count("*").alias("events"),
            F.sum(F.when(is_message, tokens())).alias("tokens"),
        )
        .select("task_id", "section", rank.alias("place"), "name", "events", "tokens")
        .filter(f"section = 'model' or place <= {TOOLS_PER_TASK}")
    )


def task_report(events: DataFrame, task_id: str) -> DataFrame:
    """Return a task's ``summary``, ``model`` and ``tool`` rows in that order, or no rows if it has no messages."""
    return _build_report_sections(_materialize_task_events(events, task_id))


def _materialize_task_events(events: DataFrame, task_id: str) -> DataFrame:
    """Materialize a task's events with the columns the report needs, so the full history is scanned only once."""
    events_with_latency = with_meta(
        events.filter(F.col("task_id") == task_id),
        {"latency_ms": "bigint"},
        only=is_event_type("message"),
    )
    return materialize(
        events_with_latency.select(
            "task_id",
            "session_id",
            "ts",
            "event",
            "model",
            "tool",
            *COUNTERS,
            "latency_ms",
        )
    )


def _build_report_sections(task_events: DataFrame) -> DataFrame:
    summary = task_summaries(task_events).selectExpr(
        "'summary' as section", "task_id as name", "*"
    )
    is_model = F.col("section") == "model"
    breakdown = (
        task_breakdowns(task_events)
        .withColumn(
            "has_message", F.bool_or(is_model).over(Window.partitionBy("task_id"))
        )
        .filter("has_message")
        .withColumns(
            {
                "messages": F.when(is_model, F.col("events")),
                "tool_uses": F.when(~is_model, F.col("events")),
            }
        )
        .drop("has_message", "events")
    )
    sections = summary.unionByName(breakdown, allowMissingColumns=True)
    return sections.orderBy(F.col("section") != "summary", "section", "place").drop(
        "task_id", "place"
    )


def active_task_totals(task_states: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's active task with its totals across all users."""
    metric_cols = [
        coalesce_zero(name).alias(name) for name in ("sessions", *TYPE_COUNTS, "tokens")
    ]
    has_data = (coalesce_zero("messages") > 0).alias("has_data")
    active = active_links(task_states)
    totals = active.join(
        task_totals(prefilter_by_keys(events, active, ["task_id"])), "task_id", "left"
    )
    return totals.select(
        "user_name",
        "session_id",
        "task_id",
        "set_at",
        has_data,
        *metric_cols,
        "last_seen",
    )


@dataclass(frozen=True)
class TaskReportResult:
    """A task report, or a ``notice`` explaining why no report is available."""

    task_id: str | None
    report: DataFrame | None = None
    notice: str | None = None


def report_on_task(
    spark: SparkSession,
    store_path: str,
    task_id: str | None = None,
    *,
    task_state_path: str | None = None,
    user_name: str | None = None,
) -> TaskReportResult:
    """Build a task report from the event store.

    ``task_id`` defaults to the active task of ``user_name``, or of any user if no name is given.
    """
    if not task_id and task_state_path:
        task_id = active_task(
            task_state_table(spark, task_state_path).read(), user_name
        )
    if not task_id:
        return TaskReportResult(
            None, notice="No task was given, and no session is linked to one."
        )
    task_events = _materialize_task_events(
        EventStore(spark, store_path).read(), task_id
    )
    if task_events.filter(is_event_type("message")).isEmpty():
        return TaskReportResult(task_id, notice=f"There is no data for task {task_id}.")
    return TaskReportResult(task_id, _build_report_sections(task_events))
