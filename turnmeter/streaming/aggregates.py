"""Stateful streaming aggregations whose updates are upserted into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import is_event_type, coalesce_zero, token_totals
from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.functions.times import day_of
from turnmeter.linking.offers import all_offers, resolve_session_links
from turnmeter.linking.state import task_state_table
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.table import Table
from turnmeter.streaming.sinks import stream_to_table

# A one-hour window triggers an alert when both its tool call count and error percentage reach these thresholds.
ALERT_MIN_TOOL_USES = 10
ALERT_ERROR_PERCENT = 20


def daily_token_table(spark: SparkSession, path: str) -> Table:
    key_schema = {"event_day": "date", "source": "string"}
    metric_schema = {
        **dict.fromkeys((*COUNTERS, "total"), "bigint"),
        "cost_usd": "double",
        "messages": "bigint",
    }
    return Table(spark, path, {**key_schema, **metric_schema}, keys=list(key_schema))


def track_daily_tokens(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running token totals and billed cost per day and source."""
    messages = stream_landed(spark, landing, "usage_events", any_order=True).filter(
        is_event_type("message")
    )
    totals = messages.groupBy(day_of().alias("event_day"), "source").agg(
        *token_totals()
    )
    return stream_to_table(totals, daily_token_table(spark, path), checkpoint, every)


def error_rate_table(spark: SparkSession, path: str) -> Table:
    key_schema = {"window_start": "timestamp_ntz", "project": "string"}
    metric_schema = {
        "tool_uses": "bigint",
        "errors": "bigint",
        "error_rate": "double",
        "alert": "boolean",
    }
    return Table(spark, path, {**key_schema, **metric_schema}, keys=list(key_schema))


def watch_tool_errors(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each project's error rate and alert flag over one-hour windows sliding every 15 minutes.

    There is one row per project and window, so late events update or clear an alert but never duplicate it.
    """
    tool_uses = F.col("tool_uses")
    errors = F.col("errors")
    windowed_counts = (
        stream_landed(spark, landing, "usage_events", any_order=True)
        .filter(is_event_type("tool_use", "error"))
        .groupBy(F.window("ts", "1 hour", "15 minutes"), "project")
        .agg(
            F.count_if(is_event_type("tool_use")).alias("tool_uses"),
            F.count_if(is_event_type("error")).alias("errors"),
        )
    )
    derived_columns = {
        "window_start": F.col("window.start"),
        "error_rate": coalesce_zero(F.try_divide(errors, tool_uses)),
        "alert": (tool_uses >= ALERT_MIN_TOOL_USES)
        & (errors * 100 >= tool_uses * ALERT_ERROR_PERCENT),
    }
    return stream_to_table(
        windowed_counts.withColumns(derived_columns),
        error_rate_table(spark, path),
        checkpoint,
        every,
    )


def read_active_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored windows that have an active alert."""
    return error_rate_table(spark, path).read().filter("alert").drop("alert")


def track_task_state(
    spark: SparkSession,
    start_landing: str,
    prompt_landing: str,
    path: str,
    checkpoint: str,
    *,
    pattern: str = TASK_ID_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each session's current task, keeping its first candidate task and latest marker as state."""
    session_starts = stream_landed(
        spark, start_landing, "session_starts", any_order=True
    )
    prompts = stream_landed(spark, prompt_landing, "user_prompts", any_order=True)
    links = resolve_session_links(all_offers(session_starts, prompts, pattern))
    return stream_to_table(links, task_state_table(spark, path), checkpoint, every)
