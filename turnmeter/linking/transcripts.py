"""Assign tasks to raw transcript lines, bypassing the event store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    session_count,
    sum_columns,
    time_span_aggs,
    tokens,
)
from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.linking.timeline import assign_tasks_as_of
from turnmeter.operators.dedupe import deduplicate_by_id
from turnmeter.operators.partitioning import fits_one_task
from turnmeter.operators.reuse import with_pushdown_barrier, materialize
from turnmeter.sources.transcripts import (
    event_blocks,
    parse_lines,
    fill_missing_timestamps,
    with_task_id_from_branch,
)

_LINE_KEY = ("transcript_path", "line_no")


def line_tasks(
    lines: DataFrame, offers: DataFrame, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """Return each assistant and user line with its task and the task's origin (session, branch or none)."""
    messages = parse_lines(lines, content=False).filter(
        F.col("role").isin("assistant", "user")
    )
    df = with_task_id_from_branch(fill_missing_timestamps(messages), pattern).select(
        *_LINE_KEY, "session_id", "ts", "task_id"
    )
    if not fits_one_task(df):
        # The as-of join scans a large input twice, so materialize it to avoid parsing it twice.
        df = materialize(df)
    return assign_tasks_as_of(df, offers).withColumnRenamed("task_origin", "origin")


def task_effort(
    lines: DataFrame, offers: DataFrame, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """Aggregate assistant effort per task, deduplicating lines copied by resumed sessions."""
    is_turn = F.col("is_turn")
    block_count = F.col("_blocks")
    event_lines = with_pushdown_barrier(
        parse_lines(lines), "_blocks", F.size(event_blocks())
    ).filter(is_turn | (block_count > 0))
    line_metrics = with_task_id_from_branch(
        fill_missing_timestamps(event_lines), pattern
    ).select(
        *_LINE_KEY,
        "uuid",
        "session_id",
        "ts",
        "task_id",
        is_turn.cast("int").alias("messages"),
        F.when(is_turn, block_count).otherwise(0).alias("tool_uses"),
        F.when(is_turn, 0).otherwise(block_count).alias("errors"),
        F.when(is_turn, tokens()).otherwise(0).alias("tokens"),
    )
    deduplicated = deduplicate_by_id(line_metrics, "uuid", _LINE_KEY).drop(
        *_LINE_KEY, "uuid"
    )
    return (
        assign_tasks_as_of(deduplicated, offers)
        .groupBy("task_id")
        .agg(
            session_count(),
            *sum_columns("messages", "tool_uses", "errors", "tokens"),
            *time_span_aggs(),
        )
    )
