"""Predefined queries for inspecting each feed. ``data_dir`` is the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession

from turnmeter.events import COUNTERS
from turnmeter.operators.dedupe import first_per_key
from turnmeter.sources import editor, transcripts
from turnmeter.sources.tables import read_table


def transcript_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all transcripts, classifying each line as parsed, blank or malformed."""
    return transcripts.build_scan_audit(read_table(spark, data_dir, "transcript_lines"))


def transcript_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assistant turn with its exact counters, project, stop reason, tools and web calls."""
    return transcripts.messages(read_table(spark, data_dir, "transcript_lines"))


def transcript_turn_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency of each assistant turn relative to the preceding line."""
    return transcripts.compute_turn_latency(
        read_table(spark, data_dir, "transcript_lines")
    )


def transcript_tool_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool call in the transcripts with its event store key."""
    return transcripts.tool_uses(read_table(spark, data_dir, "transcript_lines"))


def transcript_tool_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed tool result in the transcripts with its event store key."""
    return transcripts.extract_tool_errors(
        read_table(spark, data_dir, "transcript_lines")
    )


def usage_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page owner's deduplicated billed requests, with tokens and cost."""
    df = editor.billing_rows(
        read_table(spark, data_dir, "usage_pages"), own_rows_only=True
    )
    return editor.deduplicate_by_landing_order(
        df,
        "ts",
        "session_id",
        "model",
        *COUNTERS,
        "cost_usd",
        "email",
        "kind",
        "is_headless"
    )


def productivity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first productivity row received for each user and day."""
    df = editor.productivity_rows(read_table(spark, data_dir, "daily_pages"))
    return editor.deduplicate_by_landing_order(
        df, "session_id", "ts", "model", "email", *editor.PRODUCTIVITY_MEMBERS
    )


def turn_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated editor turns with their project and the task ID from their branch name."""
    df = editor.turn_end_rows(read_table(spark, data_dir, "turn_ends")).drop(
        "generation_id"
    )
    return first_per_key(df, ["ext_id"], ["turn_end_id"])
