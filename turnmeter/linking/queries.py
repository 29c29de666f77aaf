"""Predefined task-linking queries. ``data_dir`` is a directory of input tables, which are never modified."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from turnmeter.linking import offers, state, timeline, transcripts
from turnmeter.sources.tables import read_table
from turnmeter.storage.scratch import new_scratch_path

# Two common issue number formats.
ISSUE_PATTERNS = {"issue_number": "#([0-9]+)", "gh_key": "gh-[0-9]+"}


def prompt_task_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentioned task and the explicitly marked task for each prompt."""
    return offers.tasks_in_prompts(read_table(spark, data_dir, "user_prompts"))


def task_ids_custom_pattern(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = ISSUE_PATTERNS
) -> DataFrame:
    """Extract task IDs from prompts using custom ID patterns."""
    return offers.tasks_by_pattern(
        read_table(spark, data_dir, "user_prompts"), patterns
    )


def session_start_task_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link starting sessions by task file or branch, in a copy of the task state."""
    return state.link_starts(
        read_table(spark, data_dir, "session_starts"),
        _create_scratch_state(spark, data_dir),
    )


def prompt_task_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user prompts to a copy of the task state."""
    return state.capture_prompts(
        read_table(spark, data_dir, "user_prompts"),
        _create_scratch_state(spark, data_dir),
    )


def task_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each session's task link history, with validity intervals and link methods."""
    return timeline.write_timeline(
        offers.read_offers(spark, data_dir), new_scratch_path(spark, "task_timeline")
    )


def stamp_line_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transcript line its session's task as of that time, falling back to its branch's task."""
    lines = read_table(spark, data_dir, "transcript_lines")
    return transcripts.line_tasks(lines, offers.read_offers(spark, data_dir))


def task_effort_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assistant effort per task directly from transcripts, session starts and prompts."""
    lines = read_table(spark, data_dir, "transcript_lines")
    return transcripts.task_effort(lines, offers.read_offers(spark, data_dir))


def _create_scratch_state(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "task_state")
    state.task_state_table(spark, path).replace(
        read_table(spark, data_dir, "task_states")
    )
    return path
