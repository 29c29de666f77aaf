"""Built-in report queries over the ``usage_events`` table in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.events import EDITOR_SOURCE
from turnmeter.plans import reports, tasks
from turnmeter.plans.parameters import PERIODS
from turnmeter.sources.tables import AS_OF, read_events, read_table


def usage_counts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count events over the last 7 days by day, user, project, task, tool, source and event type."""
    return reports.usage_counts(
        read_events(spark, data_dir), now, group_by=list(reports.COUNT_GROUPINGS)
    )


def usage_counts_one_user(
    spark: SparkSession, data_dir: str, user: str = "build-bot"
) -> DataFrame:
    """Count daily events for one user or service account over the full history."""
    counts_df = reports.usage_counts(
        read_events(spark, data_dir), AS_OF, "all", "day", user
    )
    return counts_df.select(F.col("bucket").cast("date").alias("event_day"), "events")


def token_usage(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Sum tokens and billed cost over the last 7 days by day, model, source, user, project and task."""
    return reports.token_usage(
        read_events(spark, data_dir), now, group_by=list(reports.TOKEN_GROUPINGS)
    )


def token_usage_one_source(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    source: str = EDITOR_SOURCE,
) -> DataFrame:
    """Sum one source's tokens and billed cost by model over the last 30 days, for invoice reconciliation."""
    usage_df = reports.token_usage(
        read_events(spark, data_dir), now, "30d", "model", source
    )
    return usage_df.drop("group_by").withColumnRenamed("bucket", "model")


def token_usage_by_period(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Sum tokens and billed cost by source for each of the four periods."""
    usage_df = reports.token_usage(read_events(spark, data_dir), now, PERIODS, "source")
    return usage_df.drop("group_by").withColumnRenamed("bucket", "source")


def top_tools(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return the 10 most-used tools of the last 7 days."""
    return reports.top_tools(read_events(spark, data_dir), now)


def sessions_summary(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the 50 latest sessions of the last 7 days, with event count, tool call count and duration."""
    return reports.sessions_summary(read_events(spark, data_dir), now)


def latency_stats(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute exact turn latency statistics over the last 7 days by day and by model."""
    return reports.latency_stats(
        read_events(spark, data_dir), now, group_by=list(reports.LATENCY_GROUPINGS)
    )


def tool_stats(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return tool call, error and web call totals for the last 7 days, plus the 15 most-used tools."""
    return reports.tool_stats(read_events(spark, data_dir), now)


def stop_reasons(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count turns by stop reason over the last 7 days, to spot truncations and refusals."""
    return reports.stop_reasons(read_events(spark, data_dir), now)


def productivity_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Sum accepted lines and completions over the last 7 days by day and by user."""
    return reports.productivity_report(
        read_events(spark, data_dir), now, group_by=list(reports.PRODUCTIVITY_GROUPINGS)
    )


def effort_by_task(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the top 30 tasks by token usage over the last 7 days, plus usage not linked to a task."""
    return reports.effort_by_task(read_events(spark, data_dir), now)


def task_report(
    spark: SparkSession, data_dir: str, task_id: str = "CORE-1"
) -> DataFrame:
    """Return one task's totals, error rate, latency, models and most-used tools."""
    return tasks.task_report(read_events(spark, data_dir), task_id)


def active_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most recently linked task, with its totals."""
    task_states_df = read_table(spark, data_dir, "task_states", optional=True)
    return tasks.active_task_totals(task_states_df, read_events(spark, data_dir))


def all_task_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task report summary for every task, for export to an issue tracker."""
    return tasks.task_summaries(read_events(spark, data_dir))


def all_task_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models and 8 most-used tools of every task."""
    return tasks.task_breakdowns(read_events(spark, data_dir))
