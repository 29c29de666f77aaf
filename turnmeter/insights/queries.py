"""Entry points for the analytical queries. ``data_dir`` is the directory containing the input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnmeter.insights import activity, costs, groups, health, pulls, sketches, tools
from turnmeter.sources.editor import billing_rows, productivity_rows
from turnmeter.sources.inbox import inbox_records
from turnmeter.sources.tables import AS_OF, read_events, read_table
from turnmeter.sources.transcripts import event_lines
from turnmeter.storage.scratch import new_scratch_path


def token_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare list cost with billed cost by month, source and model."""
    return costs.cost_by_model(
        read_events(spark, data_dir), read_table(spark, data_dir, "model_prices")
    )


def task_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's cost in USD, using billed cost where known and list price otherwise."""
    return costs.task_cost(
        read_events(spark, data_dir), read_table(spark, data_dir, "model_prices")
    )


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prompt cache hit rate and cost savings per project and model."""
    return costs.cache_efficiency(
        read_events(spark, data_dir), read_table(spark, data_dir, "model_prices")
    )


def spend_per_accepted_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's billed editor spend per accepted line of code."""
    return costs.spend_per_accepted_line(read_events(spark, data_dir))


def api_usage_task_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute billed editor usage to the task and project of its turn."""
    return costs.editor_usage_by_task(read_events(spark, data_dir))


def tool_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's error rate and duration by matching calls to their results."""
    return tools.call_outcomes(read_table(spark, data_dir, "transcript_lines"))


def tool_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed tool calls, which show where an assistant got stuck."""
    return tools.failure_streaks(read_table(spark, data_dir, "transcript_lines"))


def tool_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive tool calls within a session."""
    return tools.transitions(read_events(spark, data_dir))


def task_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active time spent with an assistant per user and task."""
    return activity.task_active_time(read_events(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent sessions, for sizing seats and rate limits."""
    return activity.peak_concurrency(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts."""
    return activity.rolling_active_users(read_events(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention for each assistant, with cohorts based on first use."""
    return activity.retention_cohorts(read_events(spark, data_dir))


def token_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a user's token usage exceeded three times their baseline."""
    return activity.token_spikes(read_events(spark, data_dir))


def top_sessions_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top three sessions by token usage."""
    return activity.top_sessions_per_project(read_events(spark, data_dir))


def model_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly token share, growth, and frequency of truncations and refusals."""
    return activity.model_trends(read_events(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event keys for which first-write-wins deduplication drops a correction."""
    return health.key_conflicts(
        read_events(spark, data_dir), read_table(spark, data_dir, "event_inbox")
    )


def meta_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each producer's ``meta`` fields to detect schema drift before it breaks reports."""
    return health.meta_profile(read_events(spark, data_dir))


def rejected_input_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why lines, pages, rows and inbox events are rejected, so producers know what to fix."""
    parsers = {
        "transcript_lines": event_lines,
        "usage_pages": billing_rows,
        "daily_pages": productivity_rows,
        "event_inbox": inbox_records,
    }
    return health.rejection_summary(
        {
            feed: parse(read_table(spark, data_dir, feed))
            for feed, parse in parsers.items()
        }
    )


def task_tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each project's weekly usage that is linked to a task."""
    return health.tracking_coverage(read_events(spark, data_dir))


def usage_pull_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turn ends that trigger a billing pull after throttling, with each pull's window."""
    return pulls.pull_schedule(read_table(spark, data_dir, "turn_ends"))


def usage_pull_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of activity not covered by any billing pull, so they can be backfilled."""
    return pulls.pull_gaps(
        read_table(spark, data_dir, "usage_pages"),
        read_table(spark, data_dir, "turn_ends"),
    )


def billing_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays of billed requests, to tune the lookback and assess completeness of recent totals."""
    return pulls.arrival_delays(read_table(spark, data_dir, "usage_pages"))


def linked_task_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tasks linked by shared sessions, with total token usage per group."""
    return groups.linked_task_groups(read_events(spark, data_dir))


def transcript_resume_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resumed transcripts into complete conversations."""
    return groups.resume_families(read_table(spark, data_dir, "transcript_lines"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per project and model, using bounded memory per group."""
    return sketches.latency_estimates(read_events(spark, data_dir))


def approx_distinct_by_period(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write daily sketches, then merge them to estimate distinct sessions, users and tasks per period."""
    path = new_scratch_path(spark, "daily_sketches")
    sketches.write_daily_sketches(read_events(spark, data_dir), path)
    return sketches.distinct_by_period(spark, path, now)


def approx_heavy_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions, users, projects and tasks that account for at least 1% of all tokens."""
    return sketches.heavy_spenders(read_events(spark, data_dir))
