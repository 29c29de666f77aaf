"""The nine period reports.

Each takes the events, a reference time ``now`` and a lookback ``period``. Given a list of periods, it
computes them all in a single scan and adds a ``period`` column. Reports never read the system clock,
treat null as a regular bucket, and break ties at a limit by name.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import EDITOR_SOURCE, TRANSCRIPT_SOURCE
from turnmeter.functions.measures import (
    effort_aggs,
    event_count,
    is_event_type,
    coalesce_zero,
    session_count,
    sum_or_zero,
    token_totals,
    tokens,
    get_weight_column,
)
from turnmeter.functions.ratios import rounded_ratio
from turnmeter.functions.times import SECOND, elapsed
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.ranking import top_n
from turnmeter.plans.latency import aggregate_latency, turns_with_latency
from turnmeter.plans.parameters import (
    DEFAULT_PERIOD,
    Names,
    explode_groupings,
    validate_choice,
    validate_limit,
    scope_to_periods,
)

# Groupings supported by each report, mapped to the SQL expressions for their buckets.
_DAY = "cast(ts as date)"
COUNT_GROUPINGS = {
    "day": _DAY,
    "user": "user_name",
    "project": "project",
    "task_id": "task_id",
    "tool": "tool",
    "source": "source",
    "event": "event",
}
TOKEN_GROUPINGS = {
    "day": _DAY,
    "model": "model",
    "source": "source",
    "user": "user_name",
    "project": "project",
    "task_id": "task_id",
}
LATENCY_GROUPINGS = {"day": _DAY, "model": "model"}
PRODUCTIVITY_GROUPINGS = {"day": "day", "user": "email"}

BILLED_SOURCES = (TRANSCRIPT_SOURCE, EDITOR_SOURCE)
TOOL_STATS_LIMIT = 15

# Maps each productivity report column to the meta field it sums.
PRODUCTIVITY_SUMS = {
    "lines_added": "linesAdded",
    "lines_accepted": "acceptedLinesAdded",
    "tabs_shown": "tabsShown",
    "tabs_accepted": "tabsAccepted",
    "accepts": "accepts",
    "rejects": "rejects",
}
WEB_CALLS = ("web_search", "web_fetch")
_BUCKET_KEYS = ("group_by", "bucket")


def usage_counts(
    events: DataFrame,
    now: datetime,
    period: Names = DEFAULT_PERIOD,
    group_by: Names = "day",
    user: str | None = None,
) -> DataFrame:
    """Count events per bucket, optionally filtered to one user."""
    if user is not None:
        events = events.filter(F.col("user_name") == user)
    df, period_keys = scope_to_periods(events, now, period)
    counts_df = (
        explode_groupings(df, group_by, COUNT_GROUPINGS)
        .groupBy(*period_keys, *_BUCKET_KEYS)
        .agg(_count(df).alias("events"))
    )
    return counts_df.orderBy(*period_keys, *_BUCKET_KEYS)


def token_usage(
    events: DataFrame,
    now: datetime,
    period: Names = DEFAULT_PERIOD,
    group_by: Names = "day",
    source: str | None = None,
) -> DataFrame:
    """Sum the exact token counts and billed cost of messages per bucket, optionally filtered to one source."""
    if source is not None:
        events = events.filter(
            F.col("source") == validate_choice("source", source, BILLED_SOURCES)
        )
    df, period_keys = scope_to_periods(
        events.filter(is_event_type("message")), now, period
    )
    totals_df = (
        explode_groupings(df, group_by, TOKEN_GROUPINGS)
        .groupBy(*period_keys, *_BUCKET_KEYS)
        .agg(*token_totals(get_weight_column(df)))
    )
    return totals_df.orderBy(*period_keys, *_BUCKET_KEYS)


def latency_stats(
    events: DataFrame,
    now: datetime,
    period: Names = DEFAULT_PERIOD,
    group_by: Names = "day",
) -> DataFrame:
    """Compute the exact mean, median, 95th percentile and maximum turn latency per bucket."""
    df, period_keys = scope_to_periods(turns_with_latency(events), now, period)
    return aggregate_latency(
        explode_groupings(df, group_by, LATENCY_GROUPINGS),
        [*period_keys, *_BUCKET_KEYS],
    ).orderBy(*period_keys, *_BUCKET_KEYS)


def top_tools(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD, limit: int = 10
) -> DataFrame:
    """Return the top tools by descending call count."""
    df, period_keys = scope_to_periods(
        events.filter(is_event_type("tool_use") & F.col("tool").isNotNull()),
        now,
        period,
    )
    counts_df = df.groupBy(*period_keys, "tool").agg(_count(df).alias("uses"))
    return top_n(
        counts_df,
        validate_limit(limit, 50),
        [F.desc("uses"), F.asc("tool")],
        period_keys,
    )


def tool_totals(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD
) -> DataFrame:
    """Count tool calls (including unnamed ones), errors, web searches and fetches, and compute the error rate."""
    web_call_fields = dict.fromkeys(WEB_CALLS, "bigint")
    filtered_df = events.filter(is_event_type("message", "tool_use", "error"))
    df, period_keys = scope_to_periods(
        with_meta(filtered_df, web_call_fields, only=is_event_type("message")),
        now,
        period,
    )
    totals_df = df.groupBy(*period_keys).agg(
        _count(df, is_event_type("tool_use")).alias("uses"),
        _count(df, is_event_type("error")).alias("errors"),
        *(sum_or_zero(name).alias(name) for name in web_call_fields),
    )
    return totals_df.withColumn(
        "error_rate", coalesce_zero(rounded_ratio(F.col("errors"), F.col("uses"), 4))
    )


def tool_stats(
    events: DataFrame,
    now: datetime,
    period: Names = DEFAULT_PERIOD,
    limit: int = TOOL_STATS_LIMIT,
) -> DataFrame:
    """Return the tool totals as section ``summary``, followed by the most-used tools as section ``tool``."""
    summary_df = tool_totals(events, now, period).select(
        F.lit("summary").alias("section"), F.lit(None).cast("string").alias("tool"), "*"
    )
    top_tools_df = top_tools(events, now, period, limit).withColumn(
        "section", F.lit("tool")
    )
    return summary_df.unionByName(top_tools_df, allowMissingColumns=True)


def sessions_summary(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD, limit: int = 50
) -> DataFrame:
    """Return the latest sessions by descending start time. User and project come from each session's last event."""
    df, period_keys = scope_to_periods(events, now, period)
    sessions_df = df.groupBy(*period_keys, "session_id").agg(
        F.max_by(F.struct("user_name", "project"), F.struct("ts", "event_id")).alias(
            "last"
        ),
        _count(df).alias("events"),
        _count(df, is_event_type("tool_use")).alias("tool_uses"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
    )
    latest_df = top_n(
        sessions_df,
        validate_limit(limit, 200),
        [F.desc("started"), F.asc("session_id")],
        period_keys,
    )
    duration = elapsed(F.col("started"), F.col("ended"), SECOND).alias("duration_s")
    return latest_df.select(
        *period_keys,
        "session_id",
        "last.*",
        "events",
        "tool_uses",
        "started",
        "ended",
        duration,
    )


def stop_reasons(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD
) -> DataFrame:
    """Count assistant turns by stop reason, most frequent first."""
    df, period_keys = scope_to_periods(
        with_meta(events.filter(is_event_type("message")), {"stop_reason": "string"}),
        now,
        period,
    )
    counts_df = df.groupBy(*period_keys, "stop_reason").agg(
        _count(df).alias("messages")
    )
    return counts_df.orderBy(*period_keys, F.desc("messages"), "stop_reason")


def productivity_report(
    events: DataFrame,
    now: datetime,
    period: Names = DEFAULT_PERIOD,
    group_by: Names = "day",
) -> DataFrame:
    """Compute accepted lines, completions and acceptance rates by editor-reported day or email address."""
    meta_fields = {
        "day": "string",
        "email": "string",
        **dict.fromkeys(PRODUCTIVITY_SUMS.values(), "bigint"),
    }
    df, period_keys = scope_to_periods(
        with_meta(events.filter(is_event_type("productivity")), meta_fields),
        now,
        period,
    )
    totals_df = (
        explode_groupings(df, group_by, PRODUCTIVITY_GROUPINGS)
        .groupBy(*period_keys, *_BUCKET_KEYS)
        .agg(*(F.sum(field).alias(name) for name, field in PRODUCTIVITY_SUMS.items()))
    )
    rate_cols = {
        "line_accept_rate": rounded_ratio(
            coalesce_zero("lines_accepted"), F.col("lines_added"), 3
        ),
        "tab_accept_rate": rounded_ratio(
            coalesce_zero("tabs_accepted"), F.col("tabs_shown"), 3
        ),
    }
    return totals_df.withColumns(rate_cols).orderBy(*period_keys, *_BUCKET_KEYS)


def task_totals(events: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the session count and effort metrics for each task."""
    linked_df = events.filter(F.col("task_id").isNotNull())
    return linked_df.groupBy(*extra_keys, "task_id").agg(
        session_count(), *effort_aggs(get_weight_column(events))
    )


def top_tasks(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD, limit: int = 30
) -> DataFrame:
    """Return the top tasks by descending token usage."""
    df, period_keys = scope_to_periods(events, now, period)
    return top_n(
        task_totals(df, period_keys),
        validate_limit(limit, 100),
        [F.desc("tokens"), F.asc("task_id")],
        period_keys,
    )


def untracked_usage(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the session count and total tokens for messages not linked to a task."""
    df, period_keys = scope_to_periods(
        events.filter(is_event_type("message") & F.col("task_id").isNull()), now, period
    )
    return df.groupBy(*period_keys).agg(
        session_count(), F.sum(tokens()).alias("tokens")
    )


def effort_by_task(
    events: DataFrame, now: datetime, period: Names = DEFAULT_PERIOD, limit: int = 30
) -> DataFrame:
    """Return the top tasks by token usage, followed by untracked usage in a row with a null ``task_id``."""
    top_tasks_df = top_tasks(events, now, period, limit)
    return top_tasks_df.unionByName(
        untracked_usage(events, now, period), allowMissingColumns=True
    )


def _count(df: DataFrame, only: Column | None = None) -> Column:
    return event_count(get_weight_column(df), only)


REPORTS = {
    report.__name__: report
    for report in (
        usage_counts,
        top_tools,
        sessions_summary,
        token_usage,
        latency_stats,
        tool_stats,
        stop_reasons,
        productivity_report,
        effort_by_task,
    )
}
