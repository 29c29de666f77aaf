"""User activity metrics: active time, concurrency, retention and token usage.

Per-user windows run on daily or weekly aggregates, so partition size is bounded by the date range, not event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    is_activity,
    is_event_type,
    coalesce_zero,
    session_count,
    sum_or_zero,
    tokens,
)
from turnmeter.functions.times import MILLISECOND, day_of, elapsed, interval, week_start
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.ordered import (
    previous_non_null,
    with_time_ordered_scans,
    sum_before,
)
from turnmeter.operators.percentiles import percentile_position
from turnmeter.operators.ranking import top_n_with_rank
from turnmeter.operators.reuse import shuffled_once

# Gaps longer than this are excluded from active time.
IDLE_GAP = timedelta(minutes=30)

ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)


def task_active_time(events: DataFrame, idle_gap: timedelta = IDLE_GAP) -> DataFrame:
    """Sum the time between consecutive session events per user and task, excluding gaps above ``idle_gap``."""
    activity = events.filter(is_activity() & in_known_session())
    projected = activity.select("session_id", "ts", "event_id", "user_name", "task_id")
    with_previous_ts = with_time_ordered_scans(
        projected,
        ["session_id"],
        ["ts", "event_id"],
        previous_ts=previous_non_null(F.col("ts")),
    )
    start, end = F.col("previous_ts"), F.col("ts")
    active_ms = F.when(
        end - start <= interval(idle_gap), elapsed(start, end, MILLISECOND)
    )
    return with_previous_ts.groupBy("user_name", "task_id").agg(
        F.count("*").alias("events"),
        session_count(),
        sum_or_zero(active_ms).alias("active_ms"),
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's session count, peak concurrency and the time the peak was first reached.

    A session is open from its first to its last event of the day, inclusive.
    """
    session_spans = (
        events.filter(is_activity() & in_known_session())
        .groupBy(day_of().alias("event_day"), "session_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    boundary_counts = (
        session_spans.select(
            "event_day", F.posexplode(F.array("first", "last")).alias("is_last", "ts")
        )
        .groupBy("event_day", "ts")
        .agg(
            F.sum(1 - F.col("is_last")).alias("opens"), F.sum("is_last").alias("closes")
        )
    )
    still_open = sum_before(F.col("opens") - F.col("closes"))
    running_counts = with_time_ordered_scans(
        boundary_counts, ["event_day"], ["ts"], still_open=still_open
    )
    concurrency = F.col("still_open") + F.col("opens")
    return running_counts.groupBy("event_day").agg(
        F.sum("opens").alias("sessions"),
        F.max(concurrency).alias("peak"),
        F.min_by("ts", F.struct(-concurrency, "ts")).alias("peak_at"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts for each day with activity.

    Each active day is forward-filled only until the user's next active day. This yields at most
    one row per user and day, so no distinct counts are needed.
    """
    active_days = (
        events.filter(is_activity())
        .select("user_name", day_of().alias("active_day"))
        .distinct()
    )
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("user_name").orderBy("active_day")
    )
    fill_days = F.least(
        F.datediff(next_active_day, "active_day"), F.lit(max(ACTIVE_USER_WINDOW_DAYS))
    )
    return (
        active_days.withColumn("reach", fill_days)
        .withColumn("days_since", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("active_day", "days_since").alias("event_day"))
        .agg(
            *(
                F.count_if(F.col("days_since") < days).alias(f"users_{days}d")
                for days in ACTIVE_USER_WINDOW_DAYS
            )
        )
        .filter(F.col("users_1d") > 0)
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly user retention for cohorts defined by source and first active week."""
    active_weeks = (
        events.filter(is_activity())
        .select("source", "user_name", week_start().alias("week"))
        .distinct()
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_activity = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("source", "user_name"))
        )
        .groupBy("source", "cohort_week", weeks_since)
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = (
        F.max("active_users")
        .over(Window.partitionBy("source", "cohort_week"))
        .alias("cohort_users")
    )
    return cohort_activity.select(
        "source", "cohort_week", "weeks_since", cohort_size, "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def token_spikes(
    events: DataFrame,
    factor: float = 3,
    lookback_days: int = 28,
    min_history_days: int = 3,
) -> DataFrame:
    """Return the days on which a user's token usage exceeded ``factor`` times their trailing daily median."""
    daily_tokens = (
        events.filter(is_event_type("message"))
        .groupBy("user_name", day_of().alias("event_day"))
        .agg(F.sum(tokens()).alias("tokens"))
    )
    lookback_window = (
        Window.partitionBy("user_name")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-lookback_days, -1)
    )
    history_days = F.size("recent")
    median_tokens = F.col("usual_tokens")
    return (
        daily_tokens.withColumn(
            "recent", F.sort_array(F.collect_list("tokens").over(lookback_window))
        )
        .withColumn("history_days", history_days)
        .withColumn(
            "usual_tokens",
            F.get("recent", percentile_position(50, history_days).cast("int")),
        )
        .filter(
            (history_days >= min_history_days)
            & (median_tokens > 0)
            & (F.col("tokens") > median_tokens * factor)
        )
        .withColumn("ratio", F.col("tokens") / median_tokens)
        .drop("recent")
    )


def top_sessions_per_project(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each project's top sessions by token usage, with their share of the project total."""
    messages = events.filter(
        is_event_type("message") & F.col("project").isNotNull() & in_known_session()
    )
    group_keys = ["project", "session_id"]
    totals = messages.groupBy(*group_keys).agg(
        F.count("*").alias("messages"), F.sum(tokens()).alias("tokens")
    )
    session_totals = shuffled_once(totals, group_keys)
    project_totals = session_totals.groupBy("project").agg(
        F.sum("tokens").alias("project_tokens")
    )
    share = F.try_divide("tokens", "project_tokens").alias("project_share")
    return (
        top_n_with_rank(
            session_totals, limit, [F.desc("tokens"), F.asc("session_id")], ["project"]
        )
        .join(project_totals, "project")
        .select("project", "place", "session_id", "messages", "tokens", share)
    )


def model_trends(events: DataFrame) -> DataFrame:
    """Return each model's weekly token share, week-over-week token change, and truncation and refusal rates."""
    reason = F.col("stop_reason")
    rate_reasons = {"truncation_rate": "max_tokens", "refusal_rate": "refusal"}
    weekly_stats = (
        with_meta(events.filter(is_event_type("message")), {"stop_reason": "string"})
        .groupBy(week_start().alias("week_start"), "model")
        .agg(
            F.count("*").alias("messages"),
            F.sum(tokens()).alias("tokens"),
            *(
                F.try_divide(F.count_if(reason == value), F.count(reason)).alias(name)
                for name, value in rate_reasons.items()
            ),
        )
    )
    previous_week_window = (
        Window.partitionBy("model")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.select(
        "week_start",
        "model",
        "messages",
        "tokens",
        F.try_divide(
            "tokens", F.sum("tokens").over(Window.partitionBy("week_start"))
        ).alias("token_share"),
        (
            F.col("tokens") - coalesce_zero(F.sum("tokens").over(previous_week_window))
        ).alias("token_change"),
        *rate_reasons,
    )
