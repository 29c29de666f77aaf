"""Shared report parameters: period, grouping and limit."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.times import as_utc, day_literal, time_literal

# Lookback of each period, in days.
PERIOD_DAYS = {"24h": 1, "7d": 7, "30d": 30, "all": None}
PERIODS = tuple(PERIOD_DAYS)
DEFAULT_PERIOD = "7d"

# One period or grouping name, or several to compute in a single scan.
Names = str | Sequence[str]


def validate_choice(param_name: str, value: str, choices: Collection[str]) -> str:
    if value not in choices:
        raise ValueError(
            f"unknown {param_name} {value!r}; choose from {', '.join(choices)}"
        )
    return value


def validate_limit(limit: int, max_limit: int) -> int:
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= max_limit
    ):
        raise ValueError(
            f"limit must be a whole number from 1 to {max_limit}, not {limit!r}"
        )
    return limit


def period_start(now: datetime, period: str, *, exact: bool = False) -> datetime | None:
    """Return the start of a period, truncated to midnight UTC unless ``exact``. Periods have no upper bound."""
    days = PERIOD_DAYS[validate_choice("period", period, PERIODS)]
    if days is None:
        return None
    start = as_utc(now) - timedelta(days=days)
    return start if exact else datetime.combine(start.date(), time.min)


def filter_by_period(
    events: DataFrame, now: datetime, period: str, *, exact: bool = False
) -> DataFrame:
    """Filter events to a period, with partition pruning if the table is partitioned by day."""
    return events.filter(
        _since_predicate(events, period_start(now, period, exact=exact))
    )


def filter_by_date_range(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Filter events to ``[start, end)``, both at midnight. Both bounds are pushed down to the scan."""
    events = events.filter(
        _since_predicate(events, start) & (F.col("ts") < time_literal(end))
    )
    return (
        events.filter(F.col("event_day") < day_literal(end.date()))
        if "event_day" in events.columns
        else events
    )


def explode_periods(
    df: DataFrame, now: datetime, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Explode each event or daily summary into one row per ``period`` that contains it."""
    period_starts = {period: period_start(now, period) for period in periods}
    earliest_start = (
        None if None in period_starts.values() else min(period_starts.values())
    )
    matching_periods = F.array(
        *(
            F.when(_since_predicate(df, start), period)
            for period, start in period_starts.items()
        )
    )
    return (
        df.filter(_since_predicate(df, earliest_start))
        .withColumn("period", F.explode(matching_periods))
        .dropna(subset="period")
    )


def scope_to_periods(
    events: DataFrame, now: datetime, period: Names
) -> tuple[DataFrame, list[str]]:
    """Return the events in scope and the extra grouping keys: ``["period"]`` for a sequence of periods, else none."""
    if isinstance(period, str):
        return filter_by_period(events, now, period), []
    return explode_periods(events, now, period), ["period"]


def explode_groupings(
    df: DataFrame, group_by: Names, groupings: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per selected grouping, adding ``group_by`` and ``bucket`` columns.

    ``groupings`` maps each allowed grouping name to the SQL expression for its bucket.
    """
    grouping_names = [group_by] if isinstance(group_by, str) else group_by
    buckets = [
        F.struct(
            F.lit(validate_choice("grouping", name, groupings)).alias("group_by"),
            F.expr(groupings[name]).cast("string").alias("bucket"),
        )
        for name in grouping_names
    ]
    return df.select("*", F.inline(F.array(*buckets)))


def _since_predicate(df: DataFrame, start: datetime | None) -> Column:
    condition = F.lit(True)
    if start and "event_day" in df.columns:
        condition &= F.col("event_day") >= day_literal(start.date())
    if start and "ts" in df.columns:
        condition &= F.col("ts") >= time_literal(start)
    return condition
