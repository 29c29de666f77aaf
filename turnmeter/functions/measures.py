"""Shared metric expressions that keep definitions consistent across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, UNKNOWN_SESSION
from turnmeter.functions.ratios import rounded_usd

# Maps each token counter to its price column, in USD per million tokens.
PRICE_COLUMNS = dict(
    zip(COUNTERS, ("usd_in", "usd_out", "usd_cache_read", "usd_cache_write"))
)
TOKENS_PER_PRICE = 1_000_000

# Maps each report column to the event type it counts.
TYPE_COUNTS = {"messages": "message", "tool_uses": "tool_use", "errors": "error"}

# Column holding the number of events per row in pre-aggregated data.
WEIGHT_COLUMN = "summarised_events"


def get_weight_column(df: DataFrame) -> Column | None:
    """Return the per-row event count column if ``df`` is pre-aggregated, otherwise None."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else None


def event_count(weight: Column | None, condition: Column | None = None) -> Column:
    """Count events, optionally weighted by ``weight`` and filtered by ``condition``."""
    if weight is None:
        return F.count("*") if condition is None else F.count_if(condition)
    return sum_or_zero(weight if condition is None else F.when(condition, weight))


def is_event_type(*event_types: str) -> Column:
    return F.expr(f"event in ({', '.join(map(repr, event_types))})")


def is_activity() -> Column:
    """Match point-in-time events, excluding daily productivity summaries."""
    return F.expr("event <> 'productivity'")


def in_known_session() -> Column:
    """Return false for the placeholder session, whose events are unrelated to each other."""
    return F.expr(f"session_id <> '{UNKNOWN_SESSION}'")


def tokens() -> Column:
    """Return the sum of a row's four token counters."""
    return F.expr(" + ".join(COUNTERS))


def list_cost() -> Column:
    """Compute a row's list cost from its token counters and price columns; null if prices are missing."""
    return (
        F.expr(
            " + ".join(
                f"{counter} * {price}" for counter, price in PRICE_COLUMNS.items()
            )
        )
        / TOKENS_PER_PRICE
    )


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    return coalesce_zero(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name as the alias."""
    return [F.expr(f"sum({name}) as {name}") for name in names]


def type_counts(weight: Column | None = None) -> list[Column]:
    return [
        event_count(weight, is_event_type(event_type)).alias(name)
        for name, event_type in TYPE_COUNTS.items()
    ]


def time_span_aggs() -> list[Column]:
    return [F.expr("min(ts) as first_seen"), F.expr("max(ts) as last_seen")]


def effort_aggs(weight: Column | None = None) -> list[Column]:
    """Return aggregates for event counts by type, total tokens, and first and last timestamps."""
    return [*type_counts(weight), F.sum(tokens()).alias("tokens"), *time_span_aggs()]


def session_count() -> Column:
    return F.expr("count(distinct session_id) as sessions")


def token_totals(weight: Column | None = None) -> list[Column]:
    """Return aggregates for each token counter, total tokens, billed cost and message count."""
    return [
        *sum_columns(*COUNTERS),
        F.sum(tokens()).alias("total"),
        rounded_usd(sum_or_zero("cost_usd")).alias("cost_usd"),
        event_count(weight).alias("messages"),
    ]


def spend_aggs() -> list[Column]:
    """Return aggregates for total tokens and unrounded billed cost."""
    return [
        sum_or_zero(tokens()).alias("tokens"),
        sum_or_zero("cost_usd").alias("cost_usd"),
    ]
