"""Usage cost analyses based on billed amounts and list prices.

Cost is linear in the token counters, so messages are pre-aggregated by model before joining the price
table. This prevents popular models from causing join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, EDITOR_SOURCE
from turnmeter.functions.measures import (
    TOKENS_PER_PRICE,
    in_known_session,
    is_event_type,
    list_cost,
    sum_or_zero,
    sum_columns,
    tokens,
)
from turnmeter.functions.times import day_of
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_time_ordered_scans,
)
from turnmeter.operators.reuse import materialize


def cost_by_model(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate list and billed cost by month, source and model, with their ratio over billed messages."""
    is_billed = F.col("is_billed")
    events_with_month = events.withColumn("month_start", F.trunc(day_of(), "month"))
    return (
        _priced_usage(events_with_month, prices, ["month_start", "source"])
        .groupBy("month_start", "source", "model")
        .agg(
            *sum_columns("messages"),
            F.sum(tokens()).alias("tokens"),
            *sum_columns("list_usd"),
            sum_or_zero(F.when(is_billed, F.col("messages"))).alias("billed_messages"),
            *sum_columns("billed_usd"),
            F.try_divide(
                F.sum("billed_usd"), F.sum(F.when(is_billed, F.col("list_usd")))
            ).alias("billed_to_list"),
        )
    )


def task_cost(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each task's cost and share of the total, falling back to list prices for unbilled messages."""
    is_unbilled = ~F.col("is_billed")
    costs = materialize(
        _priced_usage(events, prices, ["task_id"])
        .groupBy("task_id")
        .agg(
            *sum_columns("messages"),
            sum_or_zero(
                F.when(is_unbilled & F.col("list_usd").isNull(), F.col("messages"))
            ).alias("unpriced_messages"),
            sum_or_zero("billed_usd").alias("billed_usd"),
            sum_or_zero(F.when(is_unbilled, F.col("list_usd"))).alias("estimated_usd"),
        )
        .withColumn("total_usd", F.col("billed_usd") + F.col("estimated_usd"))
    )
    return costs.withColumn(
        "cost_share", F.try_divide("total_usd", costs.agg(F.sum("total_usd")).scalar())
    )


def _priced_usage(
    events: DataFrame, prices: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate messages by ``group_keys``, model and billing status, with billed and list cost."""
    usage = (
        events.filter(is_event_type("message"))
        .groupBy(*group_keys, "model", F.col("cost_usd").isNotNull().alias("is_billed"))
        .agg(
            F.count("*").alias("messages"),
            *sum_columns(*COUNTERS),
            F.sum("cost_usd").alias("billed_usd"),
        )
    )
    return usage.join(prices, "model", "left").withColumn("list_usd", list_cost())


def cache_efficiency(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the prompt cache hit rate and cost savings per project and model."""
    reads = F.col("cache_read")
    writes = F.col("cache_write")
    input_price = F.col("usd_in")
    usage = (
        events.filter(is_event_type("message"))
        .groupBy("project", "model")
        .agg(
            F.count("*").alias("messages"),
            F.count_if((reads == 0) & (writes > 0)).alias("cold_messages"),
            F.sum(F.col("tokens_in") + reads + writes).alias("prompt_tokens"),
            *sum_columns("cache_read", "cache_write"),
        )
    )
    savings = reads * (input_price - F.col("usd_cache_read")) + writes * (
        input_price - F.col("usd_cache_write")
    )
    return usage.join(prices, "model", "left").select(
        "project",
        "model",
        "messages",
        "cold_messages",
        "prompt_tokens",
        F.try_divide(reads, "prompt_tokens").alias("hit_rate"),
        (savings / TOKENS_PER_PRICE).alias("saved_usd"),
    )


def spend_per_accepted_line(events: DataFrame) -> DataFrame:
    """Compute billed editor spend per accepted line of code for each email address."""
    is_message = is_event_type("message")
    is_productivity = is_event_type("productivity")
    meta_schema = {
        "cursorEmail": "string",
        "email": "string",
        "acceptedLinesAdded": "bigint",
    }
    return (
        with_meta(
            events.filter(
                (F.col("source") == EDITOR_SOURCE) & (is_message | is_productivity)
            ),
            meta_schema,
        )
        .withColumn(
            "email", F.when(is_message, F.col("cursorEmail")).otherwise(F.col("email"))
        )
        .filter(F.col("email") != "")
        .groupBy("email")
        .agg(
            F.count_if(is_message).alias("messages"),
            sum_or_zero(F.when(is_message, tokens())).alias("tokens"),
            sum_or_zero(F.when(is_message, F.col("cost_usd"))).alias("cost_usd"),
            F.count_if(is_productivity).alias("productivity_rows"),
            sum_or_zero(F.when(is_productivity, F.col("acceptedLinesAdded"))).alias(
                "lines_accepted"
            ),
        )
        .withColumn("usd_per_line", F.try_divide("cost_usd", "lines_accepted"))
    )


def editor_usage_by_task(events: DataFrame) -> DataFrame:
    """Aggregate billed editor messages, which have no task or project, by their turn's task and project.

    Each message is attributed to the next stop event in its session, or the last one if none follows.
    """
    is_request = is_event_type("message") & F.col("task_id").isNull()
    is_stop = is_event_type("stop") & in_known_session()
    stop = F.col("stop")
    usage_by_timestamp = (
        events.filter((F.col("source") == EDITOR_SOURCE) & (is_request | is_stop))
        .groupBy("session_id", "ts")
        .agg(
            F.count_if(is_request).alias("messages"),
            F.sum(F.when(is_request, tokens())).alias("tokens"),
            sum_or_zero(F.when(is_request, F.col("cost_usd"))).alias("cost_usd"),
            F.min_by(
                F.struct("task_id", "project"), F.when(is_stop, F.col("event_id"))
            ).alias("stop"),
        )
    )
    return (
        with_time_ordered_scans(
            usage_by_timestamp,
            ["session_id"],
            ["ts"],
            next_stop=next_non_null(stop),
            last_stop=previous_non_null(stop),
        )
        .filter(F.col("messages") > 0)
        .withColumn("turn", F.coalesce(stop, "next_stop", "last_stop"))
        .groupBy(
            F.col("turn").isNotNull().alias("has_turn"), "turn.task_id", "turn.project"
        )
        .agg(*sum_columns("messages", "tokens", "cost_usd"))
    )
