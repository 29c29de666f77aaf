"""Turn latency metrics shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import is_event_type, get_weight_column
from turnmeter.functions.ratios import rounded_ratio
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.percentiles import exact_percentiles

LATENCY_PERCENTS = {"p50_ms": 50, "p95_ms": 95}


def turns_with_latency(events: DataFrame) -> DataFrame:
    """Extract ``latency_ms`` from the ``meta`` of message events, dropping those without it."""
    turns_df = with_meta(
        events.filter(is_event_type("message")), {"latency_ms": "bigint"}
    )
    return turns_df.filter(F.col("latency_ms").isNotNull())


def aggregate_latency(turns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the turn count and the mean, median, 95th percentile and maximum latency per group."""
    return exact_percentiles(
        turns_df, keys, "latency_ms", LATENCY_PERCENTS, get_weight_column(turns_df)
    ).select(
        *keys,
        F.col("count").alias("turns"),
        rounded_ratio(F.col("sum"), F.col("count"), 0).alias("avg_ms"),
        *LATENCY_PERCENTS,
        F.col("max").alias("max_ms"),
    )
