"""Entry points that run the models on the tables in ``data_dir``, saving fitted models to the scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnmeter.functions.times import as_utc
from turnmeter.learning import (
    anomalies,
    forecast,
    latency,
    prices,
    segments,
    suggestions,
)
from turnmeter.plans.parameters import period_start
from turnmeter.sources.tables import AS_OF, read_events, read_table
from turnmeter.storage.scratch import new_scratch_path


def implied_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's effective price per token type, so that unbilled usage can be priced."""
    return prices.learn_prices(
        read_events(spark, data_dir), new_scratch_path(spark, "learned_prices")
    )


def expected_turn_latency(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return actual and expected latency for the last week's turns, training on all earlier turns."""
    model_path = new_scratch_path(spark, "latency_model")
    return latency.check_latency(
        read_events(spark, data_dir), period_start(now, "7d"), model_path
    ).scores


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions into four usage segments."""
    return segments.segment_sessions(
        read_events(spark, data_dir), new_scratch_path(spark, "segmentation")
    )


def token_forecast(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Forecast each project's token usage for today and the next six days, for budgeting."""
    return forecast.forecast_tokens(read_events(spark, data_dir), as_utc(now).date())


def untracked_task_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely task for each unlinked session, with a confidence score."""
    states = read_table(spark, data_dir, "task_states")
    return suggestions.suggest_tasks(
        read_events(spark, data_dir), states, new_scratch_path(spark, "task_model")
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sessions by descending anomaly score, each with its top contributing feature."""
    return anomalies.rank_sessions(
        read_events(spark, data_dir), new_scratch_path(spark, "normal_sessions")
    )
