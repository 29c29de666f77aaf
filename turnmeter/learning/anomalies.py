"""Detect anomalous sessions: excessive token usage, tool loops, high error rates or unusual latency.

The baseline is the mean and covariance of normal sessions' features, and a session's score is its
Mahalanobis distance from it. This flags unusual combinations even when no single feature is extreme.
Low usage is not a concern, so each feature is clipped at one standard deviation below its mean.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    is_activity,
    is_event_type,
    coalesce_zero,
    sum_columns,
    tokens,
    type_counts,
)
from turnmeter.learning.saved import load_parameters, save_parameters
from turnmeter.operators.json_objects import with_meta
from turnmeter.operators.ranking import numbered
from turnmeter.operators.reuse import materialize

# SQL expression for each feature over session metrics. Ratios are smoothed so tiny sessions are not flagged.
FEATURES = {
    "length": "log1p(messages)",
    "tokens_per_message": "log1p(try_divide(tokens, messages))",
    "tool_calls_per_message": "log1p(tool_uses / (messages + 3))",
    "one_tool_repeated": "top_tool_uses / (tool_uses + 10)",
    "error_share": "log1p(errors / (tool_uses + 10))",
    "latency": "log1p(avg_latency_ms / 1000)",
}
# Square root of the 99.9% chi-squared quantile for six features: one normal session in 1,000 exceeds it.
ANOMALY_THRESHOLD = 4.74
# Added to every variance so that a near-constant feature cannot dominate the score.
VARIANCE_FLOOR = 1e-3

_METRIC_COLUMNS = ("messages", "tool_uses", "errors", "tokens")


@dataclass(frozen=True)
class BaselineModel:
    """Feature means and covariance of normal sessions."""

    means: Sequence[float]
    covariance: Sequence[Sequence[float]]

    def scored(self, sessions: DataFrame) -> DataFrame:
        """Add the anomaly ``score`` and ``main_reason``, the feature that contributes most to it."""
        precision = F.from_json(
            F.lit(json.dumps(np.linalg.inv(self.covariance).tolist())),
            "array<array<double>>",
        )
        lower_bounds = F.lit((-np.sqrt(np.diag(self.covariance))).tolist())
        deviations = F.col("offsets")
        contributions = F.col("parts")
        top_feature_index = F.array_position(
            contributions, F.array_max(contributions)
        ).cast("int")
        return (
            sessions.withColumn(
                "offsets",
                F.zip_with(
                    _center_features(self.means),
                    lower_bounds,
                    lambda x, bound: F.greatest(x, bound),
                ),
            )
            .withColumn(
                "parts",
                F.zip_with(
                    deviations, precision, lambda x, row: x * _dot(row, deviations)
                ),
            )
            .withColumn("score", F.sqrt(F.abs(_array_sum(contributions))))
            .withColumn(
                "main_reason", F.element_at(F.lit(list(FEATURES)), top_feature_index)
            )
        )


def session_features(events: DataFrame) -> DataFrame:
    """Compute metrics and features for each known session."""
    activity = events.filter(is_activity() & in_known_session())
    return (
        with_meta(activity, {"latency_ms": "bigint"}, only=is_event_type("message"))
        .groupBy(
            "session_id",
            F.when(is_event_type("tool_use"), F.col("tool")).alias("called_tool"),
        )
        .agg(
            *type_counts(),
            F.sum(tokens()).alias("tokens"),
            F.count("latency_ms").alias("timed"),
            F.sum("latency_ms").alias("waited"),
        )
        .groupBy("session_id")
        .agg(
            *sum_columns(*_METRIC_COLUMNS),
            F.max("tool_uses").alias("top_tool_uses"),
            F.try_divide(F.sum("waited"), F.sum("timed")).alias("avg_latency_ms"),
        )
        .withColumns({name: F.expr(feature) for name, feature in FEATURES.items()})
    )


def rank_sessions(events: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the baseline, and return all sessions with a ``rank``, where 1 is the most anomalous."""
    spark = events.sparkSession
    sessions = materialize(session_features(events))
    # Refit without the outliers found by the first fit, so they do not inflate the baseline covariance.
    inliers = (
        _fit_baseline(sessions)
        .scored(sessions)
        .filter(F.col("score") <= ANOMALY_THRESHOLD)
    )
    save_parameters(spark, asdict(_fit_baseline(inliers)), model_path)

    scores = score_sessions(sessions, model_path)
    with numbered(scores, "rank", [F.desc("score"), "session_id"], start=1) as (
        ranked,
        _,
    ):
        return materialize(ranked.select("rank", *scores.columns)).orderBy("rank")


def score_sessions(sessions: DataFrame, model_path: str) -> DataFrame:
    """Score training or unseen ``session_features`` rows against the saved baseline."""
    baseline = BaselineModel(**load_parameters(sessions.sparkSession, model_path))
    is_unusual = (F.col("score") > ANOMALY_THRESHOLD).alias("is_unusual")
    return baseline.scored(sessions).select(
        "session_id",
        "score",
        is_unusual,
        "main_reason",
        *_METRIC_COLUMNS,
        "top_tool_uses",
        "avg_latency_ms",
    )


def _fit_baseline(sessions: DataFrame) -> BaselineModel:
    means = sessions.agg(
        F.array(*(coalesce_zero(F.avg(name)) for name in FEATURES))
    ).first()[0]
    dim = len(FEATURES)
    cov_exprs = [
        f"coalesce(avg(offsets[{row}] * offsets[{column}]), 0)"
        for row, column in np.ndindex(dim, dim)
    ]
    cov_values = (
        sessions.withColumn("offsets", _center_features(means))
        .selectExpr(*cov_exprs)
        .first()
    )
    return BaselineModel(
        means,
        (
            np.reshape(list(cov_values), (dim, dim)) + VARIANCE_FLOOR * np.eye(dim)
        ).tolist(),
    )


def _center_features(means: Sequence[float]) -> Column:
    """Subtract each feature's mean. Missing values, such as an editor session's latency, become 0."""
    return F.array(
        *(coalesce_zero(F.col(name) - mean) for name, mean in zip(FEATURES, means))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))
