"""Predict turn latency from the model and token counts to detect slowdowns.

Log latency is regressed on the log token counts, with an offset per model.
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS
from turnmeter.functions.measures import coalesce_zero
from turnmeter.functions.times import time_literal
from turnmeter.learning.features import log_count
from turnmeter.learning.saved import load_parameters, save_parameters
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.reuse import materialize
from turnmeter.plans.latency import turns_with_latency
from turnmeter.storage.table import empty_dataframe

# Pseudo-count that shrinks offsets toward 0, so rare and unseen models fall back to the average.
PRIOR_TURNS = 5

_SCORE_SCHEMA = {
    "event_id": "bigint",
    "latency_ms": "bigint",
    "expected_ms": "double",
    "slowdown": "double",
}
_LOG_FEATURES = tuple(f"log_{counter}" for counter in COUNTERS)
# Numerical guard only: keeps predictions and slowdown ratios within the range of a double.
_MAX_EXPONENT = 600.0
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LatencyCheck:
    """Scored turns and their mean ``|ln(slowdown)|``, which is None if no turns were scored."""

    scores: DataFrame
    mean_log_error: float | None


def check_latency(events: DataFrame, since: datetime, model_path: str) -> LatencyCheck:
    """Train on the turns before ``since``, save the model, and score the remaining turns."""
    measured = turns_with_latency(events).filter(F.col("latency_ms") > 0)
    turns = materialize(
        measured.select("event_id", "ts", "model", *COUNTERS, "latency_ms")
    )
    is_train = F.col("ts") < time_literal(since)
    if not train_latency_model(turns.filter(is_train), model_path):
        return LatencyCheck(empty_dataframe(events.sparkSession, _SCORE_SCHEMA), None)
    scores = score_turns(turns.filter(~is_train), model_path)
    error = scores.agg(F.avg(F.abs(F.ln("slowdown")))).first()[0]
    _log.info("mean |ln(slowdown)| of the turns since %s: %s", since, error)
    return LatencyCheck(scores, error)


def train_latency_model(turns: DataFrame, model_path: str) -> bool:
    """Fit and save a model of ``latency_ms``, which must be positive. Return False if there are no turns.

    Slopes are fitted on values centered on their per-model means, so the regression stays small
    regardless of the number of models. Each model then gets its own offset.
    """
    if not (count := turns.count()):
        return False
    labeled = _with_log_features(turns).withColumn("label", F.ln("latency_ms"))
    means = (F.avg(name).alias(f"mean_{name}") for name in ("label", *_LOG_FEATURES))
    model_stats = materialize(
        labeled.groupBy("named").agg(F.count("*").alias("turns"), *means)
    )
    label, *features = (
        F.col(name) - F.col(f"mean_{name}") for name in ("label", *_LOG_FEATURES)
    )
    examples = lookup_join(labeled, model_stats, "named", "event_id").select(
        label, array_to_vector(F.array(*features))
    )
    regression = LinearRegression(
        regParam=PRIOR_TURNS / count, standardization=False, solver="normal"
    )
    slopes = (
        regression.fit(examples.toDF("label", "features"))
        .coefficients.toArray()
        .tolist()
    )

    intercept = F.col("mean_label") - _weighted_sum(slopes, "mean_")
    weight = F.col("turns")
    (global_intercept,) = model_stats.agg(F.sum(intercept * weight) / count).first()
    spark = turns.sparkSession
    folder = f"offsets-{uuid.uuid4().hex}"
    offset = (intercept - global_intercept) * weight / (weight + PRIOR_TURNS)
    model_stats.select("named", offset.alias("offset")).write.parquet(
        f"{model_path}/{folder}"
    )
    save_parameters(
        spark,
        {"slopes": slopes, "usual": global_intercept, "offsets": folder},
        model_path,
    )
    return True


def score_turns(turns: DataFrame, model_path: str) -> DataFrame:
    """Return each turn's ``expected_ms`` from the saved model and its ``slowdown`` (actual / expected)."""
    parameters = load_parameters(turns.sparkSession, model_path)
    offsets = turns.sparkSession.read.parquet(f"{model_path}/{parameters['offsets']}")
    exponent = (
        parameters["usual"]
        + coalesce_zero("offset")
        + _weighted_sum(parameters["slopes"])
    )
    expected = F.exp(
        F.least(F.greatest(exponent, F.lit(-_MAX_EXPONENT)), F.lit(_MAX_EXPONENT))
    )
    return lookup_join(_with_log_features(turns), offsets, "named", "event_id").select(
        "event_id",
        "latency_ms",
        expected.alias("expected_ms"),
        (F.col("latency_ms") / expected).alias("slowdown"),
    )


def _with_log_features(turns: DataFrame) -> DataFrame:
    # Wrap the model in a struct to get a null-safe join key.
    return turns.withColumns(
        {
            "named": F.struct("model"),
            **dict(zip(_LOG_FEATURES, map(log_count, COUNTERS))),
        }
    )


def _weighted_sum(slopes: list[float], prefix: str = "") -> Column:
    return sum(
        slope * F.col(prefix + feature) for slope, feature in zip(slopes, _LOG_FEATURES)
    )
