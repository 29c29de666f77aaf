"""Cluster sessions with k-means into usage segments, such as short chats and long tool-heavy runs.

Centroids are initialized from equal-frequency buckets of sessions by message count. Each iteration can
only improve on that split, and the result is deterministic. MLlib's k-means does not accept initial
centroids, so the algorithm is implemented here with one aggregation per iteration.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    is_event_type,
    sum_or_zero,
    sum_columns,
)
from turnmeter.learning.features import log_count
from turnmeter.learning.saved import load_parameters, save_parameters
from turnmeter.operators.ranking import numbered
from turnmeter.operators.reuse import materialize

FEATURES = ("messages", "tool_uses", "tokens_out")
SEGMENTS = 4
# K-means has converged when another iteration would reassign at most this fraction of sessions.
CONVERGENCE_TOLERANCE = 0.01
MAX_STEPS = 200

_SCALED_FEATURES = tuple(f"{feature}_scaled" for feature in FEATURES)
# A squared distance below this is floating-point noise.
_SQUARED_DISTANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class Segmentation:
    """Means and standard deviations of the log features, and the centroids in standardized units."""

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]]

    def scaled(self, sessions: DataFrame) -> DataFrame:
        scaling = zip(_SCALED_FEATURES, FEATURES, self.means, self.spreads)
        return sessions.withColumns(
            {
                column: (log_count(name) - mean) / std if std else F.lit(0.0)
                for column, name, mean, std in scaling
            }
        )


def session_size_features(events: DataFrame) -> DataFrame:
    """Compute features for each known session with at least one message."""
    is_message = is_event_type("message")
    sessions = (
        events.filter(in_known_session() & is_event_type("message", "tool_use"))
        .groupBy("session_id")
        .agg(
            F.count_if(is_message).alias("messages"),
            F.count_if(~is_message).alias("tool_uses"),
            sum_or_zero(F.when(is_message, F.col("tokens_out"))).alias("tokens_out"),
        )
    )
    return sessions.filter(F.col("messages") > 0)


def segment_sessions(
    events: DataFrame, model_path: str, segments: int = SEGMENTS
) -> DataFrame:
    """Fit and save a segmentation, and return every session with its ``segment``."""
    sessions = materialize(session_size_features(events))
    save_parameters(
        events.sparkSession, asdict(fit_segments(sessions, segments)), model_path
    )
    return assign_segments(sessions, model_path)


def assign_segments(sessions: DataFrame, model_path: str) -> DataFrame:
    """Assign training or unseen ``session_size_features`` rows to the segment with the nearest saved centroid."""
    model = Segmentation(**load_parameters(sessions.sparkSession, model_path))
    return model.scaled(sessions).select(
        *sessions.columns, _nearest_centroid(model.centres)["segment"].alias("segment")
    )


def fit_segments(sessions: DataFrame, segments: int = SEGMENTS) -> Segmentation:
    log_features = [log_count(feature) for feature in FEATURES]
    stds = [
        F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)
        for column in log_features
    ]
    count, means, stds = sessions.agg(
        F.count("*"), F.array(*map(F.avg, log_features)), F.array(*stds)
    ).first()
    model = Segmentation(means, stds, [[0.0] * len(FEATURES)])
    if not count:
        return model
    scaled = model.scaled(sessions)
    points = materialize(
        scaled.groupBy(*_SCALED_FEATURES).agg(F.count("*").alias("weight"))
    )
    return replace(
        model, centres=_run_kmeans(points, _init_centroids(scaled, segments), segments)
    )


def _init_centroids(scaled: DataFrame, segments: int) -> list[list[float]]:
    """Return the centroids of equal-frequency buckets by message count. The first buckets take any remainder."""
    with numbered(scaled, "place", ["messages", "session_id"]) as (ranked, count):
        bucket_size, remainder = divmod(count, segments)
        starts = [
            bucket * bucket_size + min(bucket, remainder) for bucket in range(segments)
        ]
        bucket = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("place")))
        return [
            centroid
            for _, centroid in sorted(
                ranked.groupBy(bucket)
                .agg(F.array(*map(F.avg, _SCALED_FEATURES)))
                .collect()
            )
        ]


def _run_kmeans(
    points: DataFrame, centres: list[list[float]], segments: int
) -> list[list[float]]:
    """Update each centroid to the weighted mean of its points until the cluster assignments converge."""
    mean = F.array(
        *(
            F.expr(f"sum({column} * weight) / sum(weight)")
            for column in _SCALED_FEATURES
        )
    ).alias("mean")
    farthest = F.max(F.array("nearest.distance", *_SCALED_FEATURES)).alias("worst")
    reassigned = F.expr(
        "sum(if(nearest.segment = earlier.segment, 0, weight)) as moved"
    )
    previous = None
    for _ in range(MAX_STEPS):
        assigned = points.withColumns(
            {
                "nearest": _nearest_centroid(centres),
                "earlier": _nearest_centroid(previous or centres),
            }
        )
        clusters = sorted(
            assigned.groupBy("nearest.segment")
            .agg(mean, farthest, reassigned, *sum_columns("weight"))
            .collect()
        )
        if previous and sum(
            cluster.moved for cluster in clusters
        ) <= CONVERGENCE_TOLERANCE * sum(cluster.weight for cluster in clusters):
            return previous
        previous = centres
        centres = [cluster.mean for cluster in clusters]
        distance, *point = max(cluster.worst for cluster in clusters)
        if len(centres) < segments and distance > _SQUARED_DISTANCE_EPSILON:
            # Reseed an empty cluster at the point farthest from its centroid.
            previous, centres = None, [*centres, point]
    raise RuntimeError(f"the segments have not settled after {MAX_STEPS} steps")


def _nearest_centroid(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    distance = " + ".join(
        f"pow({column} - centre[{index}], 2)"
        for index, column in enumerate(_SCALED_FEATURES)
    )
    return F.expr(f"""
        array_min(transform(
            from_json('{json.dumps(centres)}', 'array<array<double>>'),
            (centre, segment) -> named_struct('distance', {distance}, 'segment', segment)
        ))
    """)
