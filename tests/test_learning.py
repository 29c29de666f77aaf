"""Test the models on synthetic events with known ground truth and on held-out sample data."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import at, event, task_state, collect_tuples
from turnmeter.events import COUNTERS
from turnmeter.insights.costs import task_cost
from turnmeter.learning import (
    anomalies,
    forecast,
    latency,
    prices,
    segments,
    suggestions,
)
from turnmeter.sources.tables import read_table


@pytest.fixture
def random():
    return Random(11)


def test_learned_prices_match_non_negative_least_squares(
    spark, table, random, tmp_path
):
    true_prices = {"exact": [3, 15, 0.3, 3.75], "would be negative": [3, 15, -0.5, 0]}
    counts = np.array(
        [[random.randint(500, 5000) for _ in COUNTERS] for _ in range(200)]
    )
    events = [
        event(
            model=model,
            cost_usd=float(row @ rates / 1e6),
            **dict(zip(COUNTERS, row.tolist())),
        )
        for model, rates in true_prices.items()
        for row in counts
    ]
    events += [
        event(model="one row", tokens_in=10, tokens_out=10, cost_usd=0.5),
        event(model="no tokens", cost_usd=0.25),
    ]
    events += [
        event(model="exact", tokens_in=9, cost_usd=cost)
        for cost in (None, 0.0, -1.0, math.inf, math.nan)
    ]
    events = table("usage_events", events)
    learned_prices = {
        row.model: row for row in prices.learn_prices(events, tmp_path).collect()
    }

    assert learned_prices["exact"][1:] == pytest.approx(
        (200, *true_prices["exact"], 0), abs=1e-6
    )
    assert (
        learned_prices["one row"].rmse_usd,
        learned_prices["no tokens"].rmse_usd,
    ) == pytest.approx((0, 0.25), abs=1e-9)

    costs = counts @ true_prices["would be negative"]
    coefficients = np.zeros(4)
    for step in range(4000):
        column = counts[:, step % 4]
        coefficients[step % 4] = max(
            0,
            coefficients[step % 4]
            + column @ (costs - counts @ coefficients) / (column @ column),
        )
    assert learned_prices["would be negative"][2:6] == pytest.approx(
        coefficients, abs=1e-6
    )
    assert task_cost(
        events, prices.price_table(spark, tmp_path).read()
    ).first().estimated_usd == pytest.approx(27e-6)


def test_latency_model_detects_slowdown_in_held_out_turns(table, random, tmp_path):
    def make_latency_event(model: str | None, days: int, slowdown: float = 1) -> dict:
        tokens = random.randint(10, 4000)
        baseline_ms = {"small": 30, "large": 120}.get(model, 60) * (1 + tokens) ** 0.75
        meta = {
            "latency_ms": round(baseline_ms * slowdown * random.lognormvariate(0, 0.05))
        }
        return event(
            model=model, ts=at(days=days), tokens_out=tokens, tokens_in=-1, meta=meta
        )

    train_events = [
        make_latency_event(model, -9)
        for model in ("small", "large")
        for _ in range(500)
    ]
    holdout_events = [
        make_latency_event("small", 1),
        make_latency_event("large", 1),
        make_latency_event("large", 1, slowdown=5),
        make_latency_event("unseen", 1),
        make_latency_event(None, 1),
    ]
    evaluation = latency.check_latency(
        table(
            "usage_events",
            [*train_events, *holdout_events, event(meta={"latency_ms": 0})],
        ),
        at(),
        tmp_path,
    )

    slowdowns = [
        slowdown
        for _, slowdown in collect_tuples(evaluation.scores, "event_id", "slowdown")
    ]
    assert slowdowns == pytest.approx([1, 1, 5, 1, 1], rel=0.2)
    assert evaluation.mean_log_error == pytest.approx(np.abs(np.log(slowdowns)).mean())
    assert latency.check_latency(
        table("usage_events", holdout_events), at(), tmp_path
    ).scores.isEmpty()


def session(
    session_id: str, messages: int, tool_uses: int, tokens_out: int
) -> list[dict]:
    turns = [
        event(session_id=session_id, tokens_out=0 if i else tokens_out)
        for i in range(messages)
    ]
    return turns + [event("tool_use", session_id=session_id) for _ in range(tool_uses)]


def test_segmentation_raises_when_it_does_not_converge(table, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment_sessions(
            table("usage_events", session("a", 1, 1, 1) + session("b", 2, 0, 9)),
            tmp_path,
        )


def test_segmentation_converges_and_beats_session_length_baseline(
    table, random, tmp_path
):
    sizes = [
        (
            random.randint(1, 20),
            int(random.expovariate(0.1)),
            int(random.lognormvariate(7, 2)),
        )
        for _ in range(301)
    ]
    events = [row for i, size in enumerate(sizes) for row in session(f"s{i}", *size)]
    segments_df = segments.segment_sessions(
        table(
            "usage_events",
            events + session("unknown", 1, 1, 1) + session("mute", 0, 1, 0),
        ),
        tmp_path,
    )

    rows = collect_tuples(
        segments_df, "messages", "session_id", "tool_uses", "tokens_out", "segment"
    )
    points = np.log1p([(row[0], *row[2:4]) for row in rows])
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([row[-1] for row in rows])
    distances = np.array(
        [((points - points[labels == label].mean(0)) ** 2).sum(1) for label in range(4)]
    )
    assert len(rows) == 301
    assert (distances.argmin(0) == labels).mean() >= 0.99
    baseline_inertia = sum(
        ((bucket - bucket.mean(0)) ** 2).sum() for bucket in np.array_split(points, 4)
    )
    assert distances[labels, range(301)].sum() <= baseline_inertia

    identical_features_df = segments.session_size_features(
        table("usage_events", session("new", rows[0][0], *rows[0][2:4]))
    )
    assert (
        segments.assign_segments(identical_features_df, tmp_path).first().segment
        == labels[0]
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_distinct_points_get_separate_segments_up_to_segment_count(
    table, tmp_path, distinct_points
):
    tool_uses = [0] * 20 + list(range(distinct_points))
    events = [
        row for i, uses in enumerate(tool_uses) for row in session(f"s{i}", 1, uses, -5)
    ]
    assignments = set(
        collect_tuples(
            segments.segment_sessions(table("usage_events", events), tmp_path),
            "tool_uses",
            "segment",
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == distinct_points
    )


def test_forecast_matches_least_squares_fit(table, random):
    start_ts = datetime(2025, 6, 5)
    history = {
        "growing": [
            random.choice([0, 40 * day + random.randint(0, 900)]) for day in range(56)
        ],
        None: [max(0, 3000 - 100 * day) for day in range(56)],
    }
    events = [
        event(project=project, ts=start_ts + timedelta(days=day), cache_read=tokens)
        for project, daily_tokens in history.items()
        for day, tokens in [*enumerate(daily_tokens), (-1, 10**9), (56, 10**9)]
        if tokens
    ]
    actual = collect_tuples(
        forecast.forecast_tokens(table("usage_events", events), date(2025, 7, 31))
    )

    design_matrix = np.array(
        [[day, *(day % 7 == weekday for weekday in range(7))] for day in range(63)],
        dtype=float,
    )
    for project, daily_tokens in history.items():
        predictions = (
            design_matrix[56:] @ np.linalg.lstsq(design_matrix[:56], daily_tokens)[0]
        )
        assert [row[2] for row in actual if row[0] == project] == pytest.approx(
            np.maximum(predictions, 0)
        )


def test_suggestions_recover_held_out_links_with_calibrated_confidence(
    spark, data_root, tmp_path
):
    events, states = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("usage_events", "task_states")
    )
    is_holdout = F.pmod(F.xxhash64("session_id"), F.lit(5)) == 0
    true_tasks = dict(
        states.filter(is_holdout).select("session_id", "task_id").collect()
    )
    masked_events = events.withColumns(
        {
            "task_id": F.when(~is_holdout, F.col("task_id")),
            "meta": F.when(is_holdout, "{}").otherwise(F.col("meta")),
        }
    )
    predictions = suggestions.suggest_tasks(
        masked_events, states.filter(~is_holdout), tmp_path
    ).collect()

    linked_session_ids = {
        row.session_id for row in states.filter(~is_holdout).collect()
    }
    assert len({row.session_id for row in predictions} - linked_session_ids) == len(
        predictions
    )
    holdout_predictions = [
        row
        for row in predictions
        if row.session_id in true_tasks and row.suggested_task_id is not None
    ]
    outcomes = sorted(
        (row.confidence, row.suggested_task_id == true_tasks[row.session_id])
        for row in holdout_predictions
    )
    confidences, hits = np.array(outcomes).T
    majority_baseline = max(
        map(list(true_tasks.values()).count, true_tasks.values())
    ) / len(true_tasks)
    assert hits.mean() > max(0.3, 2 * majority_baseline)
    assert hits[-len(hits) // 3 :].mean() > hits[: len(hits) // 3].mean() + 0.15
    assert confidences.mean() == pytest.approx(hits.mean(), abs=0.1)


def test_suggests_task_from_nearby_sessions_of_same_user(table, tmp_path):
    events, expected = [], {}
    for user in range(8):
        for day in range(30):
            session_id, task = f"{user} on {day}", f"P{user}-{day // 10}"
            if day % 10 == 5:
                expected[session_id] = task
            fields = {
                "user_name": f"person {user}",
                "project": ["app", "", None][user % 3],
                "ts": at(days=day),
            }
            events.append(
                event(
                    session_id=session_id,
                    task_id=None if session_id in expected else task,
                    meta="[",
                    **fields,
                )
            )
    events += [
        event(session_id=session_id, user_name="person 0")
        for session_id in ("unknown", "linked in the state")
    ]
    events.append(event(session_id="no evidence", user_name="stranger"))
    states = table("task_states", [task_state("linked in the state", "P0-0")])

    predictions = suggestions.suggest_tasks(
        table("usage_events", events), states, tmp_path
    ).collect()
    assert {
        row.session_id: row.suggested_task_id for row in predictions
    } == expected | {"no evidence": None}
    assert all(
        0.5 < row.confidence <= 1 for row in predictions if row.session_id in expected
    )


def test_suggests_no_tasks_without_linked_sessions(table, tmp_path):
    events = table(
        "usage_events",
        [
            event(session_id="a"),
            event(session_id="b"),
            event(session_id="unknown", task_id="AB-1"),
        ],
    )
    predictions = suggestions.suggest_tasks(events, table("task_states", []), tmp_path)
    assert collect_tuples(
        predictions, "session_id", "suggested_task_id", "confidence"
    ) == [("a", None, None), ("b", None, None)]


def test_injected_anomalies_rank_first_with_correct_reason(table, random, tmp_path):
    def make_session_events(
        session_id: str,
        tokens: int = 20_000,
        wait: int = 5_000,
        tools: str = "ABCDEF",
        error_share: float = 0.05,
    ) -> list[dict]:
        num_messages = random.randint(15, 40)
        jitter = [random.uniform(0.5, 1.5) for _ in range(2)]
        rows = [
            event(
                session_id=session_id,
                cache_read=int(tokens * jitter[0]),
                meta={"latency_ms": int(wait * jitter[1])},
            )
            for _ in range(num_messages)
        ]
        rows += [
            event("tool_use", session_id=session_id, tool=random.choice(tools))
            for _ in range(num_messages)
        ]
        return rows + [
            event("error", session_id=session_id)
            for _ in range(num_messages)
            if random.random() < error_share
        ]

    injected_anomalies = {
        "tokens_per_message": {"tokens": 2_000_000},
        "latency": {"wait": 900_000},
        "one_tool_repeated": {"tools": "A"},
        "error_share": {"error_share": 0.95},
    }
    events = [row for i in range(300) for row in make_session_events(f"s{i}")]
    events += [
        row
        for reason, overrides in injected_anomalies.items()
        for row in make_session_events(reason, **overrides)
    ]
    ranked = anomalies.rank_sessions(table("usage_events", events), tmp_path).collect()

    assert [row.rank for row in ranked] == list(range(1, 305))
    assert {(row.session_id, row.main_reason) for row in ranked[:4]} == {
        (reason, reason) for reason in injected_anomalies
    }
    assert 4 <= sum(row.is_unusual for row in ranked) <= 8
