import math
from random import Random

import pytest

from tests.rows import NOW, at, event, collect_tuples
from turnmeter.insights import sketches


def test_approximate_percentiles_are_within_rank_tolerance(table):
    random = Random(2)
    latencies = {
        "busy": [int(random.lognormvariate(8, 1)) for _ in range(30_000)],
        None: [0, 0, 9],
        "": [4],
    }
    events = [
        event(project=project, meta={"latency_ms": value})
        for project, values in latencies.items()
        for value in values
    ]
    events.append(event(project="untimed"))
    estimates = sketches.latency_estimates(
        table("usage_events", events).repartition(6)
    ).collect()

    assert {row.project for row in estimates} == latencies.keys()
    for row in estimates:
        values = sorted(latencies[row.project])
        assert (row.turns, row.max_ms) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            low, high = (
                (percentile + tolerance) / 100 * (len(values) - 1)
                for tolerance in (-0.5, 0.5)
            )
            assert (
                values[math.floor(low)]
                <= row[f"p{percentile}_ms"]
                <= values[math.ceil(high)]
            )


def test_daily_sketches_count_distinct_values_across_days(spark, table, tmp_path):
    old = [
        event(ts=at(days=-20), session_id=f"s{i}", user_name="") for i in range(20_000)
    ]
    recent = [event(session_id=f"s{i}", user_name="") for i in range(15_000, 30_000)]
    for events in (old, recent[:10], recent):
        sketches.write_daily_sketches(table("usage_events", events), tmp_path)

    by_period = {
        row.period: row
        for row in sketches.distinct_by_period(spark, tmp_path, NOW).collect()
    }
    assert {period: row.events for period, row in by_period.items()} == {
        "7d": 15_000,
        "30d": 35_000,
        "all": 35_000,
    }
    assert by_period["7d"].sessions == pytest.approx(15_000, rel=0.03)
    assert by_period["all"].sessions == pytest.approx(30_000, rel=0.03)
    assert (by_period["all"].users, by_period["all"].tasks) == (1, 0)
    assert (
        max(
            len(row.sessions)
            for row in sketches.daily_sketch_table(spark, tmp_path).read().collect()
        )
        < 17_000
    )


def test_heavy_spenders_are_exact_despite_hash_collisions(table, monkeypatch):
    monkeypatch.setattr(sketches, "COUNTERS_PER_DIMENSION", 2)
    usage = {
        "at the limit": 100,
        "just under": 99,
        **{f"s{i}": 1 for i in range(9_801)},
    }
    events = table(
        "usage_events",
        [event(session_id=name, tokens_out=tokens) for name, tokens in usage.items()],
    )
    assert collect_tuples(sketches.heavy_spenders(events)) == [
        ("session", "at the limit", 100, 10_000),
        ("user", "ana", 10_000, 10_000),
    ]
