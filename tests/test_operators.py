"""Test each operator against a brute-force reference implementation, using random rows with a hot key."""

from collections import defaultdict
from datetime import timedelta
from random import Random
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import at, collect_tuples
from turnmeter.operators import components, joins, ordered, partitioning
from turnmeter.operators.dedupe import first_per_key, last_per_key
from turnmeter.operators.ordered import (
    as_of_join,
    next_non_null,
    max_before,
    previous_non_null,
    with_ordered_scans,
    with_time_ordered_scans,
    sum_before,
)
from turnmeter.operators.percentiles import exact_percentiles
from turnmeter.operators.ranking import numbered
from turnmeter.operators.throttle import throttle

KEYS = ["hot"] * 4 + ["a", "A", "", "b", "c"]


@pytest.fixture
def frame(spark):
    return lambda rows, *columns: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), list(columns))
    )


@pytest.fixture
def random():
    return Random(7)


def test_ordered_scans_cross_chunk_boundaries(frame, random):
    rows = [
        (
            random.choice(KEYS),
            position,
            random.choice([None, None, None, random.randint(-9, 9)]),
        )
        for position in range(400)
    ]
    value = F.col("value")
    scans = {
        "back": previous_non_null(value),
        "ahead": next_non_null(value),
        "total": sum_before(value),
        "most": max_before(value),
    }
    actual_df = with_ordered_scans(
        frame(rows, "key", "place", "value"),
        ["key"],
        F.expr("place div 6"),
        ["place"],
        **scans,
    )

    expected = []
    for key, position, current_value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                current_value,
                *(preceding[-1:] or [None]),
                *(following[:1] or [None]),
                sum(preceding),
                max(preceding, default=None),
            )
        )
    assert collect_tuples(actual_df) == sorted(expected)


def test_skewed_timestamp_is_split_across_tasks(frame, monkeypatch):
    monkeypatch.setattr(partitioning, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(ordered, "CUT_POINTS", 50)
    rows = [("hot", at(0 if i < 2000 else i), i) for i in range(3000)]
    with mock.patch.object(
        ordered, "shuffled_once", wraps=ordered.shuffled_once
    ) as shuffle_spy:
        actual_df = with_time_ordered_scans(
            frame(rows, "key", "ts", "id"),
            ["key"],
            ["ts", "id"],
            back=previous_non_null(F.col("id")),
        )
    assert collect_tuples(actual_df, "id", "back") == [
        (i, i - 1 if i else None) for i in range(3000)
    ]
    chunked_df, partition_cols = shuffle_spy.call_args.args
    assert max(collect_tuples(chunked_df.groupBy(*partition_cols).count(), "count")) < (
        500,
    )


@pytest.mark.parametrize(
    "one_task_bytes", [10**9, 0], ids=["chunks of time", "with cut points"]
)
def test_as_of_join_matches_latest_row_at_or_before_timestamp(
    frame, random, monkeypatch, one_task_bytes
):
    monkeypatch.setattr(partitioning, "ONE_TASK_BYTES", one_task_bytes)
    monkeypatch.setattr(ordered, "CUT_POINTS", 50)
    left_rows = [
        (i, random.choice(KEYS), at(minutes=5 * random.randint(0, 60)))
        for i in range(200)
    ]
    right_rows = [
        (random.choice(KEYS[:-1]), at(minutes=5 * random.randint(0, 60)), i)
        for i in range(60)
    ]
    joined_df = as_of_join(
        frame(left_rows, "id", "key", "ts"),
        frame(right_rows, "key", "ts", "mark"),
        ["key"],
        "ts",
        "latest",
    )

    expected = []
    for row_id, key, ts in left_rows:
        candidates = [
            (right_ts, value)
            for right_key, right_ts, value in right_rows
            if right_key == key and right_ts <= ts
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    assert collect_tuples(joined_df, "id", "latest.mark") == expected


def test_exact_percentiles_match_values_at_sorted_positions(frame, random):
    groups = {None: list(range(1, 11)), 0: [5]}
    groups |= {
        size: [
            random.choice([0, 65_535, 65_536, random.randint(-9, 10**6)])
            for _ in range(size)
        ]
        for size in range(2, 62)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    actual_df = exact_percentiles(
        frame(rows, "key", "value"),
        ["key"],
        "value",
        {"p0": 0, "p50": 50, "p95": 95, "p100": 100},
    )

    expected = {
        key: (
            len(values),
            sum(values),
            max(values),
            *(sorted(values)[p * (len(values) - 1) // 100] for p in (0, 50, 95, 100)),
        )
        for key, values in groups.items()
    }
    assert {row[0]: row[1:] for row in actual_df.collect()} == expected
    assert expected[None][5] == 9


@pytest.mark.parametrize("pause", [timedelta(seconds=120), timedelta(seconds=7)])
def test_throttle_matches_sequential_implementation(frame, random, pause):
    rows = []
    # The hot key's gaps are all shorter than the throttle interval, so each decision depends on all earlier ones.
    for key, count, max_gap_factor in [
        ("hot", 5000, 0.9),
        ("bursty", 500, 3),
        ("rare", 30, 900),
    ]:
        ts = at()
        for _ in range(count):
            ts += pause * random.choice(
                [0, 0.25, 0.5, random.uniform(0, max_gap_factor)]
            )
            rows.append((key, ts))

    expected, last_accepted_ts = [], {}
    for key, ts in sorted(rows):
        if key not in last_accepted_ts or ts - last_accepted_ts[key] >= pause:
            last_accepted_ts[key] = ts
            expected.append((key, ts))
    assert (
        collect_tuples(throttle(frame(rows, "who", "ts"), "who", "ts", pause))
        == expected
    )


def test_throttle_keeps_blocks_intact_when_aqe_splits_skewed_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100)
    hot_key_df = session.createDataFrame(
        pa.table({"who": ["hot"] * 3600, "ts": list(map(at, range(3600)))})
    )
    accepted_df = throttle(hot_key_df, "who", "ts", timedelta(seconds=120))
    assert collect_tuples(accepted_df, "ts") == [
        (at(second),) for second in range(0, 3600, 120)
    ]


def test_connected_components_on_chain_star_and_random_edges(
    frame, random, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    nodes = random.sample(range(1000), 600)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    random_nodes = nodes[400:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [tuple(random.choices(random_nodes, k=2)) for _ in range(120)]

    component_by_node = defaultdict(set)
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right] | {left, right}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            components.component_roots(
                frame([*edges, (chain_nodes[0], None)], "a", "b")
            )
        )
        == expected
    )


def test_deduplication_keeps_entire_row_including_nulls(frame):
    df = frame(
        [("k", 2, "late"), ("k", 1, None), (None, 5, "x"), (None, 4, "y")],
        "key",
        "place",
        "value",
    )
    assert collect_tuples(first_per_key(df, ["key"], ["place"])) == [
        (None, 4, "y"),
        ("k", 1, None),
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["place"])) == [
        (None, 5, "x"),
        ("k", 2, "late"),
    ]


def test_row_numbers_are_consecutive_across_partitions(frame, random):
    values = random.sample(range(10_000), 300)
    with numbered(
        frame([(value,) for value in values], "value"), "number", ["value"], start=10
    ) as (numbered_df, count):
        assert count == 300
        assert collect_tuples(numbered_df, "number", "value") == list(
            enumerate(sorted(values), 10)
        )


def test_salted_lookup_join_matches_left_join(frame, random):
    rows = [(row_id, random.choice([*KEYS, None])) for row_id in range(200)]
    lookup = {"hot": "busy", "": "blank", "unused": "nobody"}
    joined_df = joins.salted_lookup_join(
        frame(rows, "id", "key"),
        frame(lookup.items(), "key", "name"),
        "key",
        "id",
        salts=7,
    )
    assert collect_tuples(joined_df, "id", "name") == [
        (row_id, lookup.get(key)) for row_id, key in rows
    ]


def test_prefilter_broadcasts_only_small_batches(spark):
    existing_df = spark.range(5_000_000)
    assert (
        joins.prefilter_by_keys(existing_df, spark.range(-10, 10), ["id"]).count() == 10
    )
    assert (
        joins.prefilter_by_keys(
            existing_df, spark.range(joins.MAX_BROADCAST_KEYS + 1), ["id"]
        )
        is existing_df
    )
