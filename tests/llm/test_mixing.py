from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_tuples
from turnmeter.llm import cube, mixing, queries
from turnmeter.llm.tables import read_table


def reference_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    remaining_budget, targets = Fraction(3, 2) * sum(source_sizes.values()), {}
    while capped_sources := [
        source
        for source in weights
        if remaining_budget * weights[source] / sum(weights.values())
        > 2 * source_sizes[source]
    ]:
        targets[capped_sources[0]] = 2 * source_sizes[capped_sources[0]]
        remaining_budget -= targets[capped_sources[0]]
        del weights[capped_sources[0]]
    return targets | {
        source: float(remaining_budget * weight / sum(weights.values()))
        for source, weight in weights.items()
    }


def assert_meets_targets(plan_rows: list, texts_and_sources: list[tuple]) -> None:
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for text, source in texts_and_sources:
        source_sizes[source] += len(split_words(text))
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    assert len(plan_rows) == len(texts_and_sources)
    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert {row.copies for row in rows} <= {0, 1, 2}


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = rng.random(20)
    sizes = np.array([0, 0, 0, 7, 7, 7, *rng.integers(1, 5_000, 14)])
    updated_probs = np.array(
        [cube.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1_000)]
    )
    assert updated_probs.sum(axis=1) == pytest.approx(
        inclusion_probs.sum()
    ) and updated_probs @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert ((updated_probs > 0) & (updated_probs < 1)).sum(axis=1).max() <= 2
    assert updated_probs.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.06)


def test_skewed_stratum_is_balanced_across_blocks_regardless_of_partitioning(spark):
    stratum_exprs = "id < 800 as stratum", "if(id < 800, 800, 100) as stratum_units"
    units_df = spark.range(900).selectExpr(
        *stratum_exprs, "id as key", "id % 97 as size", "0.3d as chance"
    )
    sample, repartitioned_sample = (
        collect_tuples(
            cube.balanced_sample(
                units_df.repartition(num_partitions), 800, 1, block_units=20
            )
        )
        for num_partitions in (2, 5)
    )
    assert sample == repartitioned_sample and len(sample) == 900
    for stratum in (False, True):
        sizes, selected = np.array([row[3:] for row in sample if row[0] == stratum]).T
        assert (
            set(selected) == {0, 1}
            and abs((selected - 0.3).sum()) < 2
            and abs((selected - 0.3) @ sizes) <= 48
        )


def test_each_source_meets_target_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    plan_rows = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        plan_rows,
        collect_tuples(read_table(spark, data_dir, "documents"), "text", "source"),
    )
    assert all(row.taken == row.size * row.copies for row in plan_rows)


def test_edge_case_rows_are_sampled_according_to_plan(spark):
    sources = ["", "Web", "\uff21", "\U0001f600"]
    rows = [
        *make_edge_case_rows(),
        (9, None, None, "mute"),
        *((n, generate_text(n, n), None, sources[n % 4]) for n in range(10, 50)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    plan_rows = mixing.plan_mix(docs, queries.TRAINING_MIX).collect()
    assert_meets_targets(plan_rows, [(text, source) for _, text, _, source in rows])
    mixed_df = mixing.mix_documents(docs, queries.TRAINING_MIX)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, "mine") for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(collect_tuples(mixed_df, "doc_id", "copies")) == expected


def test_named_weights_exclude_unlisted_sources_and_cap_at_source_size(spark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, "ten " * 10, None, ["a", "b", None][doc_id % 3])
            for doc_id in range(60)
        ],
    )
    for share, expected in ((0.2, {"a": 9, "b": 3}), (5, {"a": 20, "b": 20})):
        mixed_df = mixing.mix_documents(
            docs,
            mixing.MixConfig(mixing.named_weights({"a": 3, "b": 1}), total_share=share),
        )
        assert (
            Counter(source for (source,) in collect_tuples(mixed_df, "source"))
            == expected
        )


def test_empty_input_returns_empty_plan(spark):
    assert not mixing.plan_mix(
        create_documents_df(spark, []), queries.TRAINING_MIX
    ).collect()


def test_hot_key_is_distributed_across_blocks(spark):
    units_df = spark.range(3_001).selectExpr(
        "0 as stratum",
        "3001L as stratum_units",
        "greatest(id, 2000) as key",
        "7L as size",
        "0.25D as chance",
    )
    block_sizes = [
        size
        for _, size in cube.assign_blocks(units_df, seed=0, block_units=100)
        .groupBy("_block")
        .count()
        .collect()
    ]
    assert sum(block_sizes) == 3_001 and max(block_sizes) < 150
    sample_df = cube.balanced_sample(units_df, 3_001, seed=0, block_units=100)
    assert dict(sample_df.groupBy("chance").count().collect()) == {0: 2_251, 1: 750}
