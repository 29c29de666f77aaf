import re
import zlib
from collections import defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from turnmeter.llm import kd_tree, queries, sharding
from turnmeter.llm.tables import read_table


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    """Assert that (shard, slot, offset, size) rows form size-balanced shards with contiguous slots and offsets."""
    sizes = [size for *_, size in rows]
    for shard in range(num_shards):
        shard_rows = sorted(row[1:] for row in rows if row[0] == shard)
        boundaries = [0, *accumulate(size for *_, size in shard_rows)]
        assert [(slot, offset) for slot, offset, _ in shard_rows] == list(
            enumerate(boundaries[:-1])
        )
        assert abs(boundaries[-1] - sum(sizes) / num_shards) <= max(sizes)
    assert {row[0] for row in rows} <= set(range(num_shards))


def test_assigns_documents_to_eight_balanced_shards_without_python_udfs(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    sharded_df = queries.document_shards(spark, data_dir)
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, row.offset, row.size) for row in rows], 8
    )
    texts = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert not re.search(
        "Python|Arrow|SinglePartition",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_splits_widest_dimension_at_weighted_median(spark, monkeypatch):
    monkeypatch.setattr(kd_tree, "HISTOGRAM_BINS", 2)
    # The first two columns of the grid have the same total weight as the other six.
    grid_df = spark.range(64).selectExpr(
        "id", "id div 8 as x", "id % 8 * 1000 as y", "if(id < 16, 3, 1) as bytes"
    )
    layout = sharding.ShardLayout(
        F.col("bytes"), [F.col("x"), F.col("y")], F.col("id"), F.col("id")
    )
    sharded_df = sharding.assign_shards(
        grid_df, sharding.plan_shards(grid_df, layout, target_bytes=24)
    )
    assert all(
        shard == 2 * (x >= 2) + (y >= 4000)
        for x, y, shard in collect_tuples(sharded_df, "x", "y", "shard")
    )


def test_heavily_duplicated_text_is_spread_across_shards_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [
        (
            n,
            generate_text(0, 30) if n % 2 else generate_text(n, n % 50),
            ["aa", "bb", None][n % 3],
        )
        for n in range(600)
    ]
    docs = create_documents_df(spark, rows)
    plan = sharding.plan_shards(
        docs, sharding.text_layout(categories=["lang"]), shards=5
    )
    sharding.write_shards(docs, plan, str(tmp_path / "shards"))
    assignments = []
    for shard in range(5):
        (file,) = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        written_rows = pq.ParquetFile(file).read().to_pylist()
        assert [row["slot"] for row in written_rows] == list(range(len(written_rows)))
        assignments += [
            (shard, row["slot"], row["offset"], len(row["text"]) + 1)
            for row in written_rows
        ]
    assert len(assignments) == 600
    assert_balanced_and_contiguous(assignments, 5)


@pytest.mark.parametrize("flood_id", [7, None])
def test_heavily_duplicated_rows_with_same_id_are_spread_across_shards(spark, flood_id):
    rows = [
        (
            (flood_id, generate_text(0, 30), ["aa", None][n % 4 // 2])
            if n % 2
            else (n, generate_text(n, n % 50))
        )
        for n in range(600)
    ]
    docs = create_documents_df(spark, rows).withColumn(
        "tags", F.create_map(F.lit("lang"), "lang")
    )
    plan = sharding.plan_shards(docs, sharding.text_layout(), shards=5)
    sharded_df, repartitioned_df = (
        sharding.assign_shards(docs.repartition(num_partitions), plan)
        for num_partitions in (3, 7)
    )
    assert collect_tuples(sharded_df, "doc_id", "text", "lang") == collect_tuples(
        docs, "doc_id", "text", "lang"
    )
    assignments = collect_tuples(
        sharded_df, "shard", "slot", "offset", "n_chars", "doc_id"
    )
    assert_balanced_and_contiguous(
        [
            (shard, slot, offset, n_chars + 1)
            for shard, slot, offset, n_chars, _ in assignments
        ],
        5,
    )
    assert assignments == collect_tuples(
        repartitioned_df, "shard", "slot", "offset", "n_chars", "doc_id"
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    text_layout = sharding.text_layout()
    non_finite_dimension = F.expr(
        "double(case doc_id when 1 then 'nan' when 2 then 'inf' when 3 then '-inf' end)"
    )
    layout = sharding.ShardLayout(
        text_layout.size,
        [non_finite_dimension, *text_layout.dimensions],
        text_layout.group,
        text_layout.row_id,
    )
    rows = sharding.assign_shards(
        docs, sharding.plan_shards(docs, layout, shards=4)
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and {row["a.b"] for row in rows} == {
        "mine"
    }
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, row.offset, len(row.text or "") + 1) for row in rows], 4
    )
    shards_by_doc = defaultdict(set)
    for row in rows:
        shards_by_doc[row.doc_id, row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_doc.values())


def test_plan_shards_handles_empty_input_and_requires_count_or_target_size(spark):
    empty_df = create_documents_df(spark, [])
    layout = sharding.text_layout()
    for size_kwargs in ({"shards": 8}, {"target_bytes": 10}):
        assert not sharding.assign_shards(
            empty_df, sharding.plan_shards(empty_df, layout, **size_kwargs)
        ).collect()
    with pytest.raises(ValueError, match="either"):
        sharding.plan_shards(empty_df, layout)
