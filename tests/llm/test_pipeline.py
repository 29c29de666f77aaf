import hashlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from turnmeter.operators.reuse import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80), "aa", "web") for doc_id in range(100, 130)
    ]
    original_text = generate_text(20, 3_000)
    injected_rows = [
        (20, original_text, "aa", "web"),
        (21, f"{original_text} tane", "aa", "web"),
        (22, "12 34 " * 30),
        (23, "tane"),
    ]
    docs = input_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + injected_rows + clean_rows)
    )
    id_counts = [Counter(collect_tuples(docs, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        id_counts.append(Counter(collect_tuples(docs, "doc_id")))

    dropped_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [{None, 1, 2, 3, 22}, {23}, {7, 8, 21}]
    assert {id_counts[4][(doc_id,)] for doc_id, *_ in clean_rows} == {2}
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in collect_tuples(docs, "doc_id", "text")
    ]
    assert collect_tuples(tokens_df, "doc_id", "decoded_sha256") == expected


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_quality, [None, 5, 6, 7, 8, 8]),
        (corpus_pipeline.keep_one_of_each_group, [None, 1, 5, 6, 8]),
        (corpus_pipeline.mix_sources, [5, *[None, None, 1, 2, 3, 6, 7, 8, 8] * 2]),
        (corpus_pipeline.encode_tokens, [None, None, 1, 2, 3, 5, 6, 7, 8, 8]),
    ],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(
    spark, tmp_path, stage, ids
):
    result_df = stage(
        spark,
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        str(tmp_path),
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_run_preserves_input_and_deletes_intermediate_text(spark, tmp_path):
    input_path = str(tmp_path / "documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    create_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, 80), "aa", "web") for doc_id in range(20)],
    ).write.parquet(input_path)
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 30
    assert not [
        file
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
        if "text" in pq.read_schema(file).names
    ]
    assert spark.read.parquet(input_path).count() == 20


def test_empty_input_returns_no_tokens(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and not tokens_df.collect()
