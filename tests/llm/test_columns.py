"""Tests for row replication. All documents are synthetic."""

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.rows import collect_tuples
from turnmeter.llm.columns import row_key, replicate_rows


def replicate_by_id(docs):
    """Return ``doc_id`` copies of each distinct document."""
    join_key = row_key("doc_id", "text")
    keys_df = docs.select(join_key.alias("key"))
    return replicate_rows(
        docs,
        join_key,
        keys_df.distinct().selectExpr("key", "key.id as copies").hint("merge"),
        keys_df,
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_rows_are_partially_deduplicated_before_shuffle(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [(0, "gone")] * 500 + [(1, "once"), *[(2, None)] * 500]
        )
    )
    replicated_df = replicate_by_id(docs)
    plan_after_partial_dedup, _ = get_executed_plan(replicated_df).split(
        "row_number(), 1, Partial"
    )
    assert (
        "SortMergeJoin" in plan_after_partial_dedup
        and plan_after_partial_dedup.count("Exchange") == 1
    )
    assert replicated_df.columns == docs.columns and collect_tuples(
        replicated_df, "doc_id", "text"
    ) == [(1, "once"), (2, None), (2, None)]


def test_unique_rows_skip_window_deduplication(spark):
    replicated_df = replicate_by_id(
        create_documents_df(spark, [(0, "same"), (1, "same"), (2, "same")])
    )
    assert "Window" not in get_executed_plan(replicated_df) and collect_tuples(
        replicated_df, "doc_id"
    ) == [(1,), (2,), (2,)]
