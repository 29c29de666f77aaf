"""Test that the large-input code paths return the same results, by lowering their size thresholds."""

from concurrent.futures import ThreadPoolExecutor

from tests.compare import assert_matches_sql
from tests.messy import write_messy_tables
from turnmeter import plain_sql
from turnmeter.catalog import QUERIES
from turnmeter.operators import joins, partitioning
from turnmeter.storage import event_ids

SIZE_DEPENDENT = [
    "transcript_backfill",
    "transcript_capture_stream",
    "task_effort_stream",
    "untracked_event_relink",
    "stamp_line_tasks",
    "task_timeline",
    "task_active_time",
    "tool_transitions",
    "api_usage_task_attribution",
    "peak_concurrent_sessions",
    "usage_pull_gaps",
]


def test_large_input_code_paths_match_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "ONE_TASK_BYTES", 0)
    # The batches below have key counts on both sides of this threshold.
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 200)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(event_ids, "ROWS_PER_FILE", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    write_messy_tables(tmp_path, seed=2)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](session, str(tmp_path)),
            str(tmp_path),
            plain_sql.load_statement(name),
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_query, name) for name in SIZE_DEPENDENT}
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}
