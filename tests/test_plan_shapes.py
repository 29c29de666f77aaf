"""Test that query plans will scale to large inputs, which results on small data cannot show."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.messy import write_messy_tables
from tests.rows import NOW, at, event, make_turn_end
from turnmeter.catalog import QUERIES
from turnmeter.insights.pulls import pull_schedule
from turnmeter.jobs.snapshot import export_snapshot, read_snapshot
from turnmeter.learning.forecast import forecast_tokens
from turnmeter.operators.reuse import materialize
from turnmeter.plans import reports, summaries, tasks
from turnmeter.plans.parameters import PERIODS
from turnmeter.sources.tables import read_events
from turnmeter.storage.event_store import EventStore


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_report_prunes_partitions_and_columns(spark, table, tmp_path):
    store = EventStore(spark, tmp_path)
    store.publish(
        table(
            "usage_events",
            [
                event("tool_use", tool="Read", ts=at(days=-days_ago))
                for days_ago in (0, 40)
            ],
        )
    )
    plan = get_executed_plan(reports.top_tools(store.read(), datetime(2025, 7, 31)))
    assert re.search(r"PartitionFilters: \[.*event_day#\d+ >= 2025-07-24", plan)
    assert "EqualTo(event,tool_use)" in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,event:string,tool:string>" in plan


@pytest.mark.parametrize(
    ("name", "scans", "parses"),
    [
        ("usage_counts", 1, 0),
        ("token_usage_by_period", 1, 0),
        ("latency_stats", 1, 1),
        ("all_task_breakdowns", 1, 0),
        ("top_sessions_per_project", 1, 0),
        ("api_usage_task_attribution", 1, 0),
        ("transcript_messages", 1, 1),
        ("transcript_turn_latency", 1, 1),
        ("usage_api_events", 1, 1),
        ("task_effort_from_raw", 3, 1),
        ("tool_failure_streaks", 1, 1),
        ("task_active_time", 1, 0),
        ("peak_concurrent_sessions", 1, 0),
        ("usage_pull_gaps", 2, 1),
    ],
)
def test_each_table_is_scanned_and_parsed_once_in_the_jvm(
    spark, data_root, name, scans, parses
):
    plan = get_executed_plan(QUERIES[name](spark, str(data_root / "sf0.01")))
    # JSON strings are parsed inside a wrapper object. The other from_json calls are fallbacks for malformed input.
    assert (plan.count("FileScan"), plan.count("from_json(StructField(values,")) == (
        scans,
        parses,
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_forecast_reads_only_training_window(spark, table, tmp_path):
    store = EventStore(spark.newSession(), tmp_path)
    store.spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    store.publish(table("usage_events", [event()]))
    plan = get_executed_plan(forecast_tokens(store.read(), NOW.date()))
    assert re.search(
        r"PartitionFilters: \[.*event_day#\d+ >= 2025-06-05.*event_day#\d+ < 2025-07-31",
        plan,
    )
    assert (
        "GreaterThanOrEqual(ts,2025-06-05T00:00)" in plan
        and "LessThan(ts,2025-07-31T00:00)" in plan
    )


def test_short_turn_sequences_are_throttled_without_python_udfs(table):
    plan = get_executed_plan(
        pull_schedule(
            table(
                "turn_ends",
                [make_turn_end(at(second)) for second in (0, 119, 239, 900)],
            )
        )
    )
    assert not re.search("Python|Pandas|Arrow", plan)


def test_snapshot_export_scans_events_twice(spark, table, tmp_path):
    scans = spark.sparkContext.accumulator(0)
    count_scan = F.udf(lambda: scans.add(1) is None, "boolean").asNondeterministic()
    export_snapshot(
        table("usage_events", [event()]).filter(count_scan()), NOW, tmp_path
    )
    assert scans.value == 2 and read_snapshot(spark, tmp_path).count() == 36


def test_task_report_scans_events_once(spark, table):
    scans = spark.sparkContext.accumulator(0)
    count_scan = F.udf(lambda: scans.add(1) is None, "boolean").asNondeterministic()
    events = table(
        "usage_events", [event("message", task_id="AB-1", meta='{"latency_ms":40}')]
    )
    report = tasks.task_report(events.filter(count_scan()), "AB-1").collect()
    assert scans.value == 1 and [(row.section, row.p50_ms) for row in report] == [
        ("summary", 40),
        ("model", None),
    ]


def test_reports_on_daily_summaries_match_reports_on_raw_events(spark, tmp_path):
    write_messy_tables(tmp_path, seed=3)
    events = read_events(spark, str(tmp_path))
    by_kind_reports = "usage_counts token_usage latency_stats top_tools tool_totals stop_reasons productivity_report"
    reports_by_summary = {
        summaries.by_kind: by_kind_reports,
        summaries.by_session: "sessions_summary effort_by_task",
    }
    for summarise, report_names in reports_by_summary.items():
        summary = materialize(summarise(events))
        for report in (getattr(reports, name) for name in report_names.split()):
            assert_same_rows(
                report(summary, NOW, PERIODS).collect(),
                report(events, NOW, PERIODS).collect(),
            )
