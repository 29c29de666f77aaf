from datetime import datetime, timedelta, timezone

import pytest

from tests.rows import NOW, at, event, task_state, collect_tuples, write_table
from turnmeter.linking.state import task_state_table
from turnmeter.plans import queries, reports, tasks
from turnmeter.plans.parameters import filter_by_period, period_start
from turnmeter.storage.event_store import EventStore


def test_period_starts_at_midnight_utc_and_has_no_upper_bound(table):
    midnight = datetime(2025, 7, 30)
    timestamps = [
        midnight - timedelta(microseconds=1),
        midnight,
        NOW + timedelta(days=9),
    ]
    events = table("usage_events", [event(ts=ts) for ts in timestamps])
    assert collect_tuples(filter_by_period(events, NOW, "24h"), "ts") == [
        (timestamps[1],),
        (timestamps[2],),
    ]
    assert collect_tuples(filter_by_period(events, NOW, "24h", exact=True), "ts") == [
        (timestamps[2],)
    ]
    assert (
        period_start(
            datetime(2025, 8, 1, 1, tzinfo=timezone(timedelta(hours=9))), "24h"
        )
        == midnight
    )


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        *((report, {"period": "1y"}) for report in reports.REPORTS),
        ("usage_counts", {"group_by": "model"}),
        ("token_usage", {"group_by": "tool"}),
        ("token_usage", {"source": "Cursor"}),
        ("latency_stats", {"group_by": "user"}),
        ("productivity_report", {"group_by": "model"}),
        ("top_tools", {"limit": 0}),
        ("top_tools", {"limit": 51}),
        ("tool_stats", {"limit": 51}),
        ("sessions_summary", {"limit": 201}),
        ("effort_by_task", {"limit": 101}),
        ("effort_by_task", {"limit": 1.5}),
    ],
)
def test_invalid_parameters_raise_value_error(table, report, arguments):
    with pytest.raises(ValueError):
        reports.REPORTS[report](table("usage_events", []), NOW, **arguments)


def test_reports_return_sorted_rows(table):
    events = table(
        "usage_events",
        [
            event(
                project="b",
                session_id="old",
                task_id="AB-1",
                tokens_in=1,
                meta={"stop_reason": "refusal"},
            ),
            *(
                event(project=name, ts=at(5), task_id="AB-2", tokens_in=5)
                for name in (None, "", "B")
            ),
            *(
                event("tool_use", tool=name, ts=at(9), session_id="new")
                for name in ("Read", "Write", "Write", "Bash")
            ),
        ],
    )

    def collect_column(report, column, **kwargs):
        return [row[column] for row in report(events, NOW, **kwargs).collect()]

    assert collect_column(reports.usage_counts, "bucket", group_by="project") == [
        None,
        "",
        "B",
        "b",
    ]
    assert collect_column(reports.token_usage, "bucket", group_by="project") == [
        None,
        "",
        "B",
        "b",
    ]
    assert collect_column(reports.top_tools, "tool", limit=2) == ["Write", "Bash"]
    assert collect_column(reports.tool_stats, "tool") == [None, "Write", "Bash", "Read"]
    assert collect_column(reports.sessions_summary, "session_id") == ["new", "s", "old"]
    assert collect_column(reports.stop_reasons, "stop_reason") == [None, "refusal"]
    assert collect_column(reports.effort_by_task, "task_id") == ["AB-2", "AB-1", None]


def test_totals_row_is_returned_for_empty_input(table):
    empty_df = table("usage_events", [])
    assert collect_tuples(reports.tool_stats(empty_df, NOW)) == [
        ("summary", None, 0, 0, 0, 0, 0.0)
    ]
    assert collect_tuples(
        reports.effort_by_task(empty_df, NOW), "task_id", "sessions", "tokens"
    ) == [(None, 0, None)]


def test_task_report_falls_back_to_active_task(spark, table, tmp_path):
    store_path = str(tmp_path / "store")
    state_path = str(tmp_path / "state")
    events = [
        event(task_id="AB-1", model="m"),
        *(event("tool_use", task_id=task, tool="Read") for task in ("AB-1", "AB-2")),
    ]
    EventStore(spark, store_path).publish(table("usage_events", events))
    assert (
        "no session is linked"
        in tasks.report_on_task(spark, store_path, task_state_path=state_path).notice
    )

    links = [
        task_state("s1", "AB-1"),
        task_state("s2", "AB-2", user_name="bo", set_at=at(1)),
    ]
    task_state_table(spark, state_path).replace(table("task_states", links))
    assert (
        tasks.report_on_task(spark, store_path, task_state_path=state_path).notice
        == "There is no data for task AB-2."
    )
    assert tasks.task_report(EventStore(spark, store_path).read(), "AB-2").isEmpty()
    report = tasks.report_on_task(
        spark, store_path, task_state_path=state_path, user_name="self"
    ).report
    assert [row[:2] for row in report.collect()] == [
        ("summary", "AB-1"),
        ("model", "m"),
        ("tool", "Read"),
    ]


def test_active_task_report_is_empty_without_task_state(spark, tmp_path):
    write_table(
        tmp_path / "usage_events.parquet", "usage_events", [event(task_id="AB-1")]
    )
    assert queries.active_task_report(spark, str(tmp_path)).isEmpty()
