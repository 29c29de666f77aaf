"""End-to-end CLI tests, from raw feeds to reports."""

import json

import pytest

from tests.rows import event, make_inbox_row, write_landing_file, collect_tuples
from turnmeter.cli import main
from turnmeter.streaming.aggregates import daily_token_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options) -> list[dict]:
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name.replace('_', '-')}", str(value))
        ]
        main([*args, *flags])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_builds_reports_from_raw_feeds(run, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    store = tmp_path / "store"
    state = tmp_path / "state"
    (counts,) = run("rebuild", data_dir=data_dir, store=store)
    by_source = run(
        "report", "usage_counts", store=store, period="all", group_by="source"
    )
    assert sum(row["events"] for row in by_source) == counts["inserted"] > 0
    daily_usage = run(
        "report", "token_usage", store=store, period="30d", now="2025-07-31T12:00:00Z"
    )
    assert daily_usage and min(row["bucket"] for row in daily_usage) >= "2025-07-01"

    assert "linked" in {
        row["outcome"]
        for row in run("link-starts", data_dir=data_dir, task_state=state)
    }
    top_task, untracked = run(
        "report", "effort_by_task", store=store, period="all", limit=1
    )
    assert untracked["task_id"] is None
    assert (
        run("task", top_task["task_id"], store=store)[0]["tokens"] == top_task["tokens"]
    )
    assert run("task", "NONE-1", store=store) == [
        {"notice": "There is no data for task NONE-1."}
    ]

    reconciliation = run(
        "reconcile-store", data_dir=data_dir, store=store, output=tmp_path / "findings"
    )
    assert reconciliation and "missing" not in {row["status"] for row in reconciliation}

    assert run("refresh-rollup", store=store, output=tmp_path / "rollup")[0][
        "changed_days"
    ]
    assert run("refresh-rollup", store=store, output=tmp_path / "rollup") == [
        {"changed_days": []}
    ]


def test_streaming_aggregate_counts_each_stored_event_exactly_once(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr("turnmeter.storage.table.MAX_SMALL_FOLDERS", 1)
    store = tmp_path / "store"
    landing = tmp_path / "landing"
    for tokens in (1, 2):
        write_landing_file(
            landing / "event_inbox", "event_inbox", [make_inbox_row(tokens_in=tokens)]
        )
        run(
            "stream",
            "inbox",
            landing=landing,
            output=store,
            checkpoint=tmp_path / "inbox progress",
        )
        assert run("forward-events", store=store, landing=landing) == [{"forwarded": 1}]
    write_landing_file(
        landing / "usage_events/_draft-of-a-stopped-run",
        "usage_events",
        [event(tokens_in=99)],
    )
    assert run("forward-events", store=store, landing=landing) == [{"forwarded": 0}]
    run(
        "stream",
        "daily-tokens",
        landing=landing,
        output=tmp_path / "tokens",
        checkpoint=tmp_path / "token progress",
    )
    assert collect_tuples(
        daily_token_table(spark, tmp_path / "tokens").read(), "total"
    ) == [(3,)]


def test_prints_catalog_query_results(run, data_root):
    assert run("query", "top_tools", data_dir=data_root / "sf0.01")[0].keys() == {
        "tool",
        "uses",
    }


@pytest.mark.parametrize(
    ("options", "complaint"),
    [({"limit": 99}, "from 1 to 50"), ({"user": "ana"}, "takes no --user")],
)
def test_invalid_options_exit_with_error_message(
    run, capsys, tmp_path, options, complaint
):
    with pytest.raises(SystemExit):
        run("report", "top_tools", store=tmp_path, **options)
    assert complaint in capsys.readouterr().err
