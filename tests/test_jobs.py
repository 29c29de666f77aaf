"""Test batch job idempotency and failure recovery, using synthetic transcripts and API pages."""

import json
from datetime import date

from tests.faults import stop_before_publishing
from tests.rows import (
    NOW,
    OUT_OF_RANGE_TIMESTAMPS,
    at,
    make_tool_call,
    make_daily_page,
    event,
    make_inbox_row,
    make_user_line,
    make_billing_request,
    result,
    task_state,
    make_transcript,
    collect_tuples,
    make_assistant_line,
    make_turn_end,
    make_usage_page,
)
from turnmeter.jobs import ingest, productivity, reconcile, relink, rollup, snapshot
from turnmeter.storage import manifests
from turnmeter.storage.event_store import EventStore

DAY = {"userId": "u1", "day": "2025-07-28"}


def test_transcript_backfill_deduplicates_by_external_id(spark, tmp_path):
    file = tmp_path / "projects/app/session.jsonl"
    file.parent.mkdir(parents=True)
    lines = [
        make_assistant_line("u1", at(), make_tool_call("Read")),
        make_assistant_line("u1", at(1)),
        make_assistant_line(None, None),
    ]
    file.write_text("\n".join(["{broken", *map(json.dumps, lines)]))
    input_path = str(tmp_path / "projects")
    store_path = str(tmp_path / "store")

    first_load = ingest.backfill_transcripts(spark, input_path, store_path, NOW)
    assert first_load.counts() == {
        "received": 5,
        "rejected": 1,
        "sent": 4,
        "duplicates": 1,
        "inserted": 3,
    }
    assert collect_tuples(first_load.written, "ext_id", "ts") == [
        (None, NOW),
        ("u1", at()),
        ("u1:t0", at()),
    ]
    assert collect_tuples(
        ingest.backfill_transcripts(spark, input_path, store_path, NOW).written,
        "ext_id",
    ) == [(None,)]
    assert (
        ingest.backfill_transcripts(
            spark, str(tmp_path / "missing"), store_path, NOW
        ).counts()["received"]
        == 0
    )


def test_usage_api_backfill_is_idempotent(table, tmp_path):
    usage_pages = table(
        "usage_pages",
        [make_usage_page(make_billing_request(at())), make_usage_page(body=None)],
    )
    pages = usage_pages, table("daily_pages", [make_daily_page(DAY)])
    assert ingest.backfill_usage_api(*pages, tmp_path).counts()["inserted"] == 2
    assert ingest.backfill_usage_api(*pages, tmp_path).counts()["inserted"] == 0


def test_store_rebuild_is_idempotent_and_survives_interruption(spark, table, tmp_path):
    lines = make_transcript(
        "a",
        make_assistant_line(None, at(), make_tool_call("Read")),
        make_user_line("u2", at(1), result(is_error=True)),
        "{broken",
    )
    feeds = (
        table("transcript_lines", lines),
        table("usage_pages", [make_usage_page(make_billing_request(at()), None)]),
        table("daily_pages", [make_daily_page(DAY)]),
        table("turn_ends", [make_turn_end(at())] * 2),
    )
    store = EventStore(spark, tmp_path)
    ingest.rebuild_store(*feeds, tmp_path)
    after_first_run = collect_tuples(store.read())
    assert collect_tuples(store.read(), "event") == [
        (event_type,)
        for event_type in (
            "error",
            "message",
            "message",
            "productivity",
            "stop",
            "tool_use",
        )
    ]

    with stop_before_publishing("/events"):
        ingest.rebuild_store(*feeds, tmp_path)
    assert collect_tuples(store.read()) == after_first_run
    ingest.rebuild_store(*feeds, tmp_path)
    assert collect_tuples(store.read()) == after_first_run
    assert collect_tuples(store.quarantine.read(), "origin") == [
        ("a",),
        ("usage_pages",),
    ]


def test_out_of_range_timestamps_load_without_losing_tokens(spark, table, tmp_path):
    out_of_range_lines = (
        make_assistant_line(ts, None, timestamp=ts, usage={"input_tokens": 1})
        for ts in OUT_OF_RANGE_TIMESTAMPS
    )
    lines = table(
        "transcript_lines",
        make_transcript(
            "a.jsonl", make_assistant_line("good", at()), *out_of_range_lines
        ),
    )
    empty_feeds = (table(name, []) for name in ingest.RAW_FEEDS[1:])
    backfill = ingest.backfill_transcripts(spark, lines, tmp_path, NOW)
    for load in (backfill, ingest.rebuild_store(lines, *empty_feeds, tmp_path)):
        assert collect_tuples(load.written, "event_day", "tokens_in") == [
            (date.min, 1),
            (at().date(), 0),
            (date.max, 1),
        ]
    assert rollup.refresh_rollup(load.written, tmp_path / "rollup") == [
        date.min,
        at().date(),
        date.max,
    ]


def test_reconcile_reports_missing_and_mismatched_keys_with_origin(
    spark, table, tmp_path
):
    turns = [
        make_assistant_line(uuid, at(), usage={"input_tokens": tokens})
        for uuid, tokens in zip("aab", (1, 9, 2))
    ]
    lines = table(
        "transcript_lines",
        make_transcript(
            "f", *turns, make_assistant_line("c", None), make_assistant_line(None, at())
        ),
    )
    events = table(
        "usage_events",
        [
            event(ext_id="a", tokens_in=1),
            event(ext_id="b", tokens_out=2),
            event(ext_id="z"),
        ],
    )
    pages = [
        make_usage_page(make_billing_request(at(), 8), pulled_at=at(60)),
        make_usage_page(make_billing_request(at(), 4)),
    ]
    assert collect_tuples(
        reconcile.reconcile(lines, table("usage_pages", pages), events, tmp_path).drop(
            "source"
        )
    ) == [
        (None, "missing", 1, 0, 0),
        (at().date(), "differs", 1, 2, 2),
        (at().date(), "matched", 1, 1, 1),
        (at().date(), "missing", 1, 8, 0),
    ]
    findings = reconcile.finding_table(spark, tmp_path).read()
    assert collect_tuples(
        findings, "origin", "origin_no", "raw_tokens_in", "stored_tokens_in"
    ) == [
        ("f", 3, 2, 0),
        ("f", 4, 0, None),
        ("usage_pages", pages[0]["page_id"], 8, None),
    ]


def test_split_inbox_separates_valid_and_rejected_rows_unchanged(table, tmp_path):
    inbox = table(
        "event_inbox",
        [make_inbox_row(), make_inbox_row(ts="yesterday", event="Message")],
    )
    valid_df, rejected_df = ingest.split_inbox(
        inbox, tmp_path / "valid", tmp_path / "rejected"
    )
    valid_row, invalid_row = collect_tuples(inbox)
    assert (collect_tuples(valid_df), collect_tuples(rejected_df)) == (
        [valid_row],
        [(*invalid_row, "ts,event")],
    )


def test_relink_updates_only_task_id_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    events = [
        event(tokens_in=5),
        event(task_id="OWN-1"),
        event(session_id="unknown"),
        event(session_id="x", ts=at(days=-1)),
    ]
    states = table(
        "task_states", [task_state("s", "AB-1"), task_state("unknown", "AB-2")]
    )
    store = EventStore(spark, tmp_path / "store")
    changes_path = tmp_path / "changes"
    store.publish(table("usage_events", events))
    unaffected_partition = store.events.snapshot().folders[0]

    with stop_before_publishing("/events"):
        relink.relink_untracked(states, store.path, changes_path)
    relink.relink_untracked(states, store.path, changes_path)
    assert relink.relink_untracked(states, store.path, changes_path).isEmpty()

    expected_df = table("usage_events", [events[0] | {"task_id": "AB-1"}, *events[1:]])
    assert collect_tuples(store.read(), *expected_df.columns) == collect_tuples(
        expected_df
    )
    logged_changes = collect_tuples(
        relink.change_table(spark, changes_path).read(), "event_id", "task_id"
    )
    assert logged_changes == [(events[0]["event_id"], "AB-1")]
    assert unaffected_partition in store.events.snapshot().folders


def test_rollup_refreshes_incrementally_and_resumes_after_interruption(
    spark, table, tmp_path
):
    rollup_table = rollup.rollup_table(spark, tmp_path)
    initial_events = [event(ts=at(days=-20), tokens_in=1), event(tokens_in=2)]
    rollup.refresh_rollup(table("usage_events", initial_events), tmp_path)
    latest_partition = rollup_table.snapshot().folders[-1]
    events = table(
        "usage_events",
        [
            *initial_events,
            event(ts=at(days=-20), tokens_in=4),
            event("stop", ts=at(days=-20), tokens_in=8),
        ],
    )

    with stop_before_publishing(tmp_path.name):
        rollup.refresh_rollup(events, tmp_path)
    assert rollup.refresh_rollup(events, tmp_path) == [date(2025, 7, 8)]
    assert rollup.refresh_rollup(events, tmp_path) == []
    assert collect_tuples(rollup_table.read(), "event_day", "events", "tokens") == [
        (date(2025, 7, 8), 3, 5),
        (date(2025, 7, 28), 1, 2),
    ]
    assert latest_partition in rollup_table.snapshot().folders


def test_productivity_upsert_keeps_latest_pull(spark, table, tmp_path):
    earliest_page, latest_page, stale_page = (
        make_daily_page(DAY | {"totalLinesAdded": hour}, pulled_at=at(hours=hour))
        for hour in (1, 9, 3)
    )
    for page in (earliest_page, latest_page, stale_page, latest_page):
        productivity.upsert_productivity(table("daily_pages", [page]), tmp_path)
    table_snapshot = productivity.productivity_table(spark, tmp_path).snapshot()
    assert collect_tuples(table_snapshot.read(), "lines_added") == [(9,)]
    assert table_snapshot.read_last_write().isEmpty()


def test_snapshot_export_writes_full_reports_and_replaces_previous_snapshot(
    spark, table, tmp_path
):
    def read_report_json(period: str, report: str) -> dict:
        snapshot_dir = tmp_path / manifests.latest(spark, tmp_path)[1]["folder"]
        (file,) = snapshot_dir.glob(f"period={period}/report={report}/*.json")
        return json.loads(file.read_text())

    events = [
        *(event("tool_use", tool=name) for name in ("Bash", "Read", "Read")),
        event("error"),
        event(tokens_in=7),
    ]
    snapshot.export_snapshot(table("usage_events", events), NOW, tmp_path)
    assert read_report_json("7d", "tool_stats") == {
        "as_of": "2025-07-31T12:00:00Z",
        "entries": [{"tool": "Read", "uses": 2}, {"tool": "Bash", "uses": 1}],
        "totals": {
            "uses": 3,
            "errors": 1,
            "web_search": 0,
            "web_fetch": 0,
            "error_rate": 0.3333,
        },
    }
    assert read_report_json("all", "stop_reasons")["entries"] == [
        {"stop_reason": None, "messages": 1}
    ]
    assert read_report_json("30d", "effort_by_task")["totals"] == {
        "sessions": 1,
        "tokens": 7,
    }
    assert read_report_json("24h", "effort_by_task")["totals"] == {
        "sessions": 0,
        "tokens": None,
    }

    snapshot.export_snapshot(table("usage_events", []), NOW, tmp_path)
    assert [
        len(row.entries) for row in snapshot.read_snapshot(spark, tmp_path).collect()
    ] == [0] * 36
