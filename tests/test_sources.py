"""Tests for parsing source feeds into events. All transcripts and pages, including malformed ones, are synthetic."""

import hashlib
import json
from datetime import datetime
from random import Random

import pytest

from tests.rows import (
    NOW,
    at,
    make_tool_call,
    make_daily_page,
    to_epoch_ms,
    make_inbox_row,
    make_user_line,
    make_billing_request,
    result,
    make_transcript,
    collect_tuples,
    make_assistant_line,
    make_turn_end,
    make_usage_page,
    write_table,
)
from turnmeter.events import COUNTERS, TRANSCRIPT_SOURCE
from turnmeter.sources import editor, file_ranges, transcripts
from turnmeter.sources.inbox import with_validation_errors
from turnmeter.sources.tables import read_table
from turnmeter.sources.transcript_files import read_transcript_files


def test_parses_transcript_into_complete_events(table):
    usage = {
        "input_tokens": 1,
        "output_tokens": 2,
        "cache_creation_input_tokens": 4,
        "server_tool_use": {"web_fetch_requests": 3},
    }
    workspace = {"cwd": "/src/app/", "gitBranch": "fix/AB-1"}
    lines = make_transcript(
        "a.jsonl",
        make_user_line("u0", at(0)),
        '{"uuid": "cut of',
        "  ",
        make_assistant_line(
            "u1",
            at(1.5),
            {"type": "text"},
            make_tool_call("Read"),
            make_tool_call(None),
            usage=usage,
            **workspace,
        ),
        make_user_line(
            "u2",
            None,
            None,
            result("c1", "true"),
            7,
            result("c2", True),
            sessionId=None,
            **workspace,
        ),
    )
    records = transcripts.build_transcript_records(table("transcript_lines", lines))
    malformed, message, read_call, unnamed_call, error = records.orderBy(
        "origin_no", "origin_part"
    ).collect()

    assert (malformed.origin_no, malformed.payload) == (
        2,
        '{"uuid": "cut of',
    ) and malformed.reason
    events = [message, read_call, unnamed_call, error]
    assert [(row.event, row.ext_id, row.tool, row.model) for row in events] == [
        ("message", "u1", None, "m"),
        ("tool_use", "u1:t0", "Read", "m"),
        ("tool_use", "u1:t1", None, "m"),
        ("error", "u2:e3", None, None),
    ]
    assert {
        (row.source, row.user_name, row.project, row.task_id, row.reason)
        for row in events
    } == {(TRANSCRIPT_SOURCE, "self", "app", "AB-1", None)}
    assert [[row[counter] for counter in COUNTERS] for row in (message, read_call)] == [
        [1, 2, 0, 4],
        [0, 0, 0, 0],
    ]
    assert json.loads(message.meta) == {
        "stop_reason": None,
        "latency_ms": 1500,
        "n_tools": 2,
        "tools": ["Read", None],
        "web_search": 0,
        "web_fetch": 3,
        "service_tier": None,
        "gitBranch": "fix/AB-1",
    }
    assert (read_call.meta, json.loads(error.meta)) == ("{}", {"tool_use_id": "c2"})
    assert (error.session_id, error.ts) == ("unknown", NOW)


@pytest.mark.parametrize(
    "strays",
    [[], [7, json.dumps(make_tool_call("Spelled")), [make_tool_call("Nested")], None]],
    ids=["", "strays"],
)
def test_pathological_unused_content_does_not_drop_line(
    default_session, tmp_path, strays
):
    line = json.dumps(
        make_assistant_line(
            "u1", at(), *strays, make_tool_call("Read"), usage={"output_tokens": 3}
        )
    )
    inputs = [
        '{"name": 1, "name": 2}',
        json.dumps({"text": "x" * 25_000_000}),
        "[" * 900 + "]" * 900,
        "9" * 2_000,
    ]
    inputs += [] if strays else ["[" * 1_100 + "]" * 1_100]
    lines = make_transcript(
        "a", *(line.replace('{"name": "notes.txt"}', text) for text in inputs)
    )
    write_table(tmp_path / "transcript_lines.parquet", "transcript_lines", lines)
    messages_df = transcripts.messages(
        read_table(default_session, str(tmp_path), "transcript_lines")
    )
    assert collect_tuples(messages_df, "tools", "tokens_out") == [(["Read"], 3)] * len(
        inputs
    )


def test_is_object_matches_python_json_parser(table):
    random = Random(1)
    valid_lines = [
        make_assistant_line(
            "u", at(), make_tool_call("A"), 5, "x", make_tool_call("B")
        ),
        make_user_line("v", at(), result("c", "true"), result("d", {})),
    ]

    def make_fuzzed_line() -> str:
        text = json.dumps(random.choice(valid_lines))
        offset = random.randrange(len(text))
        return (
            text[:offset]
            + random.choice(["", *'{}[],":\\1 '])
            + text[offset + random.choice([0, 1, 5]) :]
        )

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed_df = transcripts.parse_lines(
        table(
            "transcript_lines",
            make_transcript("a", *(make_fuzzed_line() for _ in range(8_000))),
        )
    )
    assert [
        text
        for text, actual in collect_tuples(parsed_df, "raw_line", "is_object")
        if actual != is_object(text)
    ] == []


def test_invalid_page_entry_does_not_affect_other_entries(table):
    request = make_billing_request(at(), chargedCents=0.0001)
    pages = table(
        "usage_pages",
        [
            make_usage_page(request),
            make_usage_page(request, 42, json.dumps(request), [request], request),
        ],
    )
    rows = editor.billing_rows(pages).orderBy("page_id", "position").collect()
    assert [row.reason is None for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert (
        len(
            {
                (row.ext_id, row.tokens_in, row.cost_usd)
                for row in rows
                if not row.reason
            }
        )
        == 1
    )
    assert editor.filter_valid_pages(pages).count() == 2


def test_latency_follows_line_order_across_chunks(table):
    distant_line_no = 10 * transcripts.LINES_PER_CHUNK
    lines = [
        *make_transcript(
            "a.jsonl",
            make_assistant_line("first", at(10)),
            make_assistant_line("backwards", at(5)),
            make_assistant_line("untimed", None),
        ),
        *make_transcript(
            "a.jsonl",
            "not json",
            make_assistant_line("far", at(7)),
            first_line=distant_line_no,
        ),
        *make_transcript("b.jsonl", make_assistant_line("other file", at(20))),
    ]
    latency = transcripts.compute_turn_latency(table("transcript_lines", lines))
    assert [row[-1] for row in collect_tuples(latency)] == [None, 0, None, 2000, None]


def test_billing_keys_hash_raw_values(table):
    requests = [
        make_billing_request(
            at(), chargedCents=cents, userEmail="ana@corp.example", isHeadless=False
        )
        for cents in (10, 0.0001)
    ]
    requests += [{"timestamp": str(to_epoch_ms(at()))}, {"timestamp": "pending"}]
    pages = table(
        "usage_pages",
        [make_usage_page(*requests), make_usage_page(), make_usage_page(body="<html>")],
    )
    int_cost, float_cost, minimal, invalid_ts, malformed = (
        editor.billing_records(pages).orderBy("origin_no", "origin_part").collect()
    )

    raw_values = ["c|m|ana@corp.example|10", "c|m|ana@corp.example|0.0001", "|||"]
    keys = [
        "cursor:"
        + hashlib.sha1(f"{to_epoch_ms(at())}|{text}".encode()).hexdigest()[:24]
        for text in raw_values
    ]
    assert [int_cost.ext_id, float_cost.ext_id, minimal.ext_id] == keys
    assert (int_cost.source, int_cost.event, int_cost.task_id) == (
        "cursor",
        "message",
        None,
    )
    assert (int_cost.ts, int_cost.cost_usd) == (at(), 0.1)
    assert json.loads(int_cost.meta) == {
        "cursorEmail": "ana@corp.example",
        "isHeadless": False,
    }
    assert (
        minimal.session_id,
        minimal.user_name,
        minimal.tokens_in,
        minimal.cost_usd,
    ) == ("unknown", "self", 0, None)
    assert (invalid_ts.reason, malformed.reason, malformed.payload) == (
        "unreadable timestamp",
        "broken page",
        "<html>",
    )


def test_owner_filter_drops_only_rows_with_different_email(table):
    emails = ["ana@corp.example", "Ana@corp.example", "", None]
    page = make_usage_page(
        *(make_billing_request(at(), userEmail=email) for email in emails),
        owner_email=emails[0],
    )
    filtered_df = editor.billing_rows(table("usage_pages", [page]), own_rows_only=True)
    assert collect_tuples(filtered_df, "email") == [(None,), ("",), (emails[0],)]


def test_productivity_counters_are_stored_in_meta(table):
    page = make_daily_page(
        {
            "userId": "u1",
            "day": "2025-07-01",
            "totalLinesAdded": 9,
            "mostUsedModel": "m",
        },
        {"day": "2025-07-01"},
    )
    valid, missing_user = (
        editor.productivity_records(table("daily_pages", [page]))
        .orderBy("origin_part")
        .collect()
    )
    assert (valid.ext_id, valid.session_id, valid.ts) == (
        "cursor-daily:u1:2025-07-01",
        "daily:2025-07-01",
        datetime(2025, 7, 1),
    )
    zeros = {field: 0 for _, field in editor.PRODUCTIVITY_MEMBERS.values()}
    assert json.loads(valid.meta) == {"day": "2025-07-01", **zeros, "linesAdded": 9}
    assert missing_user.reason == "no userId or day"


def test_turn_ends_derive_project_and_task_from_first_workspace_root(table):
    turn_ends = [
        make_turn_end(
            at(),
            generation_id="g",
            status="completed",
            workspace_roots=["/src/app", "/lib"],
            branch="AB-1",
        ),
        make_turn_end(
            at(0.0015),
            conversation_id=None,
            workspace_roots=["", "/lib"],
            branch="AB-1",
        ),
    ]
    records = editor.turn_end_records(table("turn_ends", turn_ends))
    assert collect_tuples(records, "ext_id", "project", "task_id", "meta") == [
        ("cursor-turn:g", "app", "AB-1", '{"status":"completed","generationId":"g"}'),
        (f"cursor-turn:undefined:{to_epoch_ms(at()) + 1}", None, None, "{}"),
    ]


def test_validation_errors_list_all_invalid_columns_in_order(table):
    invalid_values = {
        "ts": "2025-06-31T00:00:00Z",
        "source": None,
        "user_name": "",
        "cache_read": -1,
        "cost_usd": float("nan"),
        "meta": "[]",
    }
    validated_df = with_validation_errors(
        table(
            "event_inbox",
            [
                make_inbox_row(session_id=" ", cost_usd=-0.0),
                make_inbox_row(**invalid_values),
            ],
        )
    )
    assert collect_tuples(validated_df, "faults", "is_valid") == [
        ("", True),
        ("ts,source,user_name,cache_read,cost_usd,meta", False),
    ]


@pytest.mark.parametrize(
    "split_bytes", [10**6, 7], ids=["read whole", "split among tasks"]
)
def test_files_are_read_as_numbered_lines(
    default_session, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(file_ranges, "_ENTRIES_TO_SHARE", split_bytes // 2)
    files = {
        "long.jsonl": [
            f"línea {number} " + "x" * (number % 40) if number % 50 else ""
            for number in range(600)
        ],
        "deep/er/a b+c%20[1].jsonl": ["only line"],
        "ana/.hidden/_work/all.jsonl/.a.jsonl": ["hidden", "y" * 70_000, "z"],
        "_marked.jsonl": ["first", "second"],
        "ignored.jsonl.bak": ["not a transcript"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        write_options = (
            {"encoding": "utf-8-sig", "newline": "\r\n"}
            if "marked" in name
            else {"encoding": "utf-8"}
        )
        (tmp_path / name).write_text(
            "\n".join(lines) + ("\n" if len(lines) > 1 else ""), **write_options
        )
    (tmp_path / "empty.jsonl").touch()

    lines_df = read_transcript_files(
        default_session, str(tmp_path), NOW, split_bytes=split_bytes
    )
    expected = [
        (name, *line)
        for name, lines in files.items()
        if name.endswith(".jsonl")
        for line in enumerate(lines, 1)
    ]
    assert collect_tuples(lines_df, "transcript_path", "line_no", "raw_line") == sorted(
        expected
    )


def test_missing_directory_returns_empty_dataframe(spark, tmp_path):
    assert read_transcript_files(spark, str(tmp_path / "missing"), NOW).isEmpty()


def test_read_table_supports_partitioned_directory(spark, table, tmp_path):
    turn_ends_df = table(
        "turn_ends",
        [make_turn_end(at(), user_name=name) for name in ("ana", "bo", None)],
    )
    turn_ends_df.write.partitionBy("user_name").parquet(
        str(tmp_path / "turn_ends.parquet")
    )
    assert collect_tuples(
        read_table(spark, str(tmp_path), "turn_ends")
    ) == collect_tuples(turn_ends_df)
