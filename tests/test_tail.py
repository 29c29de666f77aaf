"""Tests for tailing files that are modified in place. All transcripts, including malformed lines, are synthetic."""

import json

import pytest

from tests.faults import stop_before_publishing
from tests.rows import (
    NOW,
    at,
    make_tool_call,
    make_user_line,
    task_state,
    collect_tuples,
    make_assistant_line,
)
from turnmeter.jobs import receipts, tail
from turnmeter.storage.event_store import EventStore


def lines(*records: dict) -> bytes:
    return "".join(
        json.dumps(record, ensure_ascii=False) + "\n" for record in records
    ).encode()


@pytest.fixture
def file(tmp_path):
    (tmp_path / "homes/ana/.assistant").mkdir(parents=True)
    return tmp_path / "homes/ana/.assistant/_session.jsonl"


@pytest.fixture
def capture(spark, table, tmp_path):
    states = table(
        "task_states", [task_state("s", "AB-1"), task_state("unknown", "AB-9")]
    )
    input_dir, store_dir, progress_dir = (
        str(tmp_path / name) for name in ("homes", "store", "progress")
    )

    def run() -> list[tuple]:
        load_result = tail.capture_new_lines(
            spark, input_dir, states, store_dir, progress_dir, NOW, split_bytes=100
        )
        return collect_tuples(
            receipts.transcript_events(load_result.written),
            "line_no",
            "ext_id",
            "task_id",
            "latency_ms",
        )

    return run


def test_partial_line_is_deferred_and_truncated_file_is_reread(file, capture):
    prefix = lines(make_user_line("u1", at(0), cwd="/señor")) + b"{broken\r\n"
    keyless = lines(make_assistant_line(None, at(2), sessionId=None, gitBranch="BR-1"))
    last_line = lines(make_assistant_line("u3", at(5), make_tool_call("Read")))
    file.write_bytes(prefix + keyless + last_line[:-1])
    assert capture() == [(len(prefix), None, "BR-1", 2000)]
    assert capture() == []

    # Bytes before the saved offset are never reread, so overwriting them has no effect.
    file.write_bytes(keyless + prefix + last_line)
    assert capture() == [
        (len(prefix + keyless), "u3", "AB-1", 3000),
        (len(prefix + keyless), "u3:t0", "AB-1", None),
    ]

    file.write_bytes(b'{"cut')
    assert capture() == []
    file.write_bytes(
        lines(make_assistant_line("u4", at(9), cwd="/" + "long" * 200)) + last_line
    )
    assert capture() == [(0, "u4", "AB-1", 4000)]


def test_keyless_events_are_written_exactly_once_after_interrupted_run(
    spark, file, capture, tmp_path
):
    content = b""
    for second, table in enumerate(["/progress", "/events"]):
        file.write_bytes(
            content := content + lines(make_assistant_line(None, at(second)))
        )
        with stop_before_publishing(table):
            capture()
    file.write_bytes(content + lines(make_assistant_line(None, None)))
    assert [latency for *_, latency in capture()] == [None, 1000, None]
    assert capture() == []
    assert collect_tuples(EventStore(spark, tmp_path / "store").read(), "ts") == [
        (at(0),),
        (at(1),),
        (NOW,),
    ]
