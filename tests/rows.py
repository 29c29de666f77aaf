"""Factories for test input rows. All users, transcripts and billing data in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from turnmeter.events import COUNTERS, TRANSCRIPT_SOURCE
from turnmeter.sources.tables import SCHEMAS

NOW = datetime(2025, 7, 31, 12)
START = datetime(2025, 7, 28, 9)
# Parseable timestamps whose UTC dates fall in the years 0 and 10000.
OUT_OF_RANGE_TIMESTAMPS = ("0001-01-01T00:00:00+05:30", "9999-12-31T23:59:59-05:00")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# IDs increase monotonically in row creation order.
_ids = count(1)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in a stream's landing directory."""
    write_table(landing_dir / f"{next(_ids)}.parquet", table, rows)


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def at(seconds: float = 0, **more: float) -> datetime:
    return START + timedelta(seconds=seconds, **more)


def to_iso(ts: datetime) -> str:
    return ts.isoformat(timespec="milliseconds") + "Z"


def to_epoch_ms(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def event(kind: str = "message", *, meta: dict | str = "{}", **overrides) -> dict:
    defaults = {
        "ts": START,
        "source": TRANSCRIPT_SOURCE,
        "session_id": "s",
        "user_name": "ana",
        **dict.fromkeys(COUNTERS, 0),
    }
    meta_json = meta if isinstance(meta, str) else json.dumps(meta)
    return {
        "event_id": next(_ids),
        "event": kind,
        "meta": meta_json,
        **defaults,
        **overrides,
    }


def make_inbox_row(**overrides) -> dict:
    defaults = {
        "source": "other",
        "session_id": "s",
        "user_name": "ana",
        "event": "message",
    }
    return {
        "inbox_id": next(_ids),
        "batch_id": 1,
        "received_at": START,
        **defaults,
        **overrides,
    }


def make_assistant_line(
    uuid: str | None,
    ts: datetime | None,
    *blocks,
    usage: dict | None = None,
    **overrides,
) -> dict:
    """Build a transcript line for an assistant message."""
    message = {
        "role": "assistant",
        "model": "m",
        "content": list(blocks),
        "usage": usage or {},
    }
    return {
        "uuid": uuid,
        "timestamp": ts and to_iso(ts),
        "sessionId": "s",
        "message": message,
        **overrides,
    }


def make_user_line(uuid: str | None, ts: datetime | None, *blocks, **overrides) -> dict:
    """Build a transcript line for a user message."""
    message = {"role": "user", "content": list(blocks) or "go on"}
    return {
        "uuid": uuid,
        "timestamp": ts and to_iso(ts),
        "sessionId": "s",
        "message": message,
        **overrides,
    }


def make_tool_call(name: str | None, call_id: str | None = None) -> dict:
    return {
        "type": "tool_use",
        "id": call_id,
        "name": name,
        "input": {"name": "notes.txt"},
    }


def result(call_id: str | None = None, is_error: object = None) -> dict:
    return {"type": "tool_result", "tool_use_id": call_id, "is_error": is_error}


def make_transcript(
    path: str, *lines: dict | str, first_line: int = 1, **overrides
) -> list[dict]:
    raw_lines = (
        line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
        for line in lines
    )
    return [
        {
            "transcript_path": path,
            "line_no": line_no,
            "landed_at": NOW,
            "raw_line": raw_line,
            **overrides,
        }
        for line_no, raw_line in enumerate(raw_lines, first_line)
    ]


def make_billing_request(ts: datetime, tokens: int = 1, **overrides) -> dict:
    """Build a request record for a billing page."""
    defaults = {
        "conversationId": "c",
        "model": "m",
        "chargedCents": 10,
        "tokenUsage": {"inputTokens": tokens},
    }
    return {"timestamp": str(to_epoch_ms(ts)), **defaults, **overrides}


def make_usage_page(*requests: dict | None, **overrides) -> dict:
    window = {"window_start": at(minutes=-30), "pulled_at": START}
    return {
        "page_id": next(_ids),
        "pull_id": 1,
        "page_no": 1,
        **window,
        "body": json.dumps({"usageEvents": requests}),
        **overrides,
    }


def make_daily_page(*daily_records: dict | None, **overrides) -> dict:
    return {
        "page_id": next(_ids),
        "pull_id": 1,
        "pulled_at": START,
        "body": json.dumps({"data": daily_records}),
        **overrides,
    }


def make_turn_end(fired_at: datetime, **overrides) -> dict:
    return {
        "turn_end_id": next(_ids),
        "fired_at": fired_at,
        "user_name": "ana",
        "conversation_id": "c",
        **overrides,
    }


def make_session_start(fired_at: datetime, **overrides) -> dict:
    return {
        "start_id": next(_ids),
        "fired_at": fired_at,
        "session_id": "s",
        **overrides,
    }


def make_prompt(fired_at: datetime, text: str | None, **overrides) -> dict:
    return {
        "prompt_id": next(_ids),
        "fired_at": fired_at,
        "session_id": "s",
        "prompt": text,
        **overrides,
    }


def task_state(session_id: str, task_id: str, **overrides) -> dict:
    return {
        "session_id": session_id,
        "task_id": task_id,
        "how": "branch",
        "set_at": START,
        **overrides,
    }
