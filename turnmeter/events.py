"""The canonical usage event schema. All feeds are normalised to it and all reports read it."""

from collections.abc import Mapping

# Allowed values for an event's source and type.
TRANSCRIPT_SOURCE = "claude-code"
EDITOR_SOURCE = "cursor"
SOURCES = (TRANSCRIPT_SOURCE, EDITOR_SOURCE, "other")
EVENT_TYPES = (
    "session_start",
    "prompt",
    "tool_use",
    "message",
    "productivity",
    "stop",
    "error",
)

# Placeholders used when the producer omits the session or user.
UNKNOWN_SESSION = "unknown"
DEFAULT_USER = "self"

COUNTERS = ("tokens_in", "tokens_out", "cache_read", "cache_write")

# Deduplication key: at most one event is stored per key. Events with a null ext_id have no key.
EVENT_KEY = ("source", "ext_id")

# Ordered mapping of column names to SQL types.
Schema = Mapping[str, str]

EVENT_SCHEMA: Schema = {
    "ts": "timestamp_ntz",
    "source": "string",
    "session_id": "string",
    "user_name": "string",
    "event": "string",
    "tool": "string",
    "project": "string",
    "task_id": "string",
    "model": "string",
    **dict.fromkeys(COUNTERS, "bigint"),
    "cost_usd": "double",
    "ext_id": "string",
    "meta": "string",
}

# Lineage columns: the source transcript or feed, the line or row number, and the position within that record.
ORIGIN_SCHEMA: Schema = {
    "origin": "string",
    "origin_no": "bigint",
    "origin_part": "int",
}

# The rejection reason and raw payload of an input record that produced no event.
REJECTION_SCHEMA: Schema = {"reason": "string", "payload": "string"}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Return the schema as a DDL struct type."""
    return f"struct<{to_ddl(schema)} >"
