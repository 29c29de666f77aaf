"""Assistant transcripts: JSON lines that become message, tool_use and error events.

Lines are rows of (``transcript_path``, ``line_no``, ``user_name``, ``landed_at``, ``raw_line``).
Their order is that of the file, never that of their timestamps, which can run backwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, TRANSCRIPT_SOURCE, to_struct_ddl
from turnmeter.functions.task_ids import TASK_ID_PATTERN, sole_task_id
from turnmeter.functions.text import folder_name, is_blank
from turnmeter.functions.times import parse_zoned_time, non_negative_elapsed_ms
from turnmeter.operators.json_objects import (
    STRICT_JSON_OPTIONS,
    has_array_member,
    with_json_object,
)
from turnmeter.operators.ordered import previous_non_null, with_ordered_scans
from turnmeter.sources.records import as_records, meta_json, column_or_default

# The member of a line's usage object that holds each counter.
USAGE_MEMBERS = {
    "tokens_in": "input_tokens",
    "tokens_out": "output_tokens",
    "cache_read": "cache_read_input_tokens",
    "cache_write": "cache_creation_input_tokens",
}
_USAGE_SCHEMA = {
    **dict.fromkeys(USAGE_MEMBERS.values(), "bigint"),
    "service_tier": "string",
    "server_tool_use": to_struct_ddl(
        {"web_search_requests": "bigint", "web_fetch_requests": "bigint"}
    ),
}
_MESSAGE_SCHEMA = {
    "role": "string",
    "model": "string",
    "stop_reason": "string",
    "usage": to_struct_ddl(_USAGE_SCHEMA),
}
_LINE_SCHEMA = dict.fromkeys(
    ("uuid", "timestamp", "sessionId", "cwd", "gitBranch"), "string"
)
# Texts and the inputs of tools are not declared, so neither their size nor what they hold matters.
_BLOCK_TYPE = to_struct_ddl(
    {
        **dict.fromkeys(("type", "id", "name", "tool_use_id"), "string"),
        "is_error": "boolean",
    }
)

# Conditions, in SQL, on a ``block`` of a parsed line.
IS_TOOL_CALL = "(role = 'assistant' and block.type = 'tool_use')"
IS_TOOL_RESULT = "(role = 'user' and block.type = 'tool_result')"

_BLOCKS_SQL = """
    transform(_content, (block, index) -> named_struct(
        'index', index,
        'type', block.type,
        'name', block.name,
        'call_id', if(block.type = 'tool_use', block.id, block.tool_use_id),
        'failed', block.is_error is true
    ))
"""

# The keys of a line's tool calls and errors. They are null without uuid, so such lines never collide.
_TOOL_USE_KEY = "uuid || ':t' || tool_index"
_TOOL_ERROR_KEY = "uuid || ':e' || block.index"

LINES_PER_CHUNK = 2**15


def line_chunk() -> Column:
    """The chunk for scans along a file, so that a huge file is shared among tasks."""
    return F.expr(f"line_no div {LINES_PER_CHUNK}")


def parse_lines(lines: DataFrame, *, content: bool = True) -> DataFrame:
    """Add each line's members as columns; they are null or default unless the line ``is_object``.

    ``is_turn`` marks an assistant line with a usage object, even an empty one. With ``content``,
    ``blocks`` holds the content list without its texts, and is empty if the content is no list.
    """
    message = (
        {**_MESSAGE_SCHEMA, "content": f"array<{_BLOCK_TYPE}>"}
        if content
        else _MESSAGE_SCHEMA
    )
    parsed = with_json_object(
        lines,
        "_line",
        F.col("raw_line"),
        {**_LINE_SCHEMA, "message": to_struct_ddl(message)},
    )
    derived = {
        "session_id": column_or_default("session_id", "_line.sessionId"),
        "user_name": column_or_default("user_name"),
        "ts": parse_zoned_time(F.col("_line.timestamp")),
        "project": folder_name(F.col("_line.cwd")),
    }
    usage = "_line.message.usage"
    copied = [
        "_line is not null as is_object",
        "_line.uuid",
        "_line.gitBranch as git_branch",
        "_line.message.role",
        "_line.message.model",
        "_line.message.stop_reason",
        f"_line.message.role <=> 'assistant' and {usage} is not null as is_turn",
        *(
            f"coalesce({usage}.{member}, 0) as {counter}"
            for counter, member in USAGE_MEMBERS.items()
        ),
        f"coalesce({usage}.server_tool_use.web_search_requests, 0) as web_search",
        f"coalesce({usage}.server_tool_use.web_fetch_requests, 0) as web_fetch",
        f"{usage}.service_tier",
    ]
    if content:
        derived["_content"] = F.coalesce(
            "_line.message.content", _parse_mixed_content()
        )
        copied.append(f"coalesce({_BLOCKS_SQL}, array()) as blocks")
    return (
        parsed.withColumns(derived).selectExpr("*", *copied).drop("_line", "_content")
    )


def _parse_mixed_content() -> Column:
    """The blocks of a list that also holds other things, which makes it null as a list of objects.

    Only such a line is parsed again, element by element. A string would then pass for the object that it
    spells, so one that starts like an object gets a space in front.
    """
    line = F.col("raw_line")
    defused = F.regexp_replace(line, r'([\[,]\s*")(?=\{|\\u007[bB])', "$1 ")
    elements = F.from_json(
        defused, "message struct<content: array<string>>", STRICT_JSON_OPTIONS
    )["message"]["content"]
    blocks = F.transform(
        elements,
        lambda text: F.when(
            text.startswith("{"), F.from_json(text, _BLOCK_TYPE, STRICT_JSON_OPTIONS)
        ),
    )
    return F.when(
        F.col("_line.message").isNotNull() & has_array_member(line, "content"), blocks
    )


def filter_blocks(condition: str) -> Column:
    return F.expr(f"filter(blocks, block -> {condition})")


def event_blocks() -> Column:
    """The blocks that become events: the calls of a turn, or the failed results of a user line."""
    return filter_blocks(
        f"(is_turn and {IS_TOOL_CALL}) or ({IS_TOOL_RESULT} and block.failed)"
    )


def with_latency(parsed: DataFrame) -> DataFrame:
    """Add ``previous_ts``, the file's nearest earlier readable time, and ``latency_ms`` since then."""
    timed = with_ordered_scans(
        parsed,
        ["transcript_path"],
        line_chunk(),
        ["line_no"],
        previous_ts=previous_non_null(F.col("ts")),
    )
    return timed.withColumn(
        "latency_ms", non_negative_elapsed_ms(F.col("previous_ts"), F.col("ts"))
    )


def fill_missing_timestamps(parsed: DataFrame) -> DataFrame:
    """Give lines without a readable timestamp the time at which they landed."""
    return parsed.withColumn("ts", F.coalesce("ts", "landed_at"))


def with_task_id_from_branch(
    parsed: DataFrame, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    return parsed.withColumn("task_id", sole_task_id(F.col("git_branch"), pattern))


def build_scan_audit(lines: DataFrame) -> DataFrame:
    """Per file: how many lines were parsed, blank or broken, and how far the file has been read."""
    parsed = F.col("is_object")
    blank = F.col("is_blank")
    measured = {
        "is_blank": ~parsed & is_blank(F.col("raw_line")),
        "bytes": F.octet_length("raw_line") + 1,
    }
    return (
        parse_lines(lines, content=False)
        .withColumns(measured)
        .groupBy("transcript_path")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(blank).alias("blank"),
            F.count_if(~blank & ~parsed).alias("broken"),
            F.count_if(parsed).alias("parsed"),
            F.count_if(parsed & F.col("uuid").isNull()).alias("without_uuid"),
            F.sum("bytes").alias("bytes_read"),
            F.max_by("ts", F.when(F.col("ts").isNotNull(), F.col("line_no"))).alias(
                "last_ts"
            ),
        )
    )


def messages(lines: DataFrame) -> DataFrame:
    """One row per assistant turn, with its counters, tools and web calls."""
    turns = (
        parse_lines(lines).filter("is_turn").withColumn("tools", event_blocks()["name"])
    )
    return turns.select(
        "transcript_path",
        "line_no",
        F.col("uuid").alias("ext_id"),
        "session_id",
        "user_name",
        "ts",
        "project",
        "model",
        *COUNTERS,
        "stop_reason",
        F.size("tools").alias("n_tools"),
        "tools",
        "web_search",
        "web_fetch",
        "service_tier",
        "git_branch",
    )


def compute_turn_latency(lines: DataFrame) -> DataFrame:
    """One row per assistant turn, with the time since the line before it."""
    parsed = parse_lines(lines, content=False).select(
        "transcript_path", "line_no", "ts", "is_turn"
    )
    return with_latency(parsed).filter("is_turn").drop("is_turn")


def tool_uses(lines: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """One row per tool call of a turn, keyed by its place among the line's calls."""
    turns = with_task_id_from_branch(parse_lines(lines).filter("is_turn"), pattern)
    return turns.select(
        "*", F.posexplode(event_blocks()["name"]).alias("tool_index", "tool")
    ).select(
        "transcript_path",
        "line_no",
        "tool_index",
        F.expr(_TOOL_USE_KEY).alias("ext_id"),
        "session_id",
        "ts",
        "tool",
        "model",
        "task_id",
    )


def extract_tool_errors(lines: DataFrame) -> DataFrame:
    """One row per failed tool result, keyed by its place among all the line's blocks."""
    replies = parse_lines(lines).filter(F.col("role") == "user")
    return replies.withColumn("block", F.explode(event_blocks())).selectExpr(
        "transcript_path",
        "line_no",
        "block.index as block_index",
        f"{_TOOL_ERROR_KEY} as ext_id",
        "session_id",
        "ts",
        "block.call_id as tool_use_id",
    )


def event_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines reduced to what their events need, which is all that is ever shuffled of them.

    Only a line that is broken, or that comes with a ``reason`` to set it aside, keeps its text as ``payload``.
    """
    broken = F.when(
        ~F.col("is_object") & ~is_blank(F.col("raw_line")), "line is not a JSON object"
    )
    reason = F.coalesce("reason", broken) if "reason" in lines.columns else broken
    is_usable = F.col("reason").isNull()
    slim = {
        "is_turn": F.col("is_turn") & is_usable,
        "blocks": F.when(is_usable, event_blocks()).otherwise(F.array()),
        "payload": F.when(~is_usable, F.col("raw_line")),
    }
    return (
        parse_lines(lines)
        .withColumn("reason", reason)
        .withColumns(slim)
        .drop("raw_line", "role", "is_object")
    )


def produces_records() -> Column:
    """Whether a row of ``event_lines`` gives anything, rather than only moving its file's clock."""
    return F.expr("is_turn or size(blocks) > 0 or payload is not null")


def build_line_records(prepared: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The records of ``event_lines`` that have been given ``latency_ms``, a time and ``task_id``."""
    # A null in front of the blocks stands for the line itself.
    parts = "if(is_turn or payload is not null, array_prepend(blocks, null), blocks)"
    rows = prepared.selectExpr(
        "*", f"posexplode({parts}) as (origin_part, block)"
    ).selectExpr(
        "*",
        "origin_part - 1 as tool_index",
        "case when not is_turn then 'error' when origin_part = 0 then 'message' else 'tool_use' end as event",
    )
    message_meta = meta_json(
        keep_nulls=True,
        stop_reason="stop_reason",
        latency_ms="latency_ms",
        n_tools="size(blocks)",
        tools="blocks.name",
        web_search="web_search",
        web_fetch="web_fetch",
        service_tier="service_tier",
        gitBranch="git_branch",
    )
    error_meta = meta_json(keep_nulls=True, tool_use_id="block.call_id")
    return as_records(
        rows,
        keep,
        source=f"'{TRANSCRIPT_SOURCE}'",
        tool="if(event = 'tool_use', block.name, null)",
        model="if(is_turn, model, null)",
        **{counter: f"if(event = 'message', {counter}, 0)" for counter in COUNTERS},
        ext_id=f"case event when 'message' then uuid when 'error' then {_TOOL_ERROR_KEY} else {_TOOL_USE_KEY} end",
        meta=f"case event when 'message' then {message_meta} when 'error' then {error_meta} end",
        origin="transcript_path",
        origin_no="line_no",
    )


def build_transcript_records(
    lines: DataFrame, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """The records of whole transcripts, linked to tasks by their branch alone."""
    prepared = with_latency(event_lines(lines)).filter(produces_records())
    return build_line_records(
        with_task_id_from_branch(fill_missing_timestamps(prepared), pattern)
    )
