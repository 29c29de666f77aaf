"""Parse the editor's three feeds: billing pages, productivity pages and turn-end notifications.

Successive pulls from each of the two APIs overlap, so most rows land multiple times. Rows are
deduplicated on a content-derived key, keeping the earliest arrival.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import EDITOR_SOURCE, Schema, to_struct_ddl
from turnmeter.functions.task_ids import TASK_ID_PATTERN, sole_task_id
from turnmeter.functions.text import after_last_slash
from turnmeter.functions.times import (
    MILLISECOND,
    parse_any_time,
    parse_epoch_millis,
    since_epoch,
)
from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.json_objects import (
    STRICT_JSON_OPTIONS,
    has_array_member,
    with_json_object,
)
from turnmeter.operators.reuse import with_pushdown_barrier
from turnmeter.sources.records import as_records, meta_json, column_or_default

LANDING_ORDER = ("page_id", "position")

# Maps each counter column to its field in a billing row's tokenUsage.
TOKEN_MEMBERS = {
    "tokens_in": "inputTokens",
    "tokens_out": "outputTokens",
    "cache_read": "cacheReadTokens",
    "cache_write": "cacheWriteTokens",
}

# Maps each productivity counter column to (API field, field in the stored event's meta).
PRODUCTIVITY_MEMBERS = {
    "lines_added": ("totalLinesAdded", "linesAdded"),
    "lines_deleted": ("totalLinesDeleted", "linesDeleted"),
    "accepted_lines_added": ("acceptedLinesAdded", "acceptedLinesAdded"),
    "accepted_lines_deleted": ("acceptedLinesDeleted", "acceptedLinesDeleted"),
    "applies": ("totalApplies", "applies"),
    "accepts": ("totalAccepts", "accepts"),
    "rejects": ("totalRejects", "rejects"),
    "tabs_shown": ("totalTabsShown", "tabsShown"),
    "tabs_accepted": ("totalTabsAccepted", "tabsAccepted"),
    "chat_requests": ("chatRequests", "chatRequests"),
    "agent_requests": ("agentRequests", "agentRequests"),
    "composer_requests": ("composerRequests", "composerRequests"),
}

# Formats for deduplication keys and daily session IDs.
BILLING_KEY_PREFIX = "cursor:"
BILLING_KEY_DIGITS = 24
DAILY_KEY_PREFIX = "cursor-daily:"
DAILY_SESSION_PREFIX = "daily:"
TURN_KEY_PREFIX = "cursor-turn:"
NO_CONVERSATION = "undefined"

_BILLING_SCHEMA = {
    **dict.fromkeys(
        ("timestamp", "conversationId", "model", "userEmail", "kind"), "string"
    ),
    "isHeadless": "boolean",
    # The key hashes this number's original text, and a double would turn 10 into 10.0.
    "chargedCents": "variant",
    "tokenUsage": to_struct_ddl(dict.fromkeys(TOKEN_MEMBERS.values(), "bigint")),
}
_DAILY_SCHEMA = {
    **dict.fromkeys(("userId", "email", "day", "date", "mostUsedModel"), "string"),
    **{field: "bigint" for field, _ in PRODUCTIVITY_MEMBERS.values()},
}


def filter_valid_pages(usage_pages: DataFrame) -> DataFrame:
    """Keep billing pages that contain a ``usageEvents`` array, even if it is empty."""
    parsed = with_json_object(
        usage_pages, "_page", F.col("body"), {"usageEvents": "array<string>"}
    )
    return parsed.filter(F.col("_page.usageEvents").isNotNull()).drop("_page")


def billing_rows(usage_pages: DataFrame, *, own_rows_only: bool = False) -> DataFrame:
    """Return one row per billed request per page; malformed pages and invalid rows have a ``reason``.

    Each page covers the whole team. ``own_rows_only`` excludes rows known to belong to
    someone other than the page's owner.
    """
    entries = _explode_pages(usage_pages, "usageEvents", _BILLING_SCHEMA)
    if own_rows_only:
        entries = entries.filter(
            "(nullif(entry.userEmail, '') = nullif(owner_email, '')) is not false"
        )
    cents_sql = "cast(entry.chargedCents as string)"
    key_fields_sql = f"array(entry.timestamp, entry.conversationId, entry.model, entry.userEmail, {cents_sql})"
    derived_cols = {
        "ts": parse_epoch_millis(F.col("entry.timestamp")),
        "session_id": column_or_default("session_id", "entry.conversationId"),
    }
    return entries.withColumns(derived_cols).selectExpr(
        *LANDING_ORDER,
        f"'{BILLING_KEY_PREFIX}' || left(sha1(array_join({key_fields_sql}, '|', '')), {BILLING_KEY_DIGITS}) as ext_id",
        "ts",
        "entry.conversationId as conversation_id",
        "session_id",
        "pulled_at",
        "user_name",
        "entry.model",
        *(
            f"coalesce(entry.tokenUsage.{field}, 0) as {counter}"
            for counter, field in TOKEN_MEMBERS.items()
        ),
        f"try_cast({cents_sql} as double) / 100 as cost_usd",
        "entry.userEmail as email",
        "entry.kind",
        "entry.isHeadless as is_headless",
        *_rejection_columns("ts is null", "unreadable timestamp"),
    )


def productivity_rows(daily_pages: DataFrame) -> DataFrame:
    """Return one row per user, day and page; malformed pages and invalid rows have a ``reason``."""
    ts = F.coalesce(parse_any_time(F.coalesce("entry.date", "entry.day")), "pulled_at")
    return (
        _explode_pages(daily_pages, "data", _DAILY_SCHEMA)
        .withColumn("ts", ts)
        .selectExpr(
            *LANDING_ORDER,
            f"'{DAILY_KEY_PREFIX}' || entry.userId || ':' || entry.day as ext_id",
            "entry.userId as api_user_id",
            "entry.day as day_text",
            f"'{DAILY_SESSION_PREFIX}' || entry.day as session_id",
            "ts",
            "pulled_at",
            "user_name",
            "entry.mostUsedModel as model",
            "entry.email",
            *(
                f"coalesce(entry.{field}, 0) as {column}"
                for column, (field, _) in PRODUCTIVITY_MEMBERS.items()
            ),
            *_rejection_columns(
                "entry.userId is null or entry.day is null", "no userId or day"
            ),
        )
    )


def _explode_pages(
    pages: DataFrame, array_field: str, entry_schema: Schema
) -> DataFrame:
    """Explode each page's array into ``position`` and ``entry``; a malformed page yields one row with both null."""
    body = F.col("body")
    entry_type = to_struct_ddl(entry_schema)
    parsed = with_json_object(
        pages, "_page", body, {array_field: f"array<{entry_type}>"}
    )
    # A non-object entry nulls the whole array. Reparse only those pages to recover their other entries.
    variant_entries = F.from_json(
        body, f"{array_field} array<variant>", STRICT_JSON_OPTIONS
    )[array_field]
    typed_entries = F.transform(
        variant_entries, lambda entry: F.try_variant_get(entry, "$", entry_type)
    )
    fallback_entries = F.when(
        F.col("_page").isNotNull() & has_array_member(body, array_field), typed_entries
    )
    # Keep the raw body only for malformed pages to avoid copying it to every exploded row.
    return (
        with_pushdown_barrier(
            parsed, "_entries", F.coalesce(f"_page.{array_field}", fallback_entries)
        )
        .filter("_entries is null or size(_entries) > 0")
        .withColumn("body", F.expr("if(_entries is null, body, null)"))
        .selectExpr(*pages.columns, "posexplode_outer(_entries) as (position, entry)")
    )


def _rejection_columns(invalid_condition: str, reason: str) -> list[str]:
    """Build the ``reason`` and ``payload`` SQL expressions for the output of ``_explode_pages``."""
    return [
        f"case when position is null then 'broken page' when {invalid_condition} then '{reason}' end as reason",
        f"case when position is null then body when {invalid_condition} then to_json(entry) end as payload",
    ]


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep billing or productivity rows that have no rejection reason."""
    return df.filter(F.col("reason").isNull()).drop("reason", "payload")


def deduplicate_by_landing_order(df: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest valid billing or productivity row per ``ext_id``, with its ``page_id`` and ``columns``."""
    valid_rows = filter_valid_rows(df).select("ext_id", *LANDING_ORDER, *columns)
    return first_per_key(valid_rows, ["ext_id"], LANDING_ORDER).drop("position")


def turn_end_rows(turn_ends: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """Return one row per notification, with its key and the project and task of its first workspace root."""
    root = F.get("workspace_roots", 0)
    fired_ms = since_epoch(F.col("fired_at"), MILLISECOND).cast("string")
    fallback_key = F.concat_ws(
        ":", F.coalesce("conversation_id", F.lit(NO_CONVERSATION)), fired_ms
    )
    return turn_ends.select(
        F.concat(
            F.lit(TURN_KEY_PREFIX), F.coalesce("generation_id", fallback_key)
        ).alias("ext_id"),
        "turn_end_id",
        F.col("fired_at").alias("ts"),
        column_or_default("session_id", "conversation_id"),
        column_or_default("user_name"),
        "model",
        "status",
        F.when(root != "", after_last_slash(root)).alias("project"),
        F.when(root != "", sole_task_id(F.col("branch"), pattern)).alias("task_id"),
        "generation_id",
    )


def billing_records(
    usage_pages: DataFrame, *, own_rows_only: bool = False
) -> DataFrame:
    """Convert billing pages to message records, which have no task or project."""
    return as_records(
        billing_rows(usage_pages, own_rows_only=own_rows_only),
        source=f"'{EDITOR_SOURCE}'",
        event="'message'",
        meta=meta_json(cursorEmail="email", kind="kind", isHeadless="is_headless"),
        origin="'usage_pages'",
        origin_no="page_id",
        origin_part="position",
    )


def productivity_records(daily_pages: DataFrame) -> DataFrame:
    """Convert productivity pages to productivity records, storing the counters in ``meta``."""
    counters = {field: column for column, (_, field) in PRODUCTIVITY_MEMBERS.items()}
    return as_records(
        productivity_rows(daily_pages),
        source=f"'{EDITOR_SOURCE}'",
        event="'productivity'",
        meta=meta_json(email="email", day="day_text", **counters),
        origin="'daily_pages'",
        origin_no="page_id",
        origin_part="position",
    )


def turn_end_records(turn_ends: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """Convert turn-end notifications to stop records."""
    return as_records(
        turn_end_rows(turn_ends, pattern),
        source=f"'{EDITOR_SOURCE}'",
        event="'stop'",
        meta=meta_json(status="status", generationId="generation_id"),
        origin="'turn_ends'",
        origin_no="turn_end_id",
    )
