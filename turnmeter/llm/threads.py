"""Reconstruct conversations from a message archive by matching quoted text.

Messages are rows of ``message_id``, ``sent_at`` (timestamp_ntz), ``role`` and ``text``; other columns are not
read. The archive is scanned and parsed once. Linking messages shuffles only passage hashes, and the texts
are shuffled just once, with quotations removed.

Rows with a null id are dropped. Messages are deduplicated by id, keeping the earliest timestamp and text.
Null text is treated as empty, null timestamps sort first, and timestamp ties are broken by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.parents import find_parents, with_quotation_hashes
from turnmeter.llm.quotes import parse_messages
from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.reuse import iterate_until_converged, materialize

MAX_TURNS_PER_ROW = 256

_MIN_TIMESTAMP = "timestamp_ntz '0001-01-01 00:00:00'"


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's ``sent_at``, the ``parent_id`` it replies to, and the ``quote_level`` of the match.

    The parent is the earlier message that contributed most of the shallowest quote level. A sentence or word
    sequence credits every message that wrote it, with its character count split evenly among them. Ties go to the
    candidate that itself quotes most of the deeper levels, then to one that is quoted in full, then to the latest.
    If the parent is missing from the archive, a nested quotation still links to an ancestor. A message has no parent
    if its quotations match nothing, or only a common phrase within unmatched text (``parents.CHANCE_MATCH_CHARS``).
    """
    return _build_reply_links(
        materialize(_parse_and_hash_messages(messages).drop("role", "text"))
    )


def build_conversation_turns(messages: DataFrame) -> DataFrame:
    """Return each message's position in its conversation, its ``role``, and its ``text`` without quotations.

    The first reply to a message continues its conversation, and each later reply starts a new one, so every
    turn answers the previous turn. ``conversation_id`` is the message id of turn 0, and ``thread_id`` is the id
    of the root message shared by all these branches.
    """
    parsed = materialize(_parse_and_hash_messages(messages))
    texts = first_per_key(
        parsed.drop("passages"), ["message_id"], ["sent_at", "text", "role"]
    ).drop("sent_at")
    positions = _compute_thread_positions(materialize(_build_reply_links(parsed)))
    columns = (
        "thread_id",
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        "role",
        "text",
    )
    return texts.join(positions, "message_id").select(*columns)


def build_chat_rows(turns: DataFrame, max_turns: int = MAX_TURNS_PER_ROW) -> DataFrame:
    """Collect each conversation's ``messages`` in order, with one row per ``part`` of up to ``max_turns`` turns."""
    message = F.struct("message_id", "role", F.col("text").alias("content"))
    ordered_messages = F.sort_array(
        F.collect_list(F.struct("turn", message.alias("message")))
    )["message"]
    parts = turns.groupBy(
        "thread_id", "conversation_id", F.expr(f"turn div {max_turns}").alias("part")
    )
    return parts.agg(F.count("*").alias("n_turns"), ordered_messages.alias("messages"))


def _parse_and_hash_messages(messages: DataFrame) -> DataFrame:
    sent_at = F.coalesce("sent_at", F.expr(_MIN_TIMESTAMP)).alias("sent_at")
    valid_messages = messages.select("message_id", sent_at, "role", "text").dropna(
        subset="message_id"
    )
    return with_quotation_hashes(parse_messages(valid_messages))


def _build_reply_links(parsed: DataFrame) -> DataFrame:
    first_sent = parsed.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"))
    return first_sent.join(find_parents(parsed), ["message_id", "sent_at"], "left")


def _compute_thread_positions(links: DataFrame) -> DataFrame:
    """Resolve thread positions by pointer jumping, doubling the distance up the reply chain in each iteration.

    Each row summarizes a path of ``span`` messages from itself to ``thread_id``; ``above`` is the next ancestor.
    Once the path includes the start of the row's conversation, ``conversation_id`` and ``turn`` are final.
    """
    replies = links.dropna(subset="parent_id").groupBy("parent_id")
    first_replies = replies.agg(
        F.min(F.struct("sent_at", "message_id"))["message_id"].alias("message_id")
    )
    flagged = links.join(
        first_replies.select("message_id", F.lit(True).alias("continues")),
        "message_id",
        "left",
    )
    initial_paths = flagged.selectExpr(
        "message_id",
        "parent_id",
        "parent_id as above",
        "message_id as thread_id",
        "if(continues, null, message_id) as conversation_id",
        "0L as turn",
        "1L as span",
    )
    return iterate_until_converged(initial_paths, _pointer_jump_step).drop(
        "above", "span"
    )


def _pointer_jump_step(stretches: DataFrame) -> DataFrame | None:
    unresolved = stretches.dropna(subset="above")
    if unresolved.isEmpty():
        return None
    ancestors = stretches.select(
        F.col("message_id").alias("above"), F.struct("*").alias("next")
    )
    extended = lookup_join(
        unresolved, ancestors, "above", spread_by="message_id"
    ).selectExpr(
        "message_id",
        "parent_id",
        "next.above",
        "next.thread_id",
        "coalesce(conversation_id, next.conversation_id) as conversation_id",
        "if(conversation_id is null, span + next.turn, turn) as turn",
        "span + next.span as span",
    )
    return extended.unionByName(stretches.filter("above is null"))
