"""Tests for quote parsing and thread reconstruction. All messages are synthetic."""

import math
import re
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.rows import at, collect_tuples
from turnmeter.llm import quotes, threads
from turnmeter.operators import joins, partitioning

MESSAGE_SCHEMA = {
    "message_id": pa.int64(),
    "sent_at": pa.timestamp("us"),
    "text": pa.string(),
    "role": pa.string(),
}
QUESTION = "How do I keep basil alive indoors? Mine wilts within a week of buying it."


def test_links_replies_and_strips_quotes(spark):
    texts = [
        QUESTION,
        "Ana wrote:\r\n> how do I keep basil\r\n>   alive indoors? Mine wilts\r\n"
        "> within a week of buying it.\r\n\r\nSplit it.",
        "Thanks!\n\nBo wrote:\n\n> Split it.\n> Ana wrote:\n> > "
        + QUESTION
        + "\n\n\nI will: 2 > 1.",
        ">Mine wilts within a week of buying it.\nMine too. She wrote:\nnothing.",
        "> This one never reached the archive.\n>> " + QUESTION + "\nAgreed.",
        "> Nobody here said this.\nA new topic.",
    ]
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [(i, at(i), text, "user") for i, text in enumerate(texts)],
    )
    turns_df = threads.build_conversation_turns(messages_df)
    assert collect_tuples(
        turns_df,
        "message_id",
        "parent_id",
        "thread_id",
        "conversation_id",
        "turn",
        "text",
    ) == [
        (0, None, 0, 0, 0, QUESTION),
        (1, 0, 0, 0, 1, "Split it."),
        (2, 1, 0, 0, 2, "Thanks!\n\nI will: 2 > 1."),
        (3, 0, 0, 3, 0, "Mine too. She wrote:\nnothing."),
        (4, 0, 0, 4, 0, "Agreed."),
        (5, None, 5, 5, 0, "A new topic."),
    ]
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        turns_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_quoted_passages_match_original(spark):
    rewrapped = ">> HOW do I keep basil\n> >\talive  indoors? Mine wilts\n>> within a week of buying it\nYes."
    parsed_df = quotes.parse_messages(
        create_df(
            spark, MESSAGE_SCHEMA, [(1, at(), QUESTION), (2, at(), rewrapped), (3,)]
        )
    )
    original, reply, empty = parsed_df.orderBy("message_id").collect()
    assert [(entry.level, entry.chars) for entry in reply.passages] == [
        (2, 33),
        (2, 37),
        (0, 3),
    ]
    assert [entry.passage for entry in reply.passages[:2]] == [
        entry.passage for entry in original.passages
    ]
    assert (reply.text, empty.text, empty.passages) == ("Yes.", "", [])
    assert not re.search(
        "Python|Pandas|Exchange",
        parsed_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "unit", ["a", " ", "\n", "\n ", "é. ", "?", "wrote: ", "schrieb "]
)
def test_quoted_passages_match_for_long_repetitive_text(spark, unit):
    text = f"Start\n{unit * 200_000}end"
    reply = "> " + text.replace("\n", "\n> ") + "\n>> Older."
    parsed_df = quotes.parse_messages(
        create_df(spark, MESSAGE_SCHEMA, [(1, at(), text), (2, at(), reply)])
    )
    (_, original_passages), (_, quoted_passages) = collect_tuples(
        parsed_df, "message_id", "passages.passage"
    )
    assert original_passages and quoted_passages[:-1] == original_passages


def test_input_is_scanned_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    count_read = F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()
    messages_df = create_df(
        spark, MESSAGE_SCHEMA, [(1, at(1), "One."), (2, at(2), "> One.\nTwo.")]
    ).repartition(1)
    turns_df = threads.build_conversation_turns(messages_df.filter(count_read()))
    assert (
        collect_tuples(turns_df, "turn", "text") == [(0, "One."), (1, "Two.")]
        and rows_read.value == 2
    )
    assert collect_tuples(
        threads.link_replies(messages_df), "message_id", "parent_id"
    ) == [(1, None), (2, 1)]


def test_large_input_code_paths_handle_long_chain_and_frequent_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    chain = [
        (
            -n,
            at(n),
            f"> {generate_text(n - 1, 9)}\n{generate_text(n, 9)}",
            ["user", "assistant"][n % 2],
        )
        for n in range(21)
    ]
    greetings = [
        (n, at(n), "> Hello there.\nHi." if n % 2 else "Hello there.")
        for n in range(100, 200)
    ]
    chats_df = threads.build_chat_rows(
        threads.build_conversation_turns(
            create_df(spark, MESSAGE_SCHEMA, chain + greetings)
        ),
        max_turns=8,
    )
    rows = chats_df.orderBy("conversation_id", "part").collect()
    chain_messages = [tuple(message) for row in rows[:3] for message in row.messages]
    assert chain_messages == [
        (message_id, role, generate_text(-message_id, 9))
        for message_id, _, _, role in chain
    ]
    pairs = [[message.message_id for message in row.messages] for row in rows[3:]]
    assert pairs == [[message_id, message_id + 1] for message_id in range(100, 200, 2)]


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(generate_text(line, 12) for line in range(20_000))
    rows = [
        (1, None, "> Two.\nOne."),
        (2, None, "> One.\nTwo."),
        (3, at(), "Myself.\n> Myself."),
        (3, at(), "Myself.\n> Myself."),
        (3, at(9), "> Myself.\nSent again."),
        (4, at(), None),
        (5, datetime.max, ">\n> >\n"),
        (None, at(), "No id."),
        (6, at(), long_text),
        (7, at(), "> " + long_text.replace("\n", "\n> ")),
    ]
    messages_df = with_conflicting_columns(create_df(spark, MESSAGE_SCHEMA, rows))
    assert collect_tuples(
        threads.build_conversation_turns(messages_df),
        "message_id",
        "parent_id",
        "turn",
        "role",
        "text",
    ) == [
        (1, None, 0, None, "One."),
        (2, 1, 1, None, "Two."),
        (3, None, 0, None, "Myself."),
        (4, None, 0, None, ""),
        (5, None, 0, None, ""),
        (6, None, 0, None, long_text),
        (7, 6, 1, None, ""),
    ]
    assert not threads.build_chat_rows(
        threads.build_conversation_turns(messages_df.limit(0))
    ).collect()


def get_parent_ids(spark, *texts: str) -> list[int | None]:
    messages_df = create_df(
        spark, MESSAGE_SCHEMA, [(i, at(i), text) for i, text in enumerate(texts)]
    )
    return [
        parent_id
        for _, parent_id in collect_tuples(
            threads.link_replies(messages_df), "message_id", "parent_id"
        )
    ]


def test_shared_passage_scores_for_every_candidate_parent(spark):
    shared = generate_text(1, 40)
    first = generate_text(2, 9)
    second = generate_text(3, 9)
    unquoted = generate_text(4, 9)
    originals = (
        f"{shared}\n\n{first}",
        f"{shared}\n\n{second}\n\n{unquoted}",
        shared,
        first,
        second,
    )
    replies = (
        f"> {shared}\n>\n> {first}\nAll of it.",
        f"> {shared}\n>\n> {second}\nPart of it.",
    )
    assert get_parent_ids(spark, *originals, *replies)[5:] == [0, 1]


@pytest.mark.parametrize(
    "unquoted", ["", "\n\nSent from a telephone with very small keys."]
)
def test_separates_interleaved_conversations_with_identical_turns(spark, unquoted):
    conversations = [
        [
            f"{QUESTION} {generate_text(n, 9)}",
            QUESTION,
            generate_text(10 + n, 9),
            "Thanks.",
        ]
        for n in range(3)
    ]
    rows = []
    for index, conversation in enumerate(conversations):
        for turn, text in enumerate(conversation):
            quoted = "".join(
                f"\n{'>' * level} {conversation[turn - level]}"
                for level in (1, 2)
                if level <= turn
            )
            rows.append(
                (10 * index + turn, at(10 * turn + index), text + unquoted + quoted)
            )
    turns_df = threads.build_conversation_turns(create_df(spark, MESSAGE_SCHEMA, rows))
    expected = [
        (10 * n, turn, text + unquoted)
        for n, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation)
    ]
    assert collect_tuples(turns_df, "conversation_id", "turn", "text") == expected


def test_links_short_and_partial_quotes_to_parent(spark):
    report = "Hello all. Is build 4711 broken? The nightly job, which signs our packages, has stopped twice this week."
    unrelated = "Hello all. The canteen will stay closed on Friday because of repairs."
    replies = [
        "> Is build 4711 broken?\nYes.",
        "> job, which signs our\n> packages, has stopped\nI saw that.",
        "> our packages\nWhich ones?",
        "> Hello all. This mail never reached the archive at any time.\nA pity.",
        "> Hello all. Nor did this one get here, for some reason.\n>> Is build 4711 broken?\nStill?",
    ]
    assert get_parent_ids(spark, report, unrelated, *replies) == [
        None,
        None,
        0,
        0,
        0,
        None,
        0,
    ]


def test_parent_ids_match_brute_force(spark):
    rng = Random(7)
    vocabulary = [f"{'w' * n}ord" for n in range(1, 13)]
    # Each message contains a unique word, so none is quoted in full.
    messages = [
        [
            {f"own{n}", *rng.sample(vocabulary, 4)},
            *(set(rng.sample(vocabulary, 3)) for _ in "12"),
        ]
        for n in range(60)
    ]

    def score_words(words: set[str], depth: int) -> int:
        return sum(
            math.ceil(
                len(word) * 10**6 / sum(word in message[depth] for message in messages)
            )
            for word in words
        )

    def find_best_parent(reply_id: int) -> int | None:
        scores = [
            (
                -level,
                direct_score,
                score_words(messages[reply_id][2] & message[1], 1) if level == 1 else 0,
                message_id,
            )
            for message_id, message in enumerate(messages[:reply_id])
            for level in (1, 2)
            if (direct_score := score_words(messages[reply_id][level] & message[0], 0))
        ]
        return max(scores)[-1] if scores else None

    texts = [
        "\n".join(
            ">" * level + ". ".join(sorted(words))
            for level, words in enumerate(message)
        )
        for message in messages
    ]
    assert get_parent_ids(spark, *texts) == list(
        map(find_best_parent, range(len(messages)))
    )
