"""Test the insight queries against small hand-computed cases, using synthetic transcripts and API pages."""

from datetime import date

from tests.rows import (
    at,
    make_tool_call,
    event,
    make_user_line,
    make_billing_request,
    result,
    make_transcript,
    collect_tuples,
    make_assistant_line,
    make_turn_end,
    make_usage_page,
)
from turnmeter.insights import activity, costs, groups, pulls, tools


def test_task_cost_uses_billed_cost_and_falls_back_to_list_price(table):
    prices = [
        {
            "model": "m",
            "usd_in": 2.0,
            "usd_out": 10.0,
            "usd_cache_read": 0.0,
            "usd_cache_write": 0.0,
        }
    ]
    events = [
        event(task_id="AB-1", model="m", tokens_in=10**6, cost_usd=0.0),
        event(task_id="AB-1", model="m", tokens_in=10**6, tokens_out=10**5),
        event(task_id="AB-1", model="unlisted", tokens_in=10**6),
        event(cost_usd=1.0),
    ]
    actual_df = costs.task_cost(
        table("usage_events", events), table("model_prices", prices)
    )
    assert collect_tuples(actual_df) == [
        (None, 1, 0, 1.0, 0.0, 1.0, 0.25),
        ("AB-1", 3, 1, 0.0, 3.0, 3.0, 0.75),
    ]


def test_billed_message_is_attributed_to_next_stop_or_falls_back_to_last(table):
    stops = [
        event("stop", ts=at(hours=hour), task_id=task)
        for hour, task in [(1, "A"), (5, "B"), (5, "later id")]
    ]
    messages = [
        event(ts=at(hours=hour), tokens_in=tokens)
        for hour, tokens in [(0, 1), (1, 2), (2, 4), (9, 8)]
    ]
    unknown_session_events = [
        event(event_type, session_id="unknown", tokens_in=16)
        for event_type in ("message", "stop")
    ]
    events = table(
        "usage_events",
        [
            row | {"source": "cursor"}
            for row in stops + messages + unknown_session_events
        ],
    )
    actual = collect_tuples(
        costs.editor_usage_by_task(events), "has_turn", "task_id", "tokens"
    )
    assert actual == [(False, None, 16), (True, "A", 3), (True, "B", 12)]


def test_tool_call_matches_next_result_in_same_file(table):
    lines = make_transcript(
        "a",
        make_user_line("too early", at(0), result("c1")),
        make_assistant_line(
            "u1",
            at(1),
            make_tool_call("Bash", "c1"),
            make_tool_call("Bash", "c2"),
            make_tool_call("Bash"),
        ),
        make_user_line("u2", at(3), result("c1", True), result("c1")),
    )
    lines += make_transcript(
        "b",
        make_assistant_line("u1", at(1), make_tool_call("Bash", "c2")),
        make_user_line("u3", at(2), result("c2")),
    )
    assert collect_tuples(tools.call_outcomes(table("transcript_lines", lines))) == [
        ("Bash", 2, 1, 1, 1.0, 2000, 2000)
    ]


def test_failure_streak_ends_only_at_successful_result(table):
    failure = result(is_error=True)
    duplicate_line = make_user_line("u1", None, {"type": "text"}, failure)
    lines = make_transcript(
        "a",
        duplicate_line,
        duplicate_line,
        make_assistant_line("u2", None),
        make_user_line("u3", None, failure, result(), failure, failure),
    )
    assert collect_tuples(tools.failure_streaks(table("transcript_lines", lines))) == [
        ("a", 1, 1, 4, 2, True),
        ("a", 4, 2, 4, 2, False),
    ]


def test_active_time_excludes_gaps_over_30_minutes(table):
    timestamps = {
        "first": at(0),
        "after 30 minutes": at(1800),
        "after just over": at(3600, microseconds=1),
    }
    events = table(
        "usage_events",
        [event(task_id=task_id, ts=ts) for task_id, ts in timestamps.items()],
    )
    active_ms_by_task = dict(
        collect_tuples(activity.task_active_time(events), "task_id", "active_ms")
    )
    assert active_ms_by_task == {
        "first": 0,
        "after 30 minutes": 1_800_000,
        "after just over": 0,
    }


def test_sessions_sharing_an_endpoint_count_as_concurrent(table):
    session_hours = {
        "a": (0, 2),
        "b": (2, 5),
        "instant": (2, 2),
        "c": (3, 4),
        "d": (4, 4),
    }
    events = [
        event(session_id=session_id, ts=at(hours=hour))
        for session_id, interval in session_hours.items()
        for hour in interval
    ]
    assert collect_tuples(activity.peak_concurrency(table("usage_events", events))) == [
        (date(2025, 7, 28), 5, 3, at(hours=2))
    ]


def test_throttled_turn_does_not_reset_throttle_interval(table):
    turn_ends = [
        make_turn_end(at(second), user_name=None)
        for second in (0, 0, 119.999, 120, 239)
    ]
    assert collect_tuples(pulls.pull_schedule(table("turn_ends", turn_ends * 2))) == [
        (turn_ends[0]["turn_end_id"], "self", at(-1800), at(0), 2),
        (turn_ends[3]["turn_end_id"], "self", at(-1680), at(120), 1),
    ]


def test_malformed_page_does_not_count_toward_pull_coverage(table):
    pages = [
        make_usage_page(
            user_name="ana", window_start=at(hours=hour), pulled_at=at(hours=hour + 1)
        )
        for hour in (0, 1, 3, 5)
    ]
    pages[2]["body"] = "<html>"
    turn_ends = [make_turn_end(at(hours=hour)) for hour in (-1, 0, 2, 2.5, 3.5, 9)]
    assert collect_tuples(
        pulls.pull_gaps(table("usage_pages", pages), table("turn_ends", turn_ends))
    ) == [
        ("ana", None, at(), 1),
        ("ana", at(hours=2), at(hours=5), 2),
        ("ana", at(hours=6), None, 1),
    ]


def test_arrival_delay_uses_earliest_pull_of_each_request(table):
    pages = [
        make_usage_page(
            make_billing_request(at(0)),
            make_billing_request(at(1)),
            pulled_at=at(hours=2),
        ),
        make_usage_page(make_billing_request(at(0)), pulled_at=at(5)),
    ]
    delays = pulls.arrival_delays(table("usage_pages", pages))
    assert collect_tuples(
        delays, "requests", "beyond_lookback", "p50_ms", "max_ms"
    ) == [(2, 1, 5000, 7_199_000)]


def test_tasks_are_grouped_transitively_through_known_sessions(table):
    tasks_by_session = {"s1": "CB", "s2": "BD", "unknown": "AB"}
    events = [
        event(session_id=session_id, task_id=task, tokens_in=1)
        for session_id, tasks in tasks_by_session.items()
        for task in tasks
    ]
    actual = collect_tuples(groups.linked_task_groups(table("usage_events", events)))
    assert actual == [
        ("A", "A", 1, 1, 1),
        ("B", "B", 3, 3, 5),
        ("C", "B", 3, 1, 5),
        ("D", "B", 3, 1, 5),
    ]
