"""Query tests on small synthetic datasets with hand-computed results. The base date, 2025-07-28, is a Monday."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_tool_call,
    make_daily_page,
    event,
    make_inbox_row,
    make_prompt,
    make_user_line,
    make_billing_request,
    result,
    make_session_start,
    make_transcript,
    make_assistant_line,
    make_usage_page,
    write_table,
)
from turnmeter.catalog import QUERIES
from turnmeter.sources.tables import SCHEMAS

MILLION = 1_000_000
MONDAY = date(2025, 7, 28)
PRICES = [
    {
        "model": "m",
        "usd_in": 2.0,
        "usd_out": 10.0,
        "usd_cache_read": 0.5,
        "usd_cache_write": 3.0,
    }
]


@pytest.fixture
def check(default_session, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        assert_same_rows(
            QUERIES[query_name](default_session, str(tmp_path)).collect(), expected
        )

    return assert_query_result


def test_billed_to_list_cost_ratio_uses_only_billed_rows(check):
    events = [
        event(source="cursor", model="m", tokens_in=MILLION, cost_usd=1.0),
        event(source="cursor", model="m", tokens_out=MILLION),
        event(source="cursor", model="M", tokens_in=5, ts=at(days=4)),
        event("stop", model="m", tokens_in=9),
    ]
    expected = [
        (date(2025, 7, 1), "cursor", "m", 2, 2 * MILLION, 12.0, 1, 1.0, 0.5),
        (date(2025, 8, 1), "cursor", "M", 1, 5, None, 0, None, None),
    ]
    check("token_cost_by_model", expected, usage_events=events, model_prices=PRICES)


def test_cache_savings_are_net_of_write_costs(check):
    events = [
        event(model="m", cache_write=MILLION),
        event(model="m", cache_read=3 * MILLION),
        event(project=""),
    ]
    expected = [
        (None, "m", 2, 1, 4 * MILLION, 0.75, 3 * 1.5 - 1),
        ("", None, 1, 0, 0, None, None),
    ]
    check("cache_efficiency", expected, usage_events=events, model_prices=PRICES)


def test_spend_per_accepted_line_avoids_join_fan_out(check):
    events = [
        *(
            event(
                source="cursor", tokens_in=4, cost_usd=1.5, meta={"cursorEmail": email}
            )
            for email in ("a", "a", "")
        ),
        *(
            event(
                "productivity",
                source="cursor",
                meta={"email": "a", "acceptedLinesAdded": n},
            )
            for n in (2, 4)
        ),
        event("productivity", source="cursor", meta={"email": "A"}),
    ]
    expected = [("a", 2, 8, 3.0, 2, 6, 0.5), ("A", 0, 0, 0.0, 1, 0, None)]
    check("spend_per_accepted_line", expected, usage_events=events)


def test_tool_transitions_are_time_ordered_within_known_sessions(check):
    events = [
        event("tool_use", tool=tool, ts=at(second))
        for tool, second in zip("BAAA", (9, 0, 0, 5))
    ]
    events += [
        event("tool_use", ts=at(7)),
        *(event("tool_use", tool="B", session_id="unknown") for _ in range(2)),
    ]
    check(
        "tool_transitions",
        [("A", "A", 2, 1, 2 / 3), ("A", "B", 1, 1, 1 / 3)],
        usage_events=events,
    )


def test_active_users_expire_from_rolling_windows_after_7_and_30_days(check):
    events = [
        event(),
        *(event(user_name="bo", ts=at(days=day)) for day in (6, 7, 29, 30)),
    ]
    events.append(event("productivity", user_name="cy", ts=at(days=1)))
    expected = [
        (MONDAY, 1, 1, 1),
        (date(2025, 8, 3), 1, 2, 2),
        (date(2025, 8, 4), 1, 1, 2),
        (date(2025, 8, 26), 1, 1, 2),
        (date(2025, 8, 27), 1, 1, 1),
    ]
    check("rolling_active_users", expected, usage_events=events)


def test_retention_cohorts_use_first_event_week_and_count_returning_users(check):
    events = [
        event(source="other", user_name=name, ts=at(days=day))
        for name, day in zip("aabc", (14, 0, 6, 7))
    ]
    expected = [
        ("other", MONDAY, 0, 2, 2, 1.0),
        ("other", MONDAY, 2, 2, 1, 0.5),
        ("other", date(2025, 8, 4), 0, 1, 1, 1.0),
    ]
    check("user_retention_cohorts", expected, usage_events=events)


def test_token_spike_exceeds_three_times_trailing_lower_median(check):
    events = [
        event(tokens_in=tokens, ts=at(days=day))
        for day, tokens in enumerate([10, 20, 90, 60, 61])
    ]
    events.append(event(tokens_in=999, ts=at(days=31)))
    check(
        "token_spike_days",
        [("ana", date(2025, 8, 1), 61, 4, 20, 3.05)],
        usage_events=events,
    )


def test_top_session_share_is_relative_to_all_known_project_sessions(check):
    tokens_by_session = {"d": 1, "c": 1, "b": 3, "a": 5, "unknown": 90}
    events = [
        event(project="", session_id=name, tokens_in=tokens)
        for name, tokens in tokens_by_session.items()
    ] + [event()]
    expected = [
        ("", 1, "a", 1, 5, 0.5),
        ("", 2, "b", 1, 3, 0.3),
        ("", 3, "c", 1, 1, 0.1),
    ]
    check("top_sessions_per_project", expected, usage_events=events)


def test_model_trends_treat_missing_previous_week_as_zero(check):
    events = [
        *(
            event(model="m", tokens_in=2, meta={"stop_reason": reason})
            for reason in ("max_tokens", "Refusal", None)
        ),
        event(tokens_in=2),
        event(ts=at(days=7), meta={"stop_reason": "refusal"}),
        event(model="m", tokens_in=4, ts=at(days=14)),
    ]
    expected = [
        (MONDAY, "m", 3, 6, 0.75, 6, 0.5, 0.0),
        (MONDAY, None, 1, 2, 0.25, 2, None, None),
        (date(2025, 8, 4), None, 1, 0, None, -2, 0.0, 1.0),
        (date(2025, 8, 11), "m", 1, 4, 1.0, 4, None, None),
    ]
    check("model_trends_weekly", expected, usage_events=events)


def test_duplicate_keys_conflict_only_when_contents_differ(check):
    stored = [
        event(source="other", ext_id="", tokens_in=1),
        event(source="other", ext_id="same"),
    ]
    inbox = [
        *(make_inbox_row(ext_id="", tokens_in=tokens) for tokens in (1, 7)),
        make_inbox_row(ext_id="same", tool="ignored"),
    ]
    check(
        "duplicate_key_conflicts",
        [("other", "", 3, 2, True, 1, 7)],
        usage_events=stored,
        event_inbox=inbox,
    )


def test_meta_key_is_counted_once_per_row_for_any_value_type(check):
    meta_payloads = [
        '{"a": 1, "a": 2}',
        '{"a": 1e999}',
        '{"a": "7", "b": {"c": 1, "c": 2}}',
        r'{"\"": null, "A": [], "": true, "": false}',
        '{"a": 1}],"x":[1',
    ]
    counts = [("a", "number", 2), ("a", "string", 1), ("b", "object", 1)]
    counts += [('"', "null", 1), ("A", "array", 1), ("", "boolean", 1)]
    expected = [("other", "message", *count, at(), at()) for count in counts]
    check(
        "meta_key_profile",
        expected,
        usage_events=[event(source="other", meta=meta) for meta in meta_payloads],
    )


def test_meta_key_profile_handles_large_json_with_truncation_or_duplicate_keys(check):
    # Both payloads are synthetic; the first is intentionally malformed.
    truncated = '{"log": "' + r"\"x\" " * 200_000
    duplicate_keys = (
        "{" + '"a": 1, ' * 100_000 + '"b": true, ' * 100_000 + '"b": "last"}'
    )
    expected = [
        ("other", "message", *field, 1, at(), at())
        for field in [("a", "number"), ("b", "string")]
    ]
    check(
        "meta_key_profile",
        expected,
        usage_events=[
            event(source="other", meta=meta) for meta in (truncated, duplicate_keys)
        ],
    )


def test_rejection_summary_covers_every_feed_and_validation_error(check):
    expected = [
        ("transcript_lines", "line is not a JSON object", 1, 0.25),
        ("usage_pages", "broken page", 1, 0.5),
        ("daily_pages", "no userId or day", 1, 1.0),
        ("event_inbox", "source", 2, 2 / 3),
        ("event_inbox", "meta", 1, 1 / 3),
    ]
    check(
        "rejected_input_summary",
        expected,
        transcript_lines=make_transcript(
            "a", "{cut", "", "{}", make_assistant_line("u", at())
        ),
        usage_pages=[
            make_usage_page(make_billing_request(at())),
            make_usage_page(body=None),
        ],
        daily_pages=[make_daily_page({})],
        event_inbox=[
            make_inbox_row(),
            make_inbox_row(source="x"),
            make_inbox_row(source="x", meta='{}],"x":[1'),
        ],
    )


def test_coverage_includes_unknown_session_in_tokens_but_not_session_counts(check):
    session_tasks = [
        ("two", "A-1"),
        ("two", "A-2"),
        ("part", "A-1"),
        ("part", None),
        ("none", None),
        ("unknown", None),
    ]
    events = [
        event(session_id=session, task_id=task, tokens_in=1)
        for session, task in session_tasks
    ]
    check(
        "task_tracking_coverage",
        [(MONDAY, None, 6, 3, 0.5, 3, 1, 1)],
        usage_events=events,
    )


def test_transcripts_with_shared_uuids_are_grouped_transitively(check):
    uuids_by_path = {
        "c": ["1", "2"],
        "b": ["2", "3", ""],
        "a": ["3", "3"],
        "d": ["", None],
    }
    lines = [
        row
        for path, uuids in uuids_by_path.items()
        for row in make_transcript(
            path, *(make_user_line(uuid, at()) for uuid in uuids)
        )
    ]
    expected = [*((path, "a", 3, 3, 3) for path in "abc"), ("d", "d", 1, 0, 0)]
    check("transcript_resume_families", expected, transcript_lines=lines)


def test_scan_audit_classifies_lines_as_parsed_blank_or_malformed(check):
    later_line = '{"timestamp":"2025-07-28T09:00:09Z"}'
    earlier_line = '{"uuid":"é","timestamp":"2025-07-28T10:00:00+01:00"}'
    lines = make_transcript("a", later_line, earlier_line, " ", "42", '{}],"x":[1')
    check(
        "transcript_scan_audit",
        [("a", 5, 1, 2, 2, 1, 36 + 53 + 2 + 2 + 10 + 5, at())],
        transcript_lines=lines,
    )


def test_task_effort_uses_task_as_of_event_time_and_deduplicates_lines(check):
    duplicated_line = make_assistant_line(
        "u1",
        at(1),
        make_tool_call("Read"),
        make_tool_call("Bash"),
        usage={"input_tokens": 5},
    )
    lines = [
        *make_transcript(
            "a",
            make_assistant_line(None, at(-1)),
            duplicated_line,
            make_user_line("u2", at(2), result(is_error=True)),
            make_assistant_line("u3", at(3)),
        ),
        *make_transcript(
            "b",
            duplicated_line,
            make_assistant_line("u4", at(4), sessionId=None, gitBranch="AB-2"),
        ),
    ]
    expected = [
        (None, 1, 1, 0, 0, 0, at(-1), at(-1)),
        ("AB-1", 1, 1, 2, 1, 5, at(1), at(2)),
        ("AB-2", 2, 2, 0, 0, 0, at(3), at(4)),
    ]
    link_tables = {
        "session_starts": [make_session_start(at(), branch="AB-1")],
        "user_prompts": [make_prompt(at(3), "#task AB-2")],
    }
    check("task_effort_from_raw", expected, transcript_lines=lines, **link_tables)
