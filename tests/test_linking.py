"""Test session-to-task linking, using synthetic prompts."""

from random import Random

from tests.rows import at, make_prompt, make_session_start, task_state, collect_tuples
from turnmeter.linking import offers, state, timeline


def test_timeline_and_current_task_match_sequential_replay(table):
    random = Random(3)
    starts, prompts, events = [], [], []
    for i in range(600):
        session, ts, task = (
            f"s{random.randint(0, 99)}",
            at(minutes=20 * random.randint(0, 5)),
            f"AB-{i}",
        )
        link_source = random.choice(["file", "branch", "explicit", "prompt", None])
        if link_source in ("file", "branch"):
            starts.append(
                make_session_start(
                    ts,
                    session_id=session,
                    **{"task_file_text" if link_source == "file" else "branch": task},
                )
            )
        else:
            text = {
                "explicit": f"#task {task} not CD-1",
                "prompt": f"look at {task}",
                None: f"{task} or CD-1",
            }[link_source]
            prompts.append(make_prompt(ts, text, session_id=session))
        events.append(
            (ts, link_source not in ("file", "branch"), i, session, task, link_source)
        )

    history = {}
    for ts, _, _, session, task, link_source in sorted(events):
        if link_source == "explicit" or (link_source and session not in history):
            history.setdefault(session, []).append((task, link_source, ts))

    candidates_df = offers.all_offers(
        table("session_starts", starts * 2), table("user_prompts", prompts * 2)
    )
    expected_timeline = [
        (session, seq, *link)
        for session, links in history.items()
        for seq, link in enumerate(links, 1)
    ]
    assert collect_tuples(
        timeline.task_timeline(candidates_df).drop("valid_to")
    ) == sorted(expected_timeline)
    expected_links = [(session, *links[-1]) for session, links in history.items()]
    assert collect_tuples(
        offers.resolve_session_links(candidates_df).drop("user_name")
    ) == sorted(expected_links)


def test_session_starts_link_only_unlinked_sessions_using_custom_pattern(
    spark, table, tmp_path
):
    state_table = state.task_state_table(spark, tmp_path)
    state_table.replace(
        table(
            "task_states",
            [task_state("linked before", "1"), task_state("not starting", "2")],
        )
    )
    starts = table(
        "session_starts",
        [
            make_session_start(
                at(days=-9), session_id="linked before", branch="issue/3"
            ),
            make_session_start(at(2), session_id=None, branch="issue/5"),
            make_session_start(at(1), session_id=None, branch="issue/4"),
            make_session_start(at(0), session_id="other pattern", branch="AB-1"),
        ],
    )
    outcomes = state.link_starts(starts, tmp_path, pattern=r"issue/(\d+)")
    assert collect_tuples(outcomes, "session_id", "task_id", "outcome") == [
        ("linked before", "1", "kept"),
        ("other pattern", None, "unresolved"),
        ("unknown", "4", "linked"),
    ]
    after_first_run = collect_tuples(state_table.read())
    assert len(after_first_run) == 3
    state.link_starts(starts, tmp_path, pattern=r"issue/(\d+)")
    assert collect_tuples(state_table.read()) == after_first_run


def test_explicit_marker_overrides_task_and_mention_only_sets_missing_task(
    spark, table, tmp_path
):
    state_table = state.task_state_table(spark, tmp_path)
    state_table.replace(
        table(
            "task_states",
            [task_state("corrected", "OLD-1"), task_state("kept", "OLD-2")],
        )
    )
    prompt_by_session = {
        "corrected": "task: new-1",
        "kept": "what about NEW-2",
        "filled": "what about NEW-3",
    }
    prompts = table(
        "user_prompts",
        [
            make_prompt(at(days=-1), text, session_id=session)
            for session, text in prompt_by_session.items()
        ],
    )

    assert collect_tuples(
        state.capture_prompts(prompts, tmp_path),
        "session_id",
        "task_id",
        "previous_task_id",
    ) == [
        ("corrected", "NEW-1", "OLD-1"),
        ("filled", "NEW-3", None),
        ("kept", "OLD-2", "OLD-2"),
    ]
    assert "what about" not in str(collect_tuples(state_table.read()))
    state.capture_prompts(prompts, tmp_path)
    assert state_table.snapshot().read_last_write().isEmpty()
