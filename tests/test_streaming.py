"""Tests for streaming jobs across micro-batches, restarts and failures. All test data is synthetic."""

import json
import math
import os
import time
from random import Random
from unittest import mock

import pytest

from tests.faults import stop_before_publishing
from tests.rows import (
    OUT_OF_RANGE_TIMESTAMPS,
    at,
    make_tool_call,
    make_daily_page,
    event,
    make_inbox_row,
    write_landing_file,
    make_prompt,
    make_user_line,
    make_billing_request,
    make_session_start,
    make_transcript,
    collect_tuples,
    make_assistant_line,
    make_turn_end,
    make_usage_page,
    write_table,
)
from turnmeter.linking.state import task_state_table
from turnmeter.operators import reuse
from turnmeter.sources.tables import batches_of
from turnmeter.storage.event_store import EventStore
from turnmeter.streaming import (
    aggregates,
    billing,
    bursts,
    capture,
    latency,
    task_effort,
    transcripts,
)


class StreamHarness:
    """Run a streaming job against its own landing, output and checkpoint directories."""

    def __init__(self, spark, folder, job, *feeds, **options):
        self.folder = folder
        self.feeds = feeds
        self.output = str(folder / "output")
        landing_dirs = [str(folder / feed) for feed in feeds]
        self.start = lambda: job(
            spark, *landing_dirs, self.output, str(folder / "checkpoint"), **options
        )

    def run(self, *rows_per_feed: list[dict]) -> None:
        for feed, rows in zip(self.feeds, rows_per_feed):
            write_landing_file(self.folder / feed, feed, rows)
        self.start().awaitTermination()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash after all writes but before the checkpoint commit."""
        commits_dir = self.folder / "checkpoint/commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.run()


@pytest.fixture
def stream(spark, tmp_path):
    return lambda job, *feeds, **options: StreamHarness(
        spark, tmp_path, job, *feeds, **options
    )


def test_transcript_latency_state_persists_across_batches_and_failures(spark, stream):
    job = stream(transcripts.capture_transcripts, "transcript_lines")
    store = EventStore(spark, job.output)
    first_batch = make_transcript(
        "a",
        make_user_line("u1", at(0)),
        make_assistant_line("u2", at(5)),
        "{broken",
        landed_at=at(10),
    )
    job.run(first_batch)

    with stop_before_publishing("transcript_clocks"):
        job.run(
            make_transcript(
                "a",
                make_assistant_line(None, at(8), make_tool_call("Read")),
                first_line=4,
                landed_at=at(20),
            )
        )
    job.run(
        [
            *first_batch[:2],
            *make_transcript(
                "a",
                "",
                make_assistant_line("u3", at(9)),
                first_line=5,
                landed_at=at(30),
            ),
        ]
    )

    actual = collect_tuples(store.read(), "origin_no", "event", "meta")
    assert [
        (line_no, event_type, json.loads(meta).get("latency_ms"))
        for line_no, event_type, meta in actual
    ] == [
        (2, "message", 5000),
        (4, "message", 3000),
        (4, "tool_use", None),
        (6, "message", 1000),
    ]


def test_task_corrections_apply_only_to_later_events(spark, stream, tmp_path):
    offers_job = StreamHarness(
        spark,
        tmp_path / "offers",
        transcripts.capture_offers,
        "session_starts",
        "user_prompts",
    )
    job = stream(
        transcripts.capture_transcripts,
        "transcript_lines",
        offers_path=offers_job.output,
    )
    offers_job.run([make_session_start(at(10), task_file_text="AB-1")])
    job.run(
        make_transcript(
            "a",
            make_assistant_line("u1", at(9), gitBranch="BR-1"),
            make_assistant_line("u2", at(10), gitBranch="BR-1"),
        )
    )
    offers_job.run([], [make_prompt(at(30), "#task ab-2")])
    offers_job.repeat_last_batch()
    job.run(
        make_transcript(
            "a",
            make_assistant_line("u3", at(29)),
            make_assistant_line("u4", at(31)),
            first_line=3,
        )
    )
    actual = collect_tuples(EventStore(spark, job.output).read(), "ext_id", "task_id")
    assert actual == [("u1", "BR-1"), ("u2", "AB-1"), ("u3", "AB-1"), ("u4", "AB-2")]


def test_rewritten_transcript_computes_latency_from_new_lines(spark, stream):
    job = stream(transcripts.capture_transcripts, "transcript_lines")
    job.run(
        make_transcript(
            "a",
            make_assistant_line("u1", at(0)),
            make_user_line("u2", at(100)),
            landed_at=at(200),
        )
    )
    job.run(
        make_transcript(
            "a",
            make_assistant_line("u1", at(0)),
            make_user_line("new", None),
            make_assistant_line("u3", at(7)),
            landed_at=at(300),
        )
        * 3
    )
    actual = collect_tuples(EventStore(spark, job.output).read(), "ext_id", "meta")
    assert [(key, json.loads(meta)["latency_ms"]) for key, meta in actual] == [
        ("u1", None),
        ("u3", 7000),
    ]


def test_running_query_ingests_new_transcript_segments(spark, stream, tmp_path):
    job = stream(
        transcripts.capture_transcripts,
        "segments",
        segments=True,
        every="100 milliseconds",
    )
    folder = tmp_path / "segments/app/session.jsonl"
    folder.mkdir(parents=True)
    query = job.start()
    try:
        for first_line, lines in {
            1: [make_user_line("u1", at(0)), make_assistant_line("u2", at(2))],
            3: [make_assistant_line("u3", at(6))],
        }.items():
            (tmp_path / "shipping").write_text(
                "".join(json.dumps(line) + "\n" for line in lines)
            )
            (tmp_path / "shipping").rename(folder / f"{first_line}.jsonl")
            query.processAllAvailable()
    finally:
        query.stop()
    actual = collect_tuples(
        EventStore(spark, job.output).read(), "origin", "origin_no", "meta"
    )
    assert [
        (path, line_no, json.loads(meta)["latency_ms"])
        for path, line_no, meta in actual
    ] == [
        ("app/session.jsonl", 2, 2000),
        ("app/session.jsonl", 3, 4000),
    ]


def test_segment_with_invalid_name_is_quarantined(spark, stream, tmp_path):
    job = stream(transcripts.capture_transcripts, "segments", segments=True)
    (tmp_path / "segments/session").mkdir(parents=True)
    for name in ("1", "latest"):
        (tmp_path / f"segments/session/{name}.jsonl").write_text(
            json.dumps(make_assistant_line(name, at())), encoding="utf-8-sig"
        )
    job.run()
    store = EventStore(spark, job.output)
    assert collect_tuples(store.read(), "ext_id") == [("1",)]
    assert collect_tuples(store.quarantine.read(), "origin", "payload") == [
        ("session/latest.jsonl", json.dumps(make_assistant_line("latest", at())))
    ]


def test_stream_tolerates_out_of_range_timestamps_and_stages_batch_once(spark, stream):
    job = stream(transcripts.capture_transcripts, "transcript_lines")
    with mock.patch.object(
        reuse, "_written", side_effect=reuse._written
    ) as staging_spy:
        job.run(
            make_transcript(
                "a",
                make_assistant_line("good", at()),
                *(
                    make_assistant_line(ts, None, timestamp=ts)
                    for ts in OUT_OF_RANGE_TIMESTAMPS
                ),
            )
        )
    assert (
        len(EventStore(spark, job.output).read().collect()) == 3
        and staging_spy.call_count == 1
    )


def test_backlog_is_split_into_micro_batches_with_same_result(spark, stream, tmp_path):
    job = stream(aggregates.track_daily_tokens, "usage_events")
    for tokens in (1, 2, 4):
        write_landing_file(
            tmp_path / "usage_events", "usage_events", [event(tokens_in=tokens)]
        )
    with batches_of(1):
        query = job.start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert collect_tuples(
        aggregates.daily_token_table(spark, job.output).read(), "total"
    ) == [(7,)]


def run_on_reversed_files(job: StreamHarness, *rows_per_feed: list[dict]) -> None:
    """Run the job on one delivery exceeding the batch size, with one file per row and older mtimes for later rows."""
    for feed, rows in zip(job.feeds, rows_per_feed):
        for i, row in enumerate(rows):
            part_path = job.folder / feed / f"delivery/part-{i}.parquet"
            write_table(part_path, feed, [row])
            os.utime(part_path, (time.time() - 60 * i,) * 2)
    with batches_of(1):
        job.run()


def test_large_transcript_delivery_computes_latency_in_line_order(spark, stream):
    job = stream(transcripts.capture_transcripts, "transcript_lines")
    run_on_reversed_files(
        job,
        make_transcript(
            "a",
            make_user_line("u1", at(0)),
            make_assistant_line("u2", at(5)),
            make_assistant_line("u3", at(7)),
        ),
    )
    actual = collect_tuples(EventStore(spark, job.output).read(), "ext_id", "meta")
    assert [(key, json.loads(meta)["latency_ms"]) for key, meta in actual] == [
        ("u2", 5000),
        ("u3", 2000),
    ]


def test_large_inbox_delivery_deduplicates_to_first_record(spark, stream):
    job = stream(capture.capture_inbox, "event_inbox")
    run_on_reversed_files(
        job, [make_inbox_row(ext_id="k", tokens_in=tokens) for tokens in (1, 99)]
    )
    assert collect_tuples(EventStore(spark, job.output).read(), "tokens_in") == [(1,)]


def test_large_billing_delivery_deduplicates_to_first_record(spark, tmp_path):
    pages = [make_usage_page(make_billing_request(at(), tokens)) for tokens in (1, 99)]
    editor_job = StreamHarness(
        spark,
        tmp_path / "editor",
        capture.capture_editor,
        "turn_ends",
        "usage_pages",
        "daily_pages",
    )
    run_on_reversed_files(editor_job, [], pages)
    assert collect_tuples(EventStore(spark, editor_job.output).read(), "tokens_in") == [
        (1,)
    ]
    spend_job = StreamHarness(
        spark, tmp_path / "spend", billing.track_billed_spend, "usage_pages"
    )
    run_on_reversed_files(spend_job, pages)
    assert collect_tuples(
        billing.hourly_spend_table(spark, spend_job.output).read(), "tokens"
    ) == [(1,)]


def test_keyless_events_are_written_exactly_once(spark, stream):
    job = stream(capture.capture_inbox, "event_inbox")
    store = EventStore(spark, job.output)
    with stop_before_publishing("/events"):
        job.run(
            [
                make_inbox_row(),
                make_inbox_row(ext_id="k"),
                make_inbox_row(source="nobody"),
            ]
        )
    assert store.read().isEmpty()
    job.run([make_inbox_row(), make_inbox_row(ext_id="k", received_at=at(days=900))])
    job.repeat_last_batch()
    assert collect_tuples(store.read(), "ext_id", "ts") == [
        (None, at()),
        (None, at()),
        ("k", at()),
    ]
    assert collect_tuples(store.quarantine.read(), "reason") == [("source",)]


def test_malformed_page_does_not_block_ingestion(spark, stream):
    job = stream(capture.capture_editor, "turn_ends", "usage_pages", "daily_pages")
    turn_end = make_turn_end(at())
    job.run(
        [turn_end],
        [
            make_usage_page(body="<html>"),
            make_usage_page(make_billing_request(at(), 1)),
        ],
    )
    job.run(
        [turn_end],
        [make_usage_page(make_billing_request(at(), 99))],
        [make_daily_page({"userId": "u", "day": "2025-07-28"})],
    )
    events_df = EventStore(spark, job.output).read()
    assert collect_tuples(events_df, "event", "tokens_in") == [
        ("message", 1),
        ("productivity", 0),
        ("stop", 0),
    ]


def test_task_state_uses_event_time_not_arrival_order(spark, stream):
    job = stream(aggregates.track_task_state, "session_starts", "user_prompts")
    job.run(
        [],
        [
            make_prompt(at(9), "#task AB-9", session_id="marked"),
            make_prompt(at(9), "see CD-9"),
        ],
    )
    job.run(
        [make_session_start(at(days=-40), branch="CD-1")],
        [make_prompt(at(1), "#task AB-1", session_id="marked")],
    )
    actual = collect_tuples(
        task_state_table(spark, job.output).read(), "session_id", "task_id"
    )
    assert actual == [("marked", "AB-9"), ("s", "CD-1")]


def test_late_message_is_counted_once_on_its_event_date(spark, stream):
    job = stream(aggregates.track_daily_tokens, "usage_events")
    job.run([event(ts=at(days=-90), tokens_in=1, cost_usd=0.00003), event(tokens_in=2)])
    with stop_before_publishing("output"):
        job.run([event(ts=at(days=-90), tokens_in=4, cost_usd=0.00003)])
    job.run()
    job.repeat_last_batch()
    actual = collect_tuples(
        aggregates.daily_token_table(spark, job.output).read(), "total", "cost_usd"
    )
    assert actual == [(2, 0.0), (5, 0.0001)]


def test_late_file_with_old_modification_time_is_ingested(spark, stream, tmp_path):
    job = stream(aggregates.track_daily_tokens, "usage_events")
    job.run([event(tokens_in=1)])
    write_table(
        tmp_path / "usage_events/late.parquet", "usage_events", [event(tokens_in=2)]
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(tmp_path / "usage_events/late.parquet", (one_year_ago, one_year_ago))
    job.run()
    assert collect_tuples(
        aggregates.daily_token_table(spark, job.output).read(), "total"
    ) == [(3,)]


def test_session_spanning_batches_is_counted_once_per_task(spark, stream):
    job = stream(task_effort.track_task_effort, "usage_events")
    job.run([event(task_id="AB-1"), event(task_id="AB-2")])
    with stop_before_publishing("ledger"):
        job.run(
            [
                event(task_id="AB-1", ts=at(days=-9)),
                event("error", task_id="AB-1", session_id="other"),
            ]
        )
    job.run()
    job.repeat_last_batch()
    snapshot = task_effort.task_effort_table(spark, job.output).snapshot()
    actual = collect_tuples(
        snapshot.read(), "sessions", "messages", "errors", "first_seen"
    )
    assert actual == [(1, 1, 0, at()), (2, 2, 1, at(days=-9))]
    assert collect_tuples(snapshot.read_last_write(), "task_id") == [("AB-1",)]


def test_late_tool_calls_retract_alerts(spark, stream):
    job = stream(aggregates.watch_tool_errors, "usage_events")
    job.run([*(event("tool_use") for _ in range(10)), event("error"), event("error")])
    actual = collect_tuples(
        aggregates.read_active_alerts(spark, job.output), "window_start"
    )
    assert actual == [(at(minutes=-minutes_ago),) for minutes_ago in (45, 30, 15, 0)]
    job.run([event("tool_use", ts=at(minutes=-1))])
    assert collect_tuples(
        aggregates.read_active_alerts(spark, job.output), "window_start"
    ) == [(at(),)]


def test_late_event_merges_two_bursts_across_midnight(spark, stream):
    job = stream(bursts.track_bursts, "usage_events")
    burst_table = bursts.burst_table(spark, job.output)
    job.run([event(ts=at(days=-5)), event(ts=at(hours=14.5)), event(ts=at(hours=15.5))])
    assert burst_table.read().count() == 3
    old_partition = burst_table.snapshot().folders[0]
    job.run([event("tool_use", ts=at(hours=15))])
    job.repeat_last_batch()
    assert collect_tuples(burst_table.read(), "started", "ended", "events") == [
        (at(days=-5), at(days=-5), 1),
        (at(hours=14.5), at(hours=15.5), 3),
    ]
    assert old_partition in burst_table.snapshot().folders


def test_late_event_rewrites_only_affected_burst_partitions(spark, stream):
    job = stream(bursts.track_bursts, "usage_events")
    burst_table = bursts.burst_table(spark, job.output)
    job.run([event(ts=at(days=-days_ago)) for days_ago in range(20)])
    partitions_before = set(burst_table.snapshot().folders)
    job.run(
        [event(ts=at(days=-19), user_name="new"), event(ts=at(days=-10, minutes=5))]
    )
    assert len(partitions_before & set(burst_table.snapshot().folders)) == 18
    assert collect_tuples(burst_table.read(), "events") == [(1,)] * 20 + [(2,)]


def test_duplicate_request_is_billed_once_using_first_record(spark, stream):
    job = stream(billing.track_billed_spend, "usage_pages")
    job.run(
        [make_usage_page(make_billing_request(at(), 1), make_billing_request(at(), 50))]
    )
    with stop_before_publishing("ledger"):
        job.run(
            [
                make_usage_page(
                    make_billing_request(at(), 60),
                    make_billing_request(at(1), 2),
                    make_billing_request(at(days=-60), 4, model=None),
                )
            ]
        )
    job.run()
    job.repeat_last_batch()
    hourly_spend_df = billing.hourly_spend_table(spark, job.output).read()
    assert collect_tuples(hourly_spend_df) == [
        (at(days=-60), None, 1, 4, 0.1),
        (at(), "m", 2, 3, 0.2),
    ]


def test_late_turn_end_reassigns_requests_from_next_turn(spark, stream):
    job = stream(billing.track_turn_costs, "turn_ends", "usage_pages")
    cost_table = billing.turn_cost_table(spark, job.output)
    next_turn_end = make_turn_end(at(hours=15, minutes=5))
    late_turn_end = make_turn_end(at(hours=15, minutes=-3))
    requests = [
        make_billing_request(at(hours=15, minutes=minute), tokens)
        for minute, tokens in ((-5.001, 100), (-5, 1), (2, 2))
    ]
    job.run([next_turn_end], [make_usage_page(*requests)])
    assert collect_tuples(cost_table.read(), "requests", "tokens") == [(2, 3)]
    with stop_before_publishing("turns"):
        job.run([late_turn_end])
    job.run()
    assert collect_tuples(cost_table.read(), "turn_end_id", "tokens") == [
        (next_turn_end["turn_end_id"], 2),
        (late_turn_end["turn_end_id"], 101),
    ]


def test_streaming_percentiles_are_within_one_percent_with_bounded_state(spark, stream):
    random = Random(5)
    latencies = {
        "busy": [int(random.lognormvariate(8, 2)) for _ in range(20_000)],
        None: [0, 0, 1, 255, 257],
        "once": [2**40 + 1],
    }
    events = [
        event(model=model, meta={"latency_ms": value})
        for model, values in latencies.items()
        for value in values
    ]
    random.shuffle(events)
    job = stream(latency.track_latency, "usage_events")
    job.run([*events[:500], event(model="untimed")])
    job.run(events[500:])
    job.repeat_last_batch()

    by_model = {
        row.model: row
        for row in latency.latency_table(spark, job.output).read().collect()
    }
    assert by_model.keys() == latencies.keys()
    for model, row in by_model.items():
        values = sorted(latencies[model])
        assert (row.turns, row.max_ms) == (len(values), values[-1])
        assert len(row.histogram) <= 128 * math.log2(values[-1])
        for percentile in (50, 95):
            assert row[f"p{percentile}_ms"] == pytest.approx(
                values[percentile * (len(values) - 1) // 100], rel=0.01
            )
