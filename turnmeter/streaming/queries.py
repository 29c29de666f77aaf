"""Query entry points for the streaming jobs.

Each query replays input tables from ``data_dir`` through its job in several deliveries, restarting the
job between them, and returns the table that the job wrote to the shared scratch directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnmeter.functions.measures import is_event_type
from turnmeter.jobs import receipts
from turnmeter.jobs.queries import create_scratch_store
from turnmeter.linking.offers import offer_table, read_offers
from turnmeter.linking.state import task_state_table
from turnmeter.sources.tables import read_table
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.scratch import new_scratch_path
from turnmeter.streaming import (
    aggregates,
    billing,
    bursts,
    capture,
    latency,
    task_effort,
    transcripts,
)
from turnmeter.streaming.replay import replay


def transcript_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transcripts incrementally and return the stored messages with their task and latency."""
    offers = offer_table(spark, new_scratch_path(spark, "task_offers"))
    offers.add(read_offers(spark, data_dir))
    job = partial(transcripts.capture_transcripts, offers_path=offers.path)
    stored_events = EventStore(
        spark, replay(spark, data_dir, ["transcript_lines"], job)
    ).read()
    return receipts.transcript_events(
        stored_events.filter(is_event_type("message"))
    ).drop("event", "tool")


def editor_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three editor feeds and summarize the stored events by user and event type."""
    store_path = replay(
        spark,
        data_dir,
        ["turn_ends", "usage_pages", "daily_pages"],
        capture.capture_editor,
    )
    return receipts.events_per_user(EventStore(spark, store_path).read())


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest inbox events into the store and return the ingestion outcomes for each call."""
    store = create_scratch_store(spark, data_dir)
    replay(spark, data_dir, ["event_inbox"], capture.capture_inbox, store.path)
    return receipts.inbox_outcomes(read_table(spark, data_dir, "event_inbox"), store)


def task_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's current task, derived from out-of-order session starts and prompts."""
    path = replay(
        spark, data_dir, ["session_starts", "user_prompts"], aggregates.track_task_state
    )
    return task_state_table(spark, path).read().drop("user_name")


def token_usage_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily tokens and cost per source, updated incrementally as events arrive."""
    path = replay(spark, data_dir, ["usage_events"], aggregates.track_daily_tokens)
    return aggregates.daily_token_table(spark, path).read()


def task_effort_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative effort per task, updated incrementally as events arrive."""
    path = replay(spark, data_dir, ["usage_events"], task_effort.track_task_effort)
    return task_effort.task_effort_table(spark, path).read()


def tool_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's tool error rate over a one-hour sliding window, with alerts for high rates."""
    path = replay(spark, data_dir, ["usage_events"], aggregates.watch_tool_errors)
    return aggregates.error_rate_table(spark, path).read()


def latency_percentiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily latency percentiles per model, maintained without storing every value."""
    path = replay(spark, data_dir, ["usage_events"], latency.track_latency)
    return latency.latency_table(spark, path).read().drop("histogram")


def work_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bursts of work, which late events can extend or merge."""
    path = replay(spark, data_dir, ["usage_events"], bursts.track_bursts)
    return bursts.burst_table(spark, path).read().drop("end_day")


def billed_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly billed spend per model, deduplicating requests across overlapping pulls."""
    path = replay(spark, data_dir, ["usage_pages"], billing.track_billed_spend)
    return billing.hourly_spend_table(spark, path).read()


def turn_cost_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens and cost per turn, from turn ends and billing rows that arrive separately."""
    path = replay(
        spark, data_dir, ["turn_ends", "usage_pages"], billing.track_turn_costs
    )
    return billing.turn_cost_table(spark, path).read()
