"""Command-line interface: ``python -m turnmeter <command> --help``. Results are printed as JSON lines."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from turnmeter.catalog import QUERIES
from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.jobs import (
    forward,
    ingest,
    productivity,
    reconcile,
    relink,
    rollup,
    snapshot,
    tail,
)
from turnmeter.linking import offers, state, timeline
from turnmeter.plans import reports, tasks
from turnmeter.plans.parameters import DEFAULT_PERIOD, PERIODS, period_start
from turnmeter.session import build_session
from turnmeter.sources.tables import MAX_BATCH_BYTES, batches_of, read_table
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

# Maps each stream name to its job and the feeds whose landing directories it reads.
STREAMS = {
    "transcripts": (transcripts.capture_transcripts, ["transcript_lines"]),
    "offers": (transcripts.capture_offers, ["session_starts", "user_prompts"]),
    "editor": (capture.capture_editor, ["turn_ends", "usage_pages", "daily_pages"]),
    "inbox": (capture.capture_inbox, ["event_inbox"]),
    "task-state": (aggregates.track_task_state, ["session_starts", "user_prompts"]),
    "daily-tokens": (aggregates.track_daily_tokens, ["usage_events"]),
    "task-effort": (task_effort.track_task_effort, ["usage_events"]),
    "tool-errors": (aggregates.watch_tool_errors, ["usage_events"]),
    "latency": (latency.track_latency, ["usage_events"]),
    "bursts": (bursts.track_bursts, ["usage_events"]),
    "billed-spend": (billing.track_billed_spend, ["usage_pages"]),
    "turn-costs": (billing.track_turn_costs, ["turn_ends", "usage_pages"]),
}

# Command options are derived from the function signature; parameters without a default are required.
_OPTIONS = {
    "data_dir": {"help": "folder of input tables, each named <table>.parquet"},
    "store": {"help": "folder of the event store"},
    "task_state": {"help": "folder of the task state"},
    "output": {"help": "folder to write to"},
    "now": {
        "type": datetime.fromisoformat,
        "help": "ISO time to run as of; the present if left out",
    },
    "pattern": {"help": "Java regular expression for task IDs"},
    "period": {"choices": PERIODS},
    "limit": {"type": int},
    "landing": {"help": "folder with a subfolder per feed, named like its table"},
    "every": {"help": "keep running, with a batch this often, e.g. '1 minute'"},
    "offers_path": {
        "help": "output folder of the offers stream, to stamp events with their session's task"
    },
    "checkpoint": {"help": "folder for the job's progress"},
    "segments": {
        "action": "store_true",
        "help": "transcripts land as text segments, not as Parquet",
    },
    "batch_bytes": {
        "type": int,
        "help": "bytes per batch of a backlog, for the streams that take rows in any order",
    },
    "report_name": {"choices": reports.REPORTS},
    "stream_name": {"choices": STREAMS},
    "query_name": {
        "choices": QUERIES,
        "metavar": "query_name",
        "help": "one of: %(choices)s",
    },
}
_COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def report(
    spark,
    report_name,
    *,
    store,
    now=None,
    period=DEFAULT_PERIOD,
    group_by=None,
    limit=None,
    user=None,
    source=None,
):
    """Print one of the nine period reports."""
    now = now or _utc_now()
    report_fn = reports.REPORTS[report_name]
    start = period_start(now, period)
    events = EventStore(spark, store).read(since=start and start.date())
    return report_fn(
        events,
        now,
        period,
        **_validate_options(
            report_fn, group_by=group_by, limit=limit, user=user, source=source
        ),
    )


@_command
def task(spark, task_id=None, *, store, task_state=None, user=None):
    """Print the report for a task, defaulting to the active task."""
    result = tasks.report_on_task(
        spark, store, task_id, task_state_path=task_state, user_name=user
    )
    return {"notice": result.notice} if result.notice else result.report


@_command
def publish(spark, *, data_dir, store):
    """Overwrite the event store with the usage_events table."""
    EventStore(spark, store).publish(read_table(spark, data_dir, "usage_events"))


@_command
def backfill_transcripts(
    spark, *, store, folder=None, data_dir=None, now=None, pattern=TASK_ID_PATTERN
):
    """Ingest a directory tree of .jsonl transcripts, or the transcript_lines table."""
    if (folder is None) == (data_dir is None):
        raise ValueError("give either --folder or --data-dir")
    transcripts = folder or read_table(spark, data_dir, "transcript_lines")
    return ingest.backfill_transcripts(
        spark, transcripts, store, now or _utc_now(), pattern
    ).counts()


@_command
def tail_transcripts(
    spark, *, folder, store, task_state, checkpoint, now=None, pattern=TASK_ID_PATTERN
):
    """Ingest lines added to a directory tree of .jsonl transcripts since the last run."""
    task_links = state.task_state_table(spark, task_state).read()
    return tail.capture_new_lines(
        spark, folder, task_links, store, checkpoint, now or _utc_now(), pattern=pattern
    ).counts()


@_command
def backfill_usage(spark, *, data_dir, store):
    """Ingest billing and productivity API pages."""
    return ingest.backfill_usage_api(
        *_read_tables(spark, data_dir, "usage_pages", "daily_pages"), store
    ).counts()


@_command
def append(spark, *, data_dir, store):
    """Validate inbox events and append the new ones to the store."""
    return ingest.append_inbox(
        read_table(spark, data_dir, "event_inbox"), store
    ).counts()


@_command
def rebuild(spark, *, data_dir, store, pattern=TASK_ID_PATTERN):
    """Rebuild the store from all raw feeds."""
    return ingest.rebuild_store(
        *_read_tables(spark, data_dir, *ingest.RAW_FEEDS), store, pattern
    ).counts()


@_command
def reconcile_store(spark, *, data_dir, store, output):
    """Reconcile stored token counts with the raw feeds, and write missing and mismatched keys to the output."""
    feeds = _read_tables(spark, data_dir, "transcript_lines", "usage_pages")
    return reconcile.reconcile(*feeds, EventStore(spark, store).read(), output)


@_command
def link_starts(spark, *, data_dir, task_state, pattern=TASK_ID_PATTERN):
    """Link session starts to tasks by task file or branch."""
    outcomes = state.link_starts(
        read_table(spark, data_dir, "session_starts"), task_state, pattern
    )
    return outcomes.groupBy("outcome").count()


@_command
def capture_prompts(spark, *, data_dir, task_state, pattern=TASK_ID_PATTERN):
    """Set or update each session's task from user prompts."""
    state.capture_prompts(
        read_table(spark, data_dir, "user_prompts"), task_state, pattern
    )


@_command
def write_timeline(spark, *, data_dir, output, pattern=TASK_ID_PATTERN):
    """Write the task assignment history for each session."""
    timeline.write_timeline(offers.read_offers(spark, data_dir, pattern), output)


@_command
def relink_events(spark, *, store, task_state, output):
    """Link untracked events to their session's task, and write the changes to the output."""
    changes = relink.relink_untracked(
        state.task_state_table(spark, task_state).read(), store, output
    )
    return {"relinked": changes.count()}


@_command
def refresh_rollup(spark, *, store, output):
    """Incrementally update the daily rollup with new events from the store."""
    return {
        "changed_days": rollup.refresh_rollup(EventStore(spark, store).read(), output)
    }


@_command
def upsert_productivity(spark, *, data_dir, output):
    """Upsert the latest daily productivity metrics for each user."""
    productivity.upsert_productivity(read_table(spark, data_dir, "daily_pages"), output)


@_command
def export_snapshot(spark, *, store, output, now=None):
    """Publish all reports for all periods as JSON documents."""
    snapshot.export_snapshot(EventStore(spark, store).read(), now or _utc_now(), output)


@_command
def forward_events(spark, *, store, landing):
    """Forward new events from the store to the landing directory for streaming aggregations."""
    return {
        "forwarded": forward.forward_new_events(spark, store, f"{landing}/usage_events")
    }


@_command
def stream(
    spark,
    stream_name,
    *,
    landing,
    output,
    checkpoint,
    every=None,
    pattern=None,
    offers_path=None,
    segments=None,
    batch_bytes=MAX_BATCH_BYTES,
):
    """Run a streaming job once over the available data, or continuously."""
    job, feeds = STREAMS[stream_name]
    options = _validate_options(
        job, every=every, pattern=pattern, offers_path=offers_path, segments=segments
    )
    with batches_of(batch_bytes):
        job(
            spark,
            *(f"{landing}/{feed}" for feed in feeds),
            output,
            checkpoint,
            **options,
        ).awaitTermination()


@_command
def query(spark, query_name, *, data_dir, output=None, now=None):
    """Run a built-in query, and print its result or write it to a new directory as Parquet."""
    result = QUERIES[query_name](
        spark, data_dir, **_validate_options(QUERIES[query_name], now=now)
    )
    return result.write.parquet(output) if output else result


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    try:
        result = _COMMANDS[options.pop("command")](
            SparkSession.getActiveSession() or build_session(), **options
        )
    except ValueError as error:
        parser.error(str(error))
    if isinstance(result, DataFrame):
        for row in result.toLocalIterator():
            print(_to_json(row.asDict(recursive=True)))
    elif result is not None:
        print(_to_json(result))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnmeter", description="Usage telemetry of coding assistants on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            settings = _OPTIONS.get(parameter.name, {})
            required = parameter.default is parameter.empty
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, required=required, default=parameter.default, **settings
                )
            else:
                subparser.add_argument(
                    parameter.name, nargs=None if required else "?", **settings
                )
    return parser


def _validate_options(function: Callable, **options: object) -> dict[str, object]:
    """Return the non-None options, raising ``ValueError`` for any that the function does not accept."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(function).parameters.keys():
        raise ValueError(
            f"{function.__name__} takes no --{min(unsupported).replace('_', '-')}"
        )
    return provided


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _to_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, default=lambda dt: dt.isoformat())
