"""Incrementally ingest plain transcript files that are appended to or truncated in place.

Each run reads only the bytes past each file's checkpointed offset. The new offsets are written first, and
the store then commits the events together with that checkpoint version. A run resumes from the version
recorded in the store, so events and offsets advance atomically even if a run is interrupted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.measures import in_known_session
from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.functions.times import time_literal
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.reuse import staged
from turnmeter.sources import transcripts
from turnmeter.sources.file_ranges import SPLIT_BYTES, FileTree
from turnmeter.sources.transcript_files import TRANSCRIPT_SUFFIX
from turnmeter.storage.event_store import EventStore, LoadResult
from turnmeter.storage.folders import HadoopPath
from turnmeter.storage.table import Table

# Per file: the byte offset after the last complete line, and the last valid timestamp read.
_CHECKPOINT_SCHEMA = {
    "path": "string",
    "position": "bigint",
    "last_ts": "timestamp_ntz",
}


def capture_new_lines(
    spark: SparkSession,
    folder: str,
    task_states: DataFrame,
    store_path: str,
    checkpoint_path: str,
    run_time: datetime,
    *,
    pattern: str = TASK_ID_PATTERN,
    split_bytes: int = SPLIT_BYTES,
) -> LoadResult:
    """Load events from the complete lines appended to the folder's ``.jsonl`` files since the last run.

    A file truncated below its checkpointed offset is reread from the start, and a partial last line is left
    for a later run. Events use their session's task, falling back to their branch's, and ``run_time`` if their
    line has no valid timestamp. ``origin_no`` is the byte offset at which the line starts.
    """
    store = EventStore(spark, store_path)
    progress_key = f"tail {HadoopPath(spark, checkpoint_path).absolute_path()}"
    checkpoint_table = Table(spark, checkpoint_path, _CHECKPOINT_SCHEMA, keys=["path"])
    checkpoint = checkpoint_table.resumed_from(
        store.events.snapshot().progress.get(progress_key, 0)
    )
    tree = FileTree(spark, folder, split_bytes)
    files = (
        tree.files(TRANSCRIPT_SUFFIX)
        .join(checkpoint.read(), "path", "left")
        .filter("not size <=> position")
    )
    # Files can change during the run, so stage any result that is used twice to prevent recomputation.
    with staged(
        files.withColumn("start", F.expr("if(position <= size, position, 0)"))
    ) as changed_files:
        with staged(_read_new_lines(tree, changed_files, run_time)) as new_lines:
            lines = new_lines.unionByName(
                _build_checkpoint_lines(changed_files), allowMissingColumns=True
            )
            new_checkpoint = checkpoint.add(_get_end_offsets(lines))
            return store.load(
                _build_records(lines, task_states, pattern),
                progress={progress_key: new_checkpoint.version},
            )


def _read_new_lines(
    tree: FileTree, changed_files: DataFrame, run_time: datetime
) -> DataFrame:
    complete_lines = (
        tree.lines(changed_files)
        .filter("is_complete")
        .withColumn("landed_at", time_literal(run_time))
    )
    columns = (
        "path as transcript_path",
        "offset as line_no",
        "string(null) as user_name",
        "text as raw_line",
    )
    return transcripts.event_lines(
        complete_lines.selectExpr(*columns, "landed_at", "next_offset")
    )


def _build_checkpoint_lines(changed_files: DataFrame) -> DataFrame:
    """Build a sentinel line per file that sorts first and carries the start offset and last checkpointed timestamp."""
    return changed_files.selectExpr(
        "path as transcript_path",
        "-1L as line_no",
        "start as next_offset",
        "last_ts as ts",
    )


def _get_end_offsets(lines: DataFrame) -> DataFrame:
    last_ts = F.max_by("ts", F.when(F.col("ts").isNotNull(), F.col("line_no")))
    return (
        lines.groupBy("transcript_path")
        .agg(F.max("next_offset"), last_ts)
        .toDF(*_CHECKPOINT_SCHEMA)
    )


def _build_records(lines: DataFrame, task_states: DataFrame, pattern: str) -> DataFrame:
    timestamped = transcripts.fill_missing_timestamps(
        transcripts.with_latency(lines).filter(transcripts.produces_records())
    )
    links = task_states.filter(in_known_session()).select(
        "session_id", F.col("task_id").alias("session_task")
    )
    linked = lookup_join(
        transcripts.with_task_id_from_branch(timestamped, pattern),
        links,
        "session_id",
        spread_by="line_no",
    )
    return transcripts.build_line_records(
        linked.withColumn("task_id", F.coalesce("session_task", "task_id"))
    )
