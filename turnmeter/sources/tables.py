"""Input table schemas and their batch and streaming readers."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from turnmeter.events import EVENT_SCHEMA, Schema, to_ddl
from turnmeter.functions.measures import PRICE_COLUMNS
from turnmeter.operators.partitioning import repartition_text
from turnmeter.storage.folders import HadoopPath
from turnmeter.storage.table import empty_dataframe

# Default as-of timestamp for the predefined queries. It is fixed so that results are
# reproducible for the same input tables.
AS_OF = datetime(2025, 7, 31, 12)

SCHEMAS: dict[str, Schema] = {
    "usage_events": {"event_id": "bigint", **EVENT_SCHEMA},
    "event_inbox": {
        "inbox_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        **EVENT_SCHEMA,
        "ts": "string",
    },
    "transcript_lines": {
        "transcript_path": "string",
        "line_no": "bigint",
        "user_name": "string",
        "landed_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "usage_pages": {
        "page_id": "bigint",
        "pull_id": "bigint",
        "page_no": "int",
        "user_name": "string",
        "owner_email": "string",
        "window_start": "timestamp_ntz",
        "pulled_at": "timestamp_ntz",
        "body": "string",
    },
    "daily_pages": {
        "page_id": "bigint",
        "pull_id": "bigint",
        "user_name": "string",
        "pulled_at": "timestamp_ntz",
        "body": "string",
    },
    "turn_ends": {
        "turn_end_id": "bigint",
        "fired_at": "timestamp_ntz",
        "user_name": "string",
        "conversation_id": "string",
        "generation_id": "string",
        "model": "string",
        "status": "string",
        "user_email": "string",
        "workspace_roots": "array<string>",
        "branch": "string",
    },
    "session_starts": {
        "start_id": "bigint",
        "fired_at": "timestamp_ntz",
        "user_name": "string",
        "session_id": "string",
        "cwd": "string",
        "task_file_text": "string",
        "branch": "string",
    },
    "user_prompts": {
        "prompt_id": "bigint",
        "fired_at": "timestamp_ntz",
        "user_name": "string",
        "session_id": "string",
        "prompt": "string",
    },
    "task_states": {
        "session_id": "string",
        "user_name": "string",
        "task_id": "string",
        "how": "string",
        "set_at": "timestamp_ntz",
    },
    "model_prices": {
        "model": "string",
        **dict.fromkeys(PRICE_COLUMNS.values(), "double"),
    },
}

# Maximum input file bytes per micro-batch when an order-independent stream processes a backlog.
MAX_BATCH_BYTES = 2**28
_batch_bytes: ContextVar[int | None] = ContextVar(
    "batch_bytes", default=MAX_BATCH_BYTES
)

# Key columns of the feeds that contain raw text to parse.
_TEXT_FEED_IDS = {
    "event_inbox": ("inbox_id",),
    "transcript_lines": ("transcript_path", "line_no"),
    "usage_pages": ("page_id",),
    "daily_pages": ("page_id",),
    "user_prompts": ("prompt_id",),
}


def read_table(
    spark: SparkSession, data_dir: str, table: str, *, optional: bool = False
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet``. A missing ``optional`` table is treated as empty."""
    path = f"{data_dir}/{table}.parquet"
    if optional and not HadoopPath(spark, path).exists():
        return empty_dataframe(spark, SCHEMAS[table])
    df = (
        spark.read.schema(to_ddl(SCHEMAS[table]))
        .parquet(path)
        .selectExpr(*SCHEMAS[table])
    )
    return (
        repartition_text(df, _TEXT_FEED_IDS[table]) if table in _TEXT_FEED_IDS else df
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def stream_landed(
    spark: SparkSession, landing_dir: str, table: str, *, any_order: bool = False
) -> DataFrame:
    """Stream the Parquet files that arrive under ``landing_dir``, using the schema of ``table``.

    Rows are not ordered across a delivery's files, so each micro-batch reads all available files. Set
    ``any_order`` to limit batch size only if the job's result does not depend on row order.
    """
    HadoopPath(spark, landing_dir).make_folder()
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).options(
        **stream_options(any_order=any_order)
    )
    return reader.parquet(str(landing_dir), recursiveFileLookup=True)


def stream_options(*, any_order: bool = False) -> dict[str, str]:
    # By default, the file source ignores files modified over a week before the newest one it has seen.
    max_bytes = _batch_bytes.get() if any_order else None
    return {"maxFileAge": "36500d"} | (
        {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}
    )


@contextmanager
def batches_of(max_bytes: int | None) -> Iterator[None]:
    """Set the micro-batch byte limit for ``any_order`` streams started in this context. None disables the limit."""
    token = _batch_bytes.set(max_bytes)
    try:
        yield
    finally:
        _batch_bytes.reset(token)
