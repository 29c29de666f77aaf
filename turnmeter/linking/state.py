"""The task state table, which stores the current task of each linked session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.task_ids import TASK_ID_PATTERN
from turnmeter.linking.offers import (
    resolve_session_links,
    is_explicit,
    prompt_offers,
    start_offers,
)
from turnmeter.operators.dedupe import last_per_key
from turnmeter.sources.records import column_or_default
from turnmeter.sources.tables import SCHEMAS
from turnmeter.storage.manifests import retry_on_conflict
from turnmeter.storage.table import Table

_LINK_COLUMNS = ("task_id", "how", "set_at")


def task_state_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, SCHEMAS["task_states"], keys=["session_id"])


def link_starts(
    starts: DataFrame, state_path: str, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """Link each unlinked session in ``starts`` using its first start that identifies a task.

    Returns every starting session's stored link, with the ``outcome``: kept, linked or unresolved.
    """
    state_table = task_state_table(starts.sparkSession, state_path)

    def insert_new_links() -> DataFrame:
        snapshot = state_table.snapshot()
        candidate_links = resolve_session_links(start_offers(starts, pattern))
        new_snapshot = snapshot.add(
            candidate_links.join(snapshot.read(), "session_id", "left_anti")
        )
        existing_links = snapshot.read().withColumn("outcome", F.lit("kept"))
        return existing_links.unionByName(
            new_snapshot.read_last_write().withColumn("outcome", F.lit("linked"))
        )

    sessions = starts.select(column_or_default("session_id")).distinct()
    outcome = F.coalesce("outcome", F.lit("unresolved")).alias("outcome")
    return sessions.join(
        retry_on_conflict(insert_new_links), "session_id", "left"
    ).select("session_id", *_LINK_COLUMNS, outcome)


def capture_prompts(
    prompts: DataFrame, state_path: str, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """Upsert links from prompts: markers overwrite a session's task, mentions apply only to unlinked sessions.

    Returns the full stored state, with each session's ``previous_task_id``.
    """
    state_table = task_state_table(prompts.sparkSession, state_path)

    def upsert_links() -> DataFrame:
        snapshot = state_table.snapshot()
        existing_links = snapshot.read().select(
            "session_id", F.struct(*_LINK_COLUMNS).alias("_stored")
        )
        should_upsert = F.col("_stored").isNull() | (
            is_explicit() & (F.col("_stored") != F.struct(*_LINK_COLUMNS))
        )
        candidate_links = resolve_session_links(prompt_offers(prompts, pattern))
        new_snapshot = snapshot.add(
            candidate_links.join(existing_links, "session_id", "left").filter(
                should_upsert
            )
        )
        return new_snapshot.read().join(existing_links, "session_id", "left")

    return retry_on_conflict(upsert_links).select(
        "session_id", *_LINK_COLUMNS, F.col("_stored.task_id").alias("previous_task_id")
    )


def active_links(task_states: DataFrame) -> DataFrame:
    """Return the most recently set link for each user."""
    links = task_states.select(
        column_or_default("user_name"), "session_id", "task_id", "set_at"
    )
    return last_per_key(links, ["user_name"], ["set_at", "session_id"])


def active_task(task_states: DataFrame, user_name: str | None = None) -> str | None:
    """Return the most recently linked task, optionally filtered by user, or None if there is no link."""
    links = (
        task_states
        if user_name is None
        else task_states.filter(column_or_default("user_name") == user_name)
    )
    return links.agg(F.max_by("task_id", F.struct("set_at", "session_id"))).first()[0]
