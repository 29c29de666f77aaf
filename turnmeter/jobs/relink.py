"""Backfill ``task_id`` on events that were stored before their session was linked to a task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.measures import in_known_session, sum_or_zero, tokens
from turnmeter.operators.joins import lookup_join
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.manifests import retry_on_conflict
from turnmeter.storage.table import Table, collect_distinct_days

CHANGE_SCHEMA = {
    "event_id": "bigint",
    "event_day": "date",
    "task_id": "string",
    "tokens": "bigint",
}


def change_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, CHANGE_SCHEMA, keys=["event_id"])


def relink_untracked(
    task_states: DataFrame, store_path: str, changes_path: str
) -> DataFrame:
    """Backfill ``task_id`` on untracked events, rewriting only affected day partitions, and return the changes.

    The change log is written before the store is updated, so if a run fails in between, a retry logs and
    applies the same changes.
    """
    spark = task_states.sparkSession
    store = EventStore(spark, store_path)
    change_log = change_table(spark, changes_path)
    links = task_states.select("session_id", "task_id")
    is_linkable = F.col("task_id").isNull() & in_known_session()

    def with_session_task(events: DataFrame) -> DataFrame:
        return lookup_join(
            events.filter(is_linkable).drop("task_id"),
            links,
            "session_id",
            spread_by="event_id",
        )

    def relink() -> DataFrame:
        snapshot = store.events.snapshot()
        matched = (
            with_session_task(snapshot.read())
            .dropna(subset="task_id")
            .withColumn("tokens", tokens())
        )
        changes = change_log.add(matched).read_last_write()
        if days := collect_distinct_days(changes, "event_day"):
            events = snapshot.read(days)
            store.replace_days(
                snapshot,
                events.filter(~is_linkable).unionByName(with_session_task(events)),
                days,
            )
        return changes

    return retry_on_conflict(relink)


def summarize_relink(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return total and relinked event and token counts per task after a relink."""
    is_relinked = F.col("relinked")
    combined = events.select(
        "task_id", tokens().alias("tokens"), F.lit(False).alias("relinked")
    ).unionByName(changes.select("task_id", "tokens", F.lit(True).alias("relinked")))
    return combined.groupBy("task_id").agg(
        F.count_if(~is_relinked).alias("events"),
        sum_or_zero(F.when(~is_relinked, F.col("tokens"))).alias("tokens"),
        F.count_if(is_relinked).alias("relinked_events"),
        sum_or_zero(F.when(is_relinked, F.col("tokens"))).alias("relinked_tokens"),
    )
