"""Session task history and point-in-time task assignment.

Tasks are assigned by event time rather than processing time, so reruns give the same result
and later corrections do not affect earlier rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.measures import in_known_session
from turnmeter.linking.offers import OFFER_ORDER, is_explicit
from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.ordered import (
    as_of_join,
    next_non_null,
    with_time_ordered_scans,
    sum_before,
)
from turnmeter.storage.table import Table

TIMELINE_SCHEMA = {
    "session_id": "string",
    "seq": "int",
    "task_id": "string",
    "how": "string",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}


def timeline_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, TIMELINE_SCHEMA)


def accepted_offers(offers: DataFrame) -> DataFrame:
    """Return the deduplicated offers that set a task: all markers and each session's first offer.

    All offers in a session share a null grouping key, and markers are also keyed by their offer ID,
    so a single aggregation both finds the first offer and deduplicates the markers.
    """
    shared_key = F.lit(None).cast("bigint")
    group_keys = F.when(is_explicit(), F.array(shared_key, "offer_id")).otherwise(
        F.array(shared_key)
    )
    keyed_offers = offers.select(
        "session_id",
        *OFFER_ORDER,
        "task_id",
        "how",
        F.explode(group_keys).alias("_place")
    )
    first_offers = first_per_key(keyed_offers, ["session_id", "_place"], OFFER_ORDER)
    return first_offers.filter(F.col("_place").isNotNull() | ~is_explicit()).drop(
        "_place"
    )


def task_timeline(offers: DataFrame) -> DataFrame:
    """Return one row per task assignment, numbered from 1 within its session and valid until the next one."""
    scans = {
        "earlier": sum_before(F.lit(1)),
        "valid_to": next_non_null(F.col("set_at")),
    }
    assignments = with_time_ordered_scans(
        accepted_offers(offers), ["session_id"], OFFER_ORDER, **scans
    )
    numbered = assignments.withColumns(
        {"seq": (F.col("earlier") + 1).cast("int"), "valid_from": F.col("set_at")}
    )
    return numbered.select(*TIMELINE_SCHEMA)


def write_timeline(offers: DataFrame, path: str) -> DataFrame:
    """Overwrite the timeline table at ``path`` and return its contents."""
    return (
        timeline_table(offers.sparkSession, path).replace(task_timeline(offers)).read()
    )


def assign_tasks_as_of(df: DataFrame, offers: DataFrame) -> DataFrame:
    """Set each row's ``task_id`` to its session's task as of ``ts``, if there was one.

    The input's branch-derived ``task_id`` is the fallback, and ``task_origin`` records which was used.
    The placeholder session is never linked to a task, because unrelated users share it.
    """
    accepted = accepted_offers(offers.filter(in_known_session()))
    assignments = accepted.select(
        "session_id", *OFFER_ORDER, "task_id"
    ).withColumnRenamed("set_at", "ts")
    session_task = F.col("_setting.task_id")
    branch_task = F.col("task_id")
    origin = (
        F.when(session_task.isNotNull(), "session")
        .when(branch_task.isNotNull(), "branch")
        .otherwise("none")
    )
    return (
        as_of_join(df, assignments, ["session_id"], "ts", "_setting")
        .withColumns(
            {"task_id": F.coalesce(session_task, branch_task), "task_origin": origin}
        )
        .drop("_setting")
    )
