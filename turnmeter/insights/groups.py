"""Connected components of tasks linked by shared sessions and of transcripts linked by duplicate lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    sum_or_zero,
    sum_columns,
    tokens,
)
from turnmeter.operators.components import with_component_totals
from turnmeter.operators.joins import DEFAULT_SALTS
from turnmeter.operators.reuse import materialize
from turnmeter.sources.transcripts import parse_lines


def linked_task_groups(events: DataFrame) -> DataFrame:
    """Assign each task to a group of tasks transitively linked by shared sessions, with group totals."""
    task_events = events.filter(F.col("task_id").isNotNull())
    task_sessions = materialize(
        task_events.groupBy("task_id", "session_id").agg(
            F.sum(tokens()).alias("tokens")
        )
    )
    tasks = task_sessions.groupBy("task_id").agg(*sum_columns("tokens"))
    edges = _build_shared_value_edges(
        task_sessions.filter(in_known_session()), "session_id", "task_id"
    )
    total_aggs = [
        F.count("*").alias("group_tasks"),
        F.sum("tokens").alias("group_tokens"),
    ]
    grouped = with_component_totals(tasks, "task_id", edges, "group_id", total_aggs)
    return grouped.select(
        "task_id", "group_id", "group_tasks", "tokens", "group_tokens"
    )


def resume_families(lines: DataFrame) -> DataFrame:
    """Assign each transcript to a family of files transitively linked by shared line UUIDs."""
    path_col = "transcript_path"
    lines_with_uuid = parse_lines(lines, content=False).filter(F.col("uuid") != "")
    # Exactly one line per UUID has a null linked_to; the rest are duplicates.
    edges = materialize(
        _build_shared_value_edges(lines_with_uuid, "uuid", path_col, "line_no")
        .groupBy(path_col, "linked_to")
        .agg(
            F.count_if(F.col("linked_to").isNull()).alias("uuids"),
            F.count("linked_to").alias("copies"),
        )
    )
    files = (
        lines.select(path_col)
        .unionByName(edges, allowMissingColumns=True)
        .groupBy(path_col)
        .agg(sum_or_zero("uuids").alias("uuids"), sum_or_zero("copies").alias("copies"))
    )
    total_aggs = [
        F.count("*").alias("family_files"),
        F.sum("uuids").alias("family_uuids"),
        F.sum("copies").alias("family_copies"),
    ]
    families = with_component_totals(
        files, path_col, edges.select(path_col, "linked_to"), "family_id", total_aggs
    )
    return families.select(
        path_col, "family_id", "family_files", "family_uuids", "family_copies"
    )


def _build_shared_value_edges(
    df: DataFrame, shared_col: str, vertex_col: str, *row_id_cols: str
) -> DataFrame:
    """Connect vertices that share a value with one (``vertex_col``, ``linked_to``) edge per row, not per pair.

    Each value's rows are salted into buckets. Rows link to the first row in their bucket, and those
    link to the value's first row overall, whose ``linked_to`` is null.
    """
    salt_window = Window.partitionBy(shared_col, "salt").orderBy(
        vertex_col, *row_id_cols
    )
    bucket_root = F.when(
        F.row_number().over(salt_window) > 1, F.first(vertex_col).over(salt_window)
    )
    return (
        df.withColumn(
            "salt", F.pmod(F.xxhash64(vertex_col, *row_id_cols), F.lit(DEFAULT_SALTS))
        )
        .withColumn("linked_to", bucket_root)
        .withColumn("salt", F.when(F.col("linked_to").isNotNull(), F.col("salt")))
        .select(vertex_col, F.coalesce("linked_to", bucket_root).alias("linked_to"))
    )
