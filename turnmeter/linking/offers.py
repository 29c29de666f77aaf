"""Extract offers (candidate task links) from batch or streaming session starts and prompts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.task_ids import (
    TASK_ID_PATTERN,
    file_task_id,
    marked_task_id,
    single_id_or_null,
    sole_task_id,
    extract_task_ids,
)
from turnmeter.operators.reuse import with_pushdown_barrier
from turnmeter.sources.records import column_or_default
from turnmeter.sources.tables import SCHEMAS, read_table
from turnmeter.storage.table import Table

# Offers are ordered by timestamp, then starts before prompts, then by ID.
OFFER_ORDER = ("set_at", "from_prompt", "offer_id")
LINK_COLUMNS = ("user_name", "task_id", "how", "set_at")


def offer_table(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of all offers. Duplicate rows do not affect results."""
    schema = {**SCHEMAS["task_states"], "from_prompt": "boolean", "offer_id": "bigint"}
    return Table(spark, path, schema, bucket_by=["session_id"])


def is_explicit() -> Column:
    return F.col("how") == "explicit"


def start_offers(starts: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """Extract offers from session starts using the repository's task file, falling back to the branch."""
    task_exprs = {
        "file": file_task_id(F.col("task_file_text"), pattern),
        "branch": sole_task_id(F.col("branch"), pattern),
    }
    return _build_offers(starts, "start_id", False, task_exprs)


def prompt_offers(prompts: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """Extract offers from prompts with a marker, or else exactly one task ID. The prompt text is dropped."""
    task_exprs = {
        "explicit": marked_task_id(F.col("prompt")),
        "prompt": sole_task_id(F.col("prompt"), pattern),
    }
    return _build_offers(prompts, "prompt_id", True, task_exprs)


def all_offers(
    starts: DataFrame, prompts: DataFrame, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    return start_offers(starts, pattern).unionByName(prompt_offers(prompts, pattern))


def read_offers(
    spark: SparkSession, data_dir: str, pattern: str = TASK_ID_PATTERN
) -> DataFrame:
    """Read the session start and prompt tables in ``data_dir`` and return their offers."""
    starts, prompts = (
        read_table(spark, data_dir, table)
        for table in ("session_starts", "user_prompts")
    )
    return all_offers(starts, prompts, pattern)


def _build_offers(
    df: DataFrame, id_column: str, from_prompt: bool, task_exprs: Mapping[str, Column]
) -> DataFrame:
    """Build offers from ``task_exprs``, which maps link methods to task ID expressions in priority order."""
    task_ids = {method: F.col("_found")[method] for method in task_exprs}
    return (
        with_pushdown_barrier(
            df,
            "_found",
            F.struct(*(expr.alias(method) for method, expr in task_exprs.items())),
        )
        .select(
            column_or_default("session_id"),
            "user_name",
            F.coalesce(*task_ids.values()).alias("task_id"),
            F.coalesce(
                *(
                    F.when(task_id.isNotNull(), method)
                    for method, task_id in task_ids.items()
                )
            ).alias("how"),
            F.col("fired_at").alias("set_at"),
            F.lit(from_prompt).alias("from_prompt"),
            F.col(id_column).alias("offer_id"),
        )
        .filter(F.col("task_id").isNotNull())
    )


def resolve_session_links(offers: DataFrame) -> DataFrame:
    """Resolve each session's link to its last marker, or else its first offer, regardless of arrival order."""
    link = F.struct(*LINK_COLUMNS)
    sort_key = F.struct(*OFFER_ORDER)
    resolved_link = F.coalesce(
        F.max_by(link, F.when(is_explicit(), sort_key)), F.min_by(link, sort_key)
    )
    return (
        offers.groupBy("session_id")
        .agg(resolved_link.alias("_link"))
        .select("session_id", "_link.*")
    )


def tasks_in_prompts(prompts: DataFrame, pattern: str = TASK_ID_PATTERN) -> DataFrame:
    """Return the distinct task ID count, the sole mentioned task and the marked task for each prompt."""
    prompt, ids = F.col("prompt"), F.col("_ids")
    with_ids = with_pushdown_barrier(
        prompts, "_ids", F.coalesce(extract_task_ids(prompt, pattern), F.array())
    )
    return with_ids.select(
        "prompt_id",
        F.size(ids).alias("distinct_ids"),
        single_id_or_null(ids).alias("mentioned_task"),
        marked_task_id(prompt).alias("marked_task"),
    ).distinct()


def tasks_by_pattern(prompts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return a row for each prompt and named pattern that yields exactly one distinct task ID."""
    matches = [
        F.struct(
            F.lit(name).alias("pattern_name"),
            sole_task_id(F.col("prompt"), pattern).alias("task_id"),
        )
        for name, pattern in patterns.items()
    ]
    return (
        prompts.select("prompt_id", F.inline(F.array(*matches)))
        .filter(F.col("task_id").isNotNull())
        .distinct()
    )
