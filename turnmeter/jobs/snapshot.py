"""Export all nine reports for all four periods as JSON documents, so charts need not query the store.

A document is ``{"as_of": ..., "entries": [...], "totals": {...}}`` in the folder
``<path>/<snapshot>/period=<period>/report=<report>``. The manifest points to the current snapshot.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnmeter.functions.times import as_utc
from turnmeter.operators.reuse import staged
from turnmeter.plans import reports, summaries
from turnmeter.plans.parameters import PERIODS
from turnmeter.storage import manifests

# Default totals for periods with no events. Only these two reports have totals.
_EMPTY_TOTALS = {
    "tool_stats": {
        "uses": 0,
        "errors": 0,
        "web_search": 0,
        "web_fetch": 0,
        "error_rate": 0,
    },
    "effort_by_task": {"sessions": 0, "tokens": None},
}
_DOCUMENT_SCHEMA = (
    "as_of string, entries array<variant>, totals variant, period string, report string"
)


def export_snapshot(events: DataFrame, now: datetime, path: str) -> None:
    """Write all documents in one job, then atomically publish them as the current snapshot.

    A DataFrame read from the store is pinned to one version, so all documents are consistent. It is scanned
    twice, to build the two daily summaries from which all reports and periods are derived.
    """
    spark = events.sparkSession
    version = manifests.latest(spark, path)[0] + 1
    folder = f"snapshot-{version}-{uuid.uuid4().hex}"
    with staged(summaries.by_kind(events)) as kind_summary, staged(
        summaries.by_session(events)
    ) as session_summary:
        _build_documents(kind_summary, session_summary, now).write.partitionBy(
            "period", "report"
        ).json(f"{path}/{folder}")
    manifests.publish(spark, path, version, {"folder": folder})


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot, with one row per document."""
    version, manifest = manifests.latest(spark, path)
    if not version:
        raise FileNotFoundError(f"no snapshot has been exported to {path}")
    return spark.read.schema(_DOCUMENT_SCHEMA).json(f"{path}/{manifest['folder']}")


def _build_documents(
    kind_summary: DataFrame, session_summary: DataFrame, now: datetime
) -> DataFrame:
    kind_args = (kind_summary, now, PERIODS)
    session_args = (session_summary, now, PERIODS)
    by_bucket = [F.col("bucket")]
    by_uses_desc = [F.desc("uses"), F.col("tool")]
    report_specs = {
        "usage_counts": (reports.usage_counts(*kind_args), by_bucket),
        "top_tools": (reports.top_tools(*kind_args), by_uses_desc),
        "sessions_summary": (
            reports.sessions_summary(*session_args),
            [F.desc("started"), F.col("session_id")],
        ),
        "token_usage": (reports.token_usage(*kind_args), by_bucket),
        "latency_stats": (reports.latency_stats(*kind_args), by_bucket),
        "tool_stats": (
            reports.top_tools(*kind_args, limit=reports.TOOL_STATS_LIMIT),
            by_uses_desc,
        ),
        "stop_reasons": (
            reports.stop_reasons(*kind_args),
            [F.desc("messages"), F.col("stop_reason")],
        ),
        "productivity_report": (reports.productivity_report(*kind_args), by_bucket),
        "effort_by_task": (
            reports.top_tasks(*session_args),
            [F.desc("tokens"), F.col("task_id")],
        ),
    }
    totals = {
        "tool_stats": reports.tool_totals(*kind_args),
        "effort_by_task": reports.untracked_usage(*session_args),
    }
    parts = [
        _build_empty_documents(kind_summary.sparkSession),
        *(
            _build_entries(name, df, order_by)
            for name, (df, order_by) in report_specs.items()
        ),
        *(_build_totals(name, df) for name, df in totals.items()),
    ]
    # Entries are already aggregated: one row per day, stop reason or top-N rank.
    entries = F.array_join(F.sort_array(F.collect_list("entry"))["text"], ",")
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
        )
        .groupBy("period", "report")
        .agg(
            F.lit(f"{as_utc(now).isoformat()}Z").alias("as_of"),
            F.parse_json(F.concat(F.lit("["), entries, F.lit("]"))).alias("entries"),
            F.parse_json(F.coalesce(F.max("totals"), F.max("empty_totals"))).alias(
                "totals"
            ),
        )
    )


def _build_empty_documents(spark: SparkSession) -> DataFrame:
    """Build a placeholder row per period and report, so periods with no events still get documents."""
    defaults = [
        json.dumps(_EMPTY_TOTALS[name]) if name in _EMPTY_TOTALS else None
        for name in reports.REPORTS
    ]
    defaults_by_report = F.map_from_arrays(
        F.lit(list(reports.REPORTS)), F.lit(defaults)
    )
    periods = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(PERIODS))).alias("period")
    )
    return periods.select(
        "period", F.explode(defaults_by_report).alias("report", "empty_totals")
    )


def _build_entries(report: str, df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("period").orderBy(*order_by))
    entry = F.struct(row_number.alias("place"), _as_json(df).alias("text"))
    return df.select("period", F.lit(report).alias("report"), entry.alias("entry"))


def _build_totals(report: str, df: DataFrame) -> DataFrame:
    return df.select(
        "period", F.lit(report).alias("report"), _as_json(df).alias("totals")
    )


def _as_json(df: DataFrame) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    }
    return F.to_json(
        F.struct(*(name for name in df.columns if name != "period")), options
    )
