"""Tool call analyses: error rates, durations, failure streaks and transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import (
    in_known_session,
    is_event_type,
    session_count,
    sum_columns,
)
from turnmeter.functions.times import non_negative_elapsed_ms
from turnmeter.operators.dedupe import first_per_key, deduplicate_by_id
from turnmeter.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_ordered_scans,
    with_time_ordered_scans,
)
from turnmeter.operators.percentiles import exact_percentiles
from turnmeter.operators.reuse import with_pushdown_barrier, materialize
from turnmeter.plans.latency import LATENCY_PERCENTS
from turnmeter.sources.transcripts import (
    IS_TOOL_CALL,
    IS_TOOL_RESULT,
    filter_blocks,
    line_chunk,
    parse_lines,
)

_POSITION_COLUMNS = ("line_no", "index")


def call_outcomes(lines: DataFrame) -> DataFrame:
    """Compute call, result and failure counts, error rate and duration percentiles per tool.

    Calls are deduplicated across files. Each call is matched to the next result with the same ID in
    the same file.
    """
    blocks = (
        _filter_lines_by_block(lines, f"{IS_TOOL_CALL} or {IS_TOOL_RESULT}")
        .select("transcript_path", "line_no", "ts", F.inline("blocks"))
        .withColumn("is_call", F.col("type") == "tool_use")
        .drop("type")
    )
    next_result = next_non_null(F.when(~F.col("is_call"), F.struct("ts", "failed")))
    calls = with_ordered_scans(
        blocks,
        ["call_id", "transcript_path"],
        line_chunk(),
        _POSITION_COLUMNS,
        answer=next_result,
    ).filter("is_call")
    counts_by_duration = materialize(
        first_per_key(calls, ["call_id"], ["transcript_path", *_POSITION_COLUMNS])
        .groupBy(
            F.col("name").alias("tool"),
            non_negative_elapsed_ms(F.col("ts"), F.col("answer.ts")).alias(
                "duration_ms"
            ),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count("answer").alias("answered"),
            F.count_if("answer.failed").alias("failed"),
        )
    )
    totals = counts_by_duration.groupBy("tool").agg(
        *sum_columns("calls", "answered", "failed")
    )
    duration_stats = exact_percentiles(
        counts_by_duration,
        ["tool"],
        "duration_ms",
        LATENCY_PERCENTS,
        weight=F.col("calls"),
    )
    percentiles = duration_stats.select(
        F.col("tool").alias("timed_tool"), *LATENCY_PERCENTS
    )
    return (
        totals.withColumn("error_rate", F.try_divide("failed", "answered"))
        .join(percentiles, F.col("tool").eqNullSafe(F.col("timed_tool")), "left")
        .drop("timed_tool")
    )


def failure_streaks(lines: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed tool results in each file, and flag those followed by a success.

    Lines are deduplicated within each file. Failures belong to the same streak when they share the
    same next successful result.
    """
    result_lines = _filter_lines_by_block(lines, IS_TOOL_RESULT).select(
        "transcript_path", "line_no", "uuid", "blocks"
    )
    results = (
        deduplicate_by_id(result_lines, "uuid", ["line_no"], within=["transcript_path"])
        .select("transcript_path", "line_no", F.inline("blocks"))
        .select("transcript_path", *_POSITION_COLUMNS, "failed")
    )
    next_success = next_non_null(F.when(~F.col("failed"), F.struct(*_POSITION_COLUMNS)))
    first_position = F.min(F.struct(*_POSITION_COLUMNS))
    return (
        with_ordered_scans(
            results,
            ["transcript_path"],
            line_chunk(),
            _POSITION_COLUMNS,
            next_success=next_success,
        )
        .filter("failed")
        .groupBy("transcript_path", "next_success")
        .agg(
            first_position["line_no"].alias("first_line"),
            first_position["index"].alias("first_block"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("failures"),
        )
        .filter(F.col("failures") >= min_failures)
        .withColumn("recovered", F.col("next_success").isNotNull())
        .drop("next_success")
    )


def _filter_lines_by_block(lines: DataFrame, predicate: str) -> DataFrame:
    """Parse lines, keep only the ``blocks`` matching ``predicate``, and drop lines with no match."""
    return with_pushdown_barrier(
        parse_lines(lines), "blocks", filter_blocks(predicate)
    ).filter(F.size("blocks") > 0)


def transitions(events: DataFrame) -> DataFrame:
    """Count occurrences and sessions for each pair of tools called consecutively within a session."""
    calls = events.filter(
        is_event_type("tool_use") & F.col("tool").isNotNull() & in_known_session()
    )
    next_calls = calls.select(
        "session_id", "ts", "event_id", F.col("tool").alias("next_tool")
    )
    tool_pairs = with_time_ordered_scans(
        next_calls,
        ["session_id"],
        ["ts", "event_id"],
        tool=previous_non_null(F.col("next_tool")),
    )
    counts = (
        tool_pairs.filter(F.col("tool").isNotNull())
        .groupBy("tool", "next_tool")
        .agg(F.count("*").alias("transitions"), session_count())
    )
    return counts.withColumn(
        "share",
        F.col("transitions") / F.sum("transitions").over(Window.partitionBy("tool")),
    )
