"""Reconcile the store against the raw feeds to find missing messages and mismatched token counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.events import (
    COUNTERS,
    EDITOR_SOURCE,
    EVENT_KEY,
    ORIGIN_SCHEMA,
    TRANSCRIPT_SOURCE,
)
from turnmeter.functions.measures import sum_or_zero
from turnmeter.functions.times import day_of
from turnmeter.operators.dedupe import first_per_key, last_per_key
from turnmeter.operators.reuse import cached, materialize
from turnmeter.sources.editor import billing_rows, filter_valid_rows
from turnmeter.sources.transcripts import parse_lines
from turnmeter.storage.table import Table

_RAW, _STORED = (
    {counter: f"{side}_{counter}" for counter in COUNTERS} for side in ("raw", "stored")
)
FINDING_SCHEMA = {
    **dict.fromkeys((*EVENT_KEY, "status"), "string"),
    "event_day": "date",
    **dict.fromkeys((*_RAW.values(), *_STORED.values()), "bigint"),
    **ORIGIN_SCHEMA,
}


def finding_table(spark: SparkSession, path: str) -> Table:
    """Return the table of ``missing`` and ``differs`` keys, with raw and stored counters and the source line or page."""
    return Table(spark, path, FINDING_SCHEMA)


def reconcile(
    lines: DataFrame, usage_pages: DataFrame, events: DataFrame, findings_path: str
) -> DataFrame:
    """Overwrite the findings and return message counts and raw and stored tokens per source, day and ``status``.

    Deduplication keeps the first transcript record per key and the latest billing record, since billing
    counters may grow. Stored events without a raw message are ignored, and the store is not modified.
    """
    raw = (
        _transcript_messages(lines)
        .unionByName(_billed_messages(usage_pages))
        .withColumnsRenamed(_RAW)
    )
    stored = events.select(
        *EVENT_KEY, *COUNTERS, F.lit(True).alias("is_stored")
    ).withColumnsRenamed(_STORED)
    counters_match = F.array(*_RAW.values()) == F.array(*_STORED.values())
    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(counters_match, "matched")
        .otherwise("differs")
    )
    compared = raw.join(stored, list(EVENT_KEY), "left").withColumns(
        {"status": status, "event_day": day_of()}
    )
    raw_tokens, stored_tokens = (
        sum_or_zero(F.expr(" + ".join(side.values()))) for side in (_RAW, _STORED)
    )
    with cached(compared.select(*FINDING_SCHEMA)) as results:
        finding_table(events.sparkSession, findings_path).replace(
            results.filter("status <> 'matched'")
        )
        aggs = (
            F.count("*").alias("messages"),
            raw_tokens.alias("raw_tokens"),
            stored_tokens.alias("stored_tokens"),
        )
        return materialize(results.groupBy("source", "event_day", "status").agg(*aggs))


def _transcript_messages(lines: DataFrame) -> DataFrame:
    turns = parse_lines(lines, content=False).filter("is_turn and uuid is not null")
    origin = "transcript_path as origin", "line_no as origin_no", "0 as origin_part"
    messages = turns.selectExpr(
        f"'{TRANSCRIPT_SOURCE}' as source", "uuid as ext_id", "ts", *COUNTERS, *origin
    )
    return first_per_key(messages, EVENT_KEY, ["origin", "origin_no"])


def _billed_messages(usage_pages: DataFrame) -> DataFrame:
    origin = (
        "'usage_pages' as origin",
        "page_id as origin_no",
        "position as origin_part",
    )
    requests = filter_valid_rows(billing_rows(usage_pages))
    messages = requests.selectExpr(
        f"'{EDITOR_SOURCE}' as source", "ext_id", "ts", *COUNTERS, *origin, "pulled_at"
    )
    return last_per_key(
        messages, EVENT_KEY, ["pulled_at", "origin_no", "origin_part"]
    ).drop("pulled_at")
