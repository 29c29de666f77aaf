"""Validation rules and defaults for events submitted by external producers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import COUNTERS, EVENT_TYPES, SOURCES
from turnmeter.functions.times import parse_utc_time
from turnmeter.operators.json_objects import with_json_object
from turnmeter.sources.records import as_records

INBOX_ORIGIN = "event_inbox"


def with_validation_errors(inbox: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of the columns that fail validation, and ``is_valid``.

    Checks are case-sensitive and values are not trimmed. Timestamp, counters, cost and meta are optional.
    """
    rules = {
        "ts": "ts is null or _time is not null",
        "source": f"source in {SOURCES}",
        "session_id": "session_id <> ''",
        "user_name": "user_name <> ''",
        "event": f"event in {EVENT_TYPES}",
        **{counter: f"{counter} is null or {counter} >= 0" for counter in COUNTERS},
        "cost_usd": "cost_usd is null or (cost_usd >= 0 and not isnan(cost_usd))",
        "meta": "meta is null or _meta is not null",
    }
    violations = (F.expr(f"if({rule}, null, '{name}')") for name, rule in rules.items())
    return (
        with_json_object(inbox, "_meta", F.col("meta"), {})
        .withColumn("_time", parse_utc_time(F.col("ts")))
        .withColumn("faults", F.concat_ws(",", *violations))
        .withColumn("is_valid", F.col("faults") == "")
        .drop("_meta", "_time")
    )


def inbox_records(inbox: DataFrame) -> DataFrame:
    """Convert inbox events to records. A missing timestamp defaults to ``received_at``."""
    return as_records(
        with_validation_errors(inbox).withColumn(
            "given_time", parse_utc_time(F.col("ts"))
        ),
        ts="coalesce(given_time, received_at)",
        origin=f"'{INBOX_ORIGIN}'",
        origin_no="inbox_id",
        reason="nullif(faults, '')",
        payload=f"if(is_valid, null, to_json(struct({', '.join(inbox.columns)})))",
    )
