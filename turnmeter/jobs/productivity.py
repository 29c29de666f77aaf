"""Maintain the latest daily productivity metrics for each user.

The event store is first-write-wins, so it retains a day's first pull even though that day's
counters keep increasing. This table keeps the latest pull instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.operators.dedupe import last_per_key
from turnmeter.sources.editor import (
    PRODUCTIVITY_MEMBERS,
    productivity_rows,
    filter_valid_rows,
)
from turnmeter.storage.table import Table

_KEY_SCHEMA = {"api_user_id": "string", "day_text": "string"}
_RECENCY_SCHEMA = {"pulled_at": "timestamp_ntz", "page_id": "bigint", "position": "int"}
_SCHEMA = {
    **_KEY_SCHEMA,
    **_RECENCY_SCHEMA,
    "email": "string",
    **dict.fromkeys(PRODUCTIVITY_MEMBERS, "bigint"),
}


def productivity_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _SCHEMA, keys=list(_KEY_SCHEMA))


def upsert_productivity(daily_pages: DataFrame, path: str) -> None:
    """Upsert rows that are new or were pulled later than the stored row. Pages may arrive out of order."""
    table = productivity_table(daily_pages.sparkSession, path).snapshot()
    latest_rows = last_per_key(
        filter_valid_rows(productivity_rows(daily_pages)).select(*_SCHEMA),
        list(_KEY_SCHEMA),
        list(_RECENCY_SCHEMA),
    )
    stored_versions = table.read().select(
        *_KEY_SCHEMA, F.struct(*_RECENCY_SCHEMA).alias("stored")
    )
    is_newer = F.col("stored").isNull() | (F.struct(*_RECENCY_SCHEMA) > F.col("stored"))
    table.add(
        latest_rows.join(stored_versions, list(_KEY_SCHEMA), "left").filter(is_newer)
    )
