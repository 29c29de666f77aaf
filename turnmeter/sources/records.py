"""The common record schema that feeds pass to the event store.

A record is either an event with its origin or rejected input with a rejection ``reason``. Keeping
both in one DataFrame lets a single pass over a feed populate the store and its quarantine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.events import (
    COUNTERS,
    DEFAULT_USER,
    EVENT_SCHEMA,
    ORIGIN_SCHEMA,
    REJECTION_SCHEMA,
    UNKNOWN_SESSION,
)

RECORD_SCHEMA = {**EVENT_SCHEMA, **ORIGIN_SCHEMA, **REJECTION_SCHEMA}

# SQL defaults for columns the producer omits. Columns not listed here default to null.
DEFAULTS = {
    "session_id": f"'{UNKNOWN_SESSION}'",
    "user_name": f"'{DEFAULT_USER}'",
    **dict.fromkeys(COUNTERS, "0"),
    "meta": "'{}'",
}


def column_or_default(name: str, expr: str | None = None) -> Column:
    """Return event column ``name``, or the SQL ``expr`` aliased to it, replacing nulls with the column's default."""
    return F.expr(f"coalesce({expr or name}, {DEFAULTS[name]}) as {name}")


def as_records(
    df: DataFrame, keep: Sequence[str] = (), **column_exprs: str
) -> DataFrame:
    """Conform ``df`` to the record schema, preferring SQL ``column_exprs``, then existing columns, then defaults."""
    column_exprs = {name: name for name in df.columns} | column_exprs
    select_exprs = [
        f"cast(coalesce({column_exprs.get(name, 'null')}, {DEFAULTS.get(name, 'null')}) as {data_type}) as {name}"
        for name, data_type in RECORD_SCHEMA.items()
    ]
    return df.selectExpr(*select_exprs, *keep)


def meta_json(*, keep_nulls: bool = False, **field_exprs: str) -> str:
    """Build the SQL expression that serializes ``field_exprs`` into an event's ``meta`` JSON."""
    fields = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
    return (
        f"to_json(named_struct({fields}), map('ignoreNullFields', '{not keep_nulls}'))"
    )
