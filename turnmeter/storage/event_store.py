"""The event store: deduplicated events partitioned by day, plus a quarantine table for invalid input."""

import json
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.events import EVENT_KEY, EVENT_SCHEMA, ORIGIN_SCHEMA, REJECTION_SCHEMA
from turnmeter.functions.times import partition_date
from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.partitioning import repartition_by_day
from turnmeter.operators.reuse import staged
from turnmeter.storage.event_ids import with_event_ids
from turnmeter.storage.event_keys import (
    FIRST_VERSION_KEY,
    LAST_ID_KEY,
    read_stored_keys,
)
from turnmeter.storage.manifests import retry_on_conflict
from turnmeter.storage.table import Progress, Snapshot, Table

STORE_SCHEMA = {
    "event_id": "bigint",
    **EVENT_SCHEMA,
    **ORIGIN_SCHEMA,
    "event_day": "date",
}
ORIGIN_ORDER = tuple(ORIGIN_SCHEMA)

# A load's valid event counts by event type and day, before deduplication.
RecordCounts = Mapping[tuple[str, date], int]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The record counts and resulting snapshot of a load."""

    tally: RecordCounts
    rejected: int
    snapshot: Snapshot

    @cached_property
    def written(self) -> DataFrame:
        """The inserted events, read back from the store."""
        return self.snapshot.read_last_write()

    def counts(self) -> dict[str, int]:
        """Return the counts of received, rejected, sent (valid), duplicate and inserted records."""
        sent_count = sum(self.tally.values())
        inserted_count = self.written.count()
        return {
            "received": sent_count + self.rejected,
            "rejected": self.rejected,
            "sent": sent_count,
            "duplicates": sent_count - inserted_count,
            "inserted": inserted_count,
        }

    def sent_per_day(self) -> DataFrame:
        """Return the valid event counts as a DataFrame of ``event``, ``event_day`` and ``sent``."""
        rows = [
            {"event": event, "event_day": str(day), "sent": count}
            for (event, day), count in self.tally.items()
        ]
        counts_array = F.from_json(
            F.lit(json.dumps(rows)),
            "array<struct<event:string,event_day:date,sent:bigint>>",
        )
        return self.snapshot.table.spark.range(1, numPartitions=1).select(
            F.inline(counts_array)
        )


class EventStore:
    """An event store at ``path``, created on first write. Supports concurrent writers.

    A duplicate's timestamp may differ from the stored event's, so keys are checked across all day partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.events = Table(
            spark, f"{path}/events", STORE_SCHEMA, day_column="event_day"
        )
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            {**ORIGIN_SCHEMA, **REJECTION_SCHEMA},
            keys=ORIGIN_ORDER,
        )

    def read(self, since: date | None = None) -> DataFrame:
        """Read events from the latest committed snapshot, pruning partitions before ``since``."""
        snapshot = self.events.snapshot()
        return snapshot.read(
            None if since is None else [day for day in snapshot.days() if day >= since]
        )

    def publish(self, events: DataFrame) -> None:
        """Overwrite the store with events that already have an ``event_id``, preserving their values."""
        snapshot = self.events.snapshot()
        last_id = max(
            events.agg(F.max("event_id")).first()[0] or 0,
            snapshot.progress.get(LAST_ID_KEY, 0),
        )
        missing_origin_columns = {
            name: F.lit(None) for name in ORIGIN_SCHEMA if name not in events.columns
        }
        output_df = events.withColumns(
            {**missing_origin_columns, "event_day": partition_date()}
        )
        snapshot.replace(
            _repartition_and_sort(output_df),
            progress={LAST_ID_KEY: last_id, FIRST_VERSION_KEY: snapshot.version + 1},
        )

    def load(
        self,
        records: DataFrame,
        *,
        order: Sequence[str] = ORIGIN_ORDER,
        progress: Progress | None = None,
        from_empty: bool = False,
    ) -> LoadResult:
        """Quarantine rejected records and append the rest, deduplicating by key (first write wins).

        ``order`` determines the first record for each key. Events without a key are always appended,
        so callers that may retry a load should identify it with ``progress`` and check ``has_loaded`` first.
        If ``from_empty`` is true, the result overwrites all stored events.
        """
        is_valid = F.col("reason").isNull()
        with staged(records) as records:
            record_counts = dict(
                records.groupBy(F.when(is_valid, F.struct("event", partition_date())))
                .count()
                .collect()
            )
            if rejected_count := record_counts.pop(None, 0):
                self._set_aside(records.filter(~is_valid))
            events = records.filter(is_valid).drop(*REJECTION_SCHEMA)
            result = LoadResult(
                record_counts,
                rejected_count,
                retry_on_conflict(
                    lambda: self._append(
                        events, record_counts, order, progress, from_empty
                    )
                ),
            )
        if _log.isEnabledFor(logging.INFO):
            _log.info("loaded %s into %s", result.counts(), self.path)
        return result

    def has_loaded(self, progress: Progress) -> bool:
        return self.events.snapshot().has_reached(progress)

    def replace_days(
        self, snapshot: Snapshot, events: DataFrame, days: Collection[date]
    ) -> None:
        """Overwrite the given day partitions of ``snapshot`` with ``events``, which must keep the same IDs and keys."""
        snapshot.replace(_repartition_and_sort(events), days)

    def _set_aside(self, rejected_records: DataFrame) -> None:
        deduplicated = first_per_key(
            rejected_records.select(*self.quarantine.schema),
            ORIGIN_ORDER,
            list(REJECTION_SCHEMA),
        )
        retry_on_conflict(lambda: self.quarantine.add(deduplicated))

    def _append(
        self,
        events: DataFrame,
        record_counts: RecordCounts,
        order: Sequence[str],
        progress: Progress | None,
        from_empty: bool,
    ) -> Snapshot:
        snapshot = self.events.snapshot()
        if from_empty:
            snapshot = Snapshot(
                self.events,
                snapshot.version,
                progress={FIRST_VERSION_KEY: snapshot.version + 1},
            )
        counts_by_day = Counter()
        for (_, day), count in record_counts.items():
            counts_by_day[day] += count
        new_events = _deduplicate_events(events, order, snapshot).withColumn(
            "event_day", partition_date()
        )
        events_with_ids, last_id = with_event_ids(
            new_events, counts_by_day, order, snapshot.progress.get(LAST_ID_KEY, 0)
        )
        return snapshot.add(events_with_ids, {**(progress or {}), LAST_ID_KEY: last_id})


def _deduplicate_events(
    events: DataFrame, order: Sequence[str], snapshot: Snapshot
) -> DataFrame:
    """Return the first event for each key not already in ``snapshot``, plus all events without a key."""
    keyed_events = events.filter(F.col("ext_id").isNotNull())
    new_events = first_per_key(keyed_events, EVENT_KEY, order).join(
        read_stored_keys(snapshot, keyed_events), list(EVENT_KEY), "left_anti"
    )
    return new_events.unionByName(events.filter(F.col("ext_id").isNull()))


def _repartition_and_sort(events: DataFrame) -> DataFrame:
    return repartition_by_day(events, "event_day").sortWithinPartitions(
        "event_day", "event_id"
    )
