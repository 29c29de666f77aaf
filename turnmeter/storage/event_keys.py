"""A narrow index table of stored event keys, used for deduplication.

The index lets a load check for existing keys without scanning the full history. It is derived from
the events table and may lag behind it, so unindexed keys are read from the latest event folders.
Lookups therefore stay exact even if a job is interrupted, and a missing index is rebuilt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import EVENT_KEY
from turnmeter.operators.joins import is_broadcastable
from turnmeter.storage.table import Snapshot, Table

# Progress keys of the events table: the highest ID, and the version of the last full overwrite.
LAST_ID_KEY = "last_event_id"
FIRST_VERSION_KEY = "first_version"

# Update the index once it is this many versions behind, or sooner if the backlog is too large to broadcast.
MAX_VERSION_LAG = 4

_COVERED_VERSION_KEY = "events_version"


def key_table(events_table: Table) -> Table:
    return Table(
        events_table.spark,
        f"{events_table.path}_keys",
        dict.fromkeys(EVENT_KEY, "string"),
        bucket_by=EVENT_KEY,
    )


def read_stored_keys(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return at least the keys in ``snapshot`` that also occur in ``batch``, updating the index if needed."""
    key_index = key_table(snapshot.table).snapshot()
    if key_index.progress.get(_COVERED_VERSION_KEY, 0) < snapshot.progress.get(
        FIRST_VERSION_KEY, 0
    ):
        key_index = Snapshot(key_index.table, key_index.version)
    indexed_version = key_index.progress.get(_COVERED_VERSION_KEY, 0)
    backlog = snapshot.read_after(indexed_version)
    unindexed_events = backlog.dropna(subset="ext_id")
    if LAST_ID_KEY in key_index.progress:
        # Rewritten folders also contain events that are already indexed.
        unindexed_events = unindexed_events.filter(
            F.col("event_id") > key_index.progress[LAST_ID_KEY]
        )
    if not snapshot.folders or (
        is_broadcastable(backlog)
        and snapshot.version - indexed_version < MAX_VERSION_LAG
    ):
        return key_index.read_matching(batch).union(unindexed_events.select(*EVENT_KEY))
    progress = {
        _COVERED_VERSION_KEY: snapshot.version,
        LAST_ID_KEY: snapshot.progress[LAST_ID_KEY],
    }
    return key_index.add(
        unindexed_events.select(*EVENT_KEY).hint("rebalance"), progress
    ).read_matching(batch)
