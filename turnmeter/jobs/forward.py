"""Forward new events from the store to the landing directory read by the summary streams.

Streams must not read the store's files directly: they would pick up uncommitted writes and
reprocess every rewritten event.
"""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from turnmeter.sources.tables import SCHEMAS
from turnmeter.storage.event_store import EventStore
from turnmeter.storage.folders import HadoopPath


def forward_new_events(spark: SparkSession, store_path: str, landing_path: str) -> int:
    """Forward the events written since the last batch and return their count.

    Each batch is a directory named after its highest event ID and committed with a single rename.
    The landing directory therefore serves as the checkpoint, and each run is atomic.
    """
    landing_dir = HadoopPath(spark, landing_path)
    events = EventStore(spark, store_path).read().select(*SCHEMAS["usage_events"])
    if batch_max_ids := [int(name) for name in landing_dir.names() if name.isdigit()]:
        events = events.filter(F.col("event_id") > max(batch_max_ids))
    count, max_event_id = events.agg(F.count("*"), F.max("event_id")).first()
    if count:
        # Spark readers ignore names that start with an underscore.
        staging_dir = landing_dir / f"_draft-{uuid.uuid4().hex}"
        events.write.parquet(staging_dir.path)
        staging_dir.move_to(landing_dir / str(max_event_id))
    return count
