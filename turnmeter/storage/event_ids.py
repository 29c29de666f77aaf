"""Assign IDs to a load's new events and partition them for writing in a single shuffle.

Each day gets an ID range and one shard ("lane") per output file. Each shard numbers its rows with
every n-th ID in the range, so tasks need no coordination. IDs increase across loads and may
have gaps. Assignment is deterministic.
"""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About 128 MB of Parquet.
ROWS_PER_FILE = 3_000_000

# Reports break timestamp ties by ID, so events with the same session and timestamp go to the same shard to
# preserve their order. This applies only to nearby records in a feed, so a skewed timestamp can still be split.
_LANE_EXPR = "pmod(xxhash64(session_id, ts, origin, origin_no div 4096), _day.lanes)"
_DAY_PLAN_SCHEMA = "struct<first_id: bigint, lanes: bigint, first_task: bigint>"


def with_event_ids(
    events: DataFrame,
    counts_by_day: Mapping[date, int],
    order: Sequence[str],
    last_id: int,
) -> tuple[DataFrame, int]:
    """Return the events with an ``event_id`` greater than ``last_id``, and the highest reserved ID.

    ``counts_by_day`` must give an upper bound on the event count for every ``event_day``.
    """
    total_rows = sum(counts_by_day.values())
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(len(counts_by_day), parallelism), math.ceil(total_rows / ROWS_PER_FILE)
    )
    day_plans, row_offset = {}, 0
    for day, count in sorted(counts_by_day.items()):
        num_shards = math.ceil(count / ROWS_PER_FILE)
        day_plans[day.isoformat()] = {
            "first_id": last_id + 1,
            "lanes": num_shards,
            "first_task": row_offset * num_partitions // total_rows,
        }
        last_id += count * num_shards
        row_offset += count

    plan_lookup = F.from_json(
        F.lit(json.dumps(day_plans)), f"map<string, {_DAY_PLAN_SCHEMA}>"
    )
    events_with_ids = (
        events.withColumn("_day", plan_lookup[F.col("event_day").cast("string")])
        .selectExpr(
            "*", f"{_LANE_EXPR} as _lane", "int(_day.first_task + _lane) as _task"
        )
        .repartitionById(num_partitions, "_task")
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy("event_day", "_task").orderBy(*order)
            ),
        )
        .withColumn(
            "event_id", F.expr("_day.first_id + (_place - 1) * _day.lanes + _lane")
        )
    )
    return events_with_ids.select("event_id", *events.columns), last_id
