"""Skew-resistant window scans over the preceding or following rows of each key.

A window partitioned by session or file sends all rows of a hot key to a single task. Here each key is
split into ordered chunks, such as 15-minute buckets or line ranges. Windows run within each chunk,
and a second window over one summary row per chunk propagates results across chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import coalesce_zero
from turnmeter.functions.times import time_bucket
from turnmeter.operators.partitioning import fits_one_task
from turnmeter.operators.reuse import shuffled_once

# At this width, a year of data yields up to 35,040 chunks per key.
TIME_CHUNK = timedelta(minutes=15)
# Number of split points, sampled uniformly from the whole input, used to subdivide time chunks.
CUT_POINTS = 1024


@dataclass(frozen=True)
class Scan:
    """An associative aggregation over the rows preceding or following the current row."""

    value: Column
    # Window aggregate, applied to both row values and chunk summaries.
    fold: Callable[[Column], Column]
    # Aggregate that computes a chunk's summary from its values and their sort keys.
    summarise: Callable[[Column, Column], Column]
    # Combines the within-chunk result with the result carried over from other chunks.
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, column: str, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.fold(F.col(column)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the nearest non-null value before the current row."""
    return Scan(
        value,
        _last_non_null,
        lambda v, pos: F.max_by(v, F.when(v.isNotNull(), pos)),
        F.coalesce,
    )


def next_non_null(value: Column) -> Scan:
    """Build a scan for the nearest non-null value after the current row."""
    return Scan(
        value,
        _last_non_null,
        lambda v, pos: F.min_by(v, F.when(v.isNotNull(), pos)),
        F.coalesce,
        looks_ahead=True,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the running sum of preceding rows, which is 0 for the first row."""
    return Scan(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda local, carry: coalesce_zero(local) + coalesce_zero(carry),
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the running maximum of preceding rows."""
    return Scan(value, F.max, lambda v, _: F.max(v), F.greatest)


def time_chunk(time_col: str) -> Column:
    """Return the chunk ID for rows ordered by ``time_col``."""
    return time_bucket(F.col(time_col), TIME_CHUNK)


def with_ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    order: Sequence[str],
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed per key over rows sorted by ``chunk_id``, then ``order``.

    The input is computed and shuffled once, with all its columns. As in a join, rows with a null
    key are dropped.
    """
    chunk_keys = [*keys, "_chunk"]
    value_cols = {f"_value_{name}": scan.value for name, scan in scans.items()}
    chunked_df = shuffled_once(
        df.withColumns({"_chunk": chunk_id, **value_cols}), chunk_keys
    )

    summary_df = chunked_df.groupBy(*chunk_keys).agg(
        *(
            scan.summarise(F.col(f"_value_{name}"), F.struct(*order)).alias(name)
            for name, scan in scans.items()
        )
    )
    carry_cols = {
        f"_far_{name}": scan.over(name, keys, ["_chunk"])
        for name, scan in scans.items()
    }
    carry_df = (
        summary_df.withColumns(carry_cols)
        .select(*chunk_keys, *carry_cols)
        .dropna(how="all", subset=list(carry_cols))
    )

    local_cols = {
        name: scan.over(f"_value_{name}", chunk_keys, order)
        for name, scan in scans.items()
    }
    merged_cols = [
        scan.merge(F.col(name), F.col(f"_far_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return (
        chunked_df.withColumns(local_cols)
        .join(carry_df, chunk_keys, "left")
        .select(*df.columns, *merged_cols)
    )


def with_time_ordered_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Apply ``with_ordered_scans`` for an ``order`` whose first column is a timestamp.

    Time chunks distribute a key that is active for weeks, but not a burst of duplicates at one timestamp.
    Large inputs are therefore read once more to sample split points by hash, which mostly land in dense
    ranges. Split points affect only partitioning, never the result.
    """
    slot = time_chunk(order[0])
    if fits_one_task(df):
        return with_ordered_scans(df, keys, slot, order, **scans)
    slotted_df = df.withColumns({"_slot": slot, "_at": F.struct(*order)})
    sample_df = (
        slotted_df.select(*keys, "_slot", "_at")
        .orderBy(F.xxhash64(*keys, "_at"), *keys, "_at")
        .limit(CUT_POINTS)
    )
    split_points_df = sample_df.groupBy(*keys, "_slot").agg(
        F.sort_array(F.collect_list("_at")).alias("_cuts")
    )
    joined_df = slotted_df.join(F.broadcast(split_points_df), [*keys, "_slot"], "left")
    split_df = joined_df.select(
        *df.columns, _bisect_right("_cuts", "_at").alias("_part")
    )
    return with_ordered_scans(
        split_df, keys, slot * (CUT_POINTS + 1) + F.col("_part"), order, **scans
    ).drop("_part")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Column ``name`` holds a struct of the remaining right columns, or null if there is no match. Those
    columns also break timestamp ties. Both sides are sorted together, so the work stays linear
    regardless of the number of right rows per key.
    """
    payload_cols = [
        column for column in right_df.columns if column not in (*keys, time_col)
    ]
    # Right rows have a null hash, so they sort before left rows with the same timestamp.
    union_df = left_df.withColumn("_hash", F.xxhash64(*left_df.columns)).unionByName(
        right_df.select(*keys, time_col, F.struct(*payload_cols).alias("_mark")),
        allowMissingColumns=True,
    )
    scanned_df = with_time_ordered_scans(
        union_df,
        keys,
        [time_col, "_hash", "_mark"],
        **{name: previous_non_null(F.col("_mark"))},
    )
    return scanned_df.filter(F.col("_mark").isNull()).select(*left_df.columns, name)


def _bisect_right(splits_col: str, position: str) -> Column:
    """Count the sorted split points at or before ``position`` using binary search."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(CUT_POINTS.bit_length()))
    )
    step_sql = f"(found, step) -> if(get({splits_col}, found + step - 1) <= {position}, found + step, found)"
    return F.expr(
        f"if({splits_col} is null, 0, aggregate(array({steps}), 0, {step_sql}))"
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
