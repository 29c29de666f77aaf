"""Per-key throttling: after a row is accepted, further rows are suppressed for a fixed pause.

A row at least one pause after the previous row is always accepted, and suppresses all rows within the
next pause. This splits each key into independent runs and resolves most rows in the JVM.

In the rest of a longer run, each decision depends on the previous one, but no single task should process
the whole run, so it is split into blocks. Only a block's earliest rows can be its first accepted row. For
each such candidate, the block independently computes when its final pause would end. The candidates form
a much smaller instance of the same problem, solved recursively to find each block's first accepted row.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.times import MICROSECOND, from_epoch, since_epoch
from turnmeter.operators.reuse import materialize

# Block width, measured in pauses at the first level and in lower-level blocks at each level above it.
_FAN_IN = 30
_BLOCK_KEYS = ["key", "run", "block"]


def throttle(df: DataFrame, key_col: str, time_col: str, pause: timedelta) -> DataFrame:
    """Return the (``key_col``, ``time_col``) pairs accepted by the throttle.

    Each key's first timestamp is accepted, then each one at least ``pause`` after the last accepted.
    """
    if pause <= timedelta(0):
        raise ValueError(f"pause must be positive, not {pause}")
    pause_us = pause // MICROSECOND
    start_us = since_epoch(F.col(time_col), MICROSECOND)
    timestamps_df = df.select(
        F.col(key_col), start_us, start_us - F.pmod(start_us, F.lit(pause_us))
    ).toDF("key", "start", "slot")
    slots_df = materialize(_slots_in_runs(timestamps_df, pause_us))
    accepted_df = slots_df.filter("first = run").select(
        "key", F.col("first").alias("start")
    )
    unresolved_df = slots_df.filter(F.col("last") >= F.col("run") + pause_us)
    if max_run_us := unresolved_df.agg(F.max(F.col("last") - F.col("run"))).first()[0]:
        remaining_df = timestamps_df.join(unresolved_df, ["key", "slot"]).filter(
            F.col("start") >= F.col("run") + pause_us
        )
        attempts_df = materialize(remaining_df.select("key", "run", "start").distinct())
        attempts_df = attempts_df.withColumn("reopens", F.col("start") + pause_us)
        accepted_df = accepted_df.union(
            _accepted_attempts(
                attempts_df, pause_us, pause_us * _FAN_IN, max_run_us
            ).select("key", "start")
        )
    return accepted_df.select(
        F.col("key").alias(key_col),
        from_epoch(F.col("start"), MICROSECOND).alias(time_col),
    )


def _slots_in_runs(timestamps_df: DataFrame, pause_us: int) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp of each pause-wide slot, and the start time of its ``run``."""
    slots_df = timestamps_df.groupBy("key", "slot").agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    key_window = Window.partitionBy("key").orderBy("slot")
    is_run_start = F.coalesce(
        F.col("first") - F.lag("last").over(key_window) >= pause_us, F.lit(True)
    )
    return slots_df.withColumn(
        "run", F.max(F.when(is_run_start, F.col("first"))).over(key_window)
    )


def _accepted_attempts(
    attempts_df: DataFrame, pause_us: int, block_width_us: int, max_run_us: int
) -> DataFrame:
    """Return the accepted attempts, each of which suppresses others from its ``start`` until ``reopens``."""
    block_start = F.col("start") - (F.col("start") - F.col("run")) % block_width_us
    blocks_df = attempts_df.withColumn("block", block_start)
    if block_width_us <= max_run_us:
        entry_attempts_df = _accepted_attempts(
            _block_transitions(blocks_df, pause_us),
            pause_us,
            block_width_us * _FAN_IN,
            max_run_us,
        )
        first_accepted_df = entry_attempts_df.select(
            "key", "run", block_start.alias("block"), F.col("start").alias("first")
        )
        blocks_df = (
            blocks_df.join(first_accepted_df, _BLOCK_KEYS)
            .filter("start >= first")
            .drop("first")
        )

    def throttle_block(block: pa.Table) -> pa.Table:
        """Select the block's accepted attempts. The loop runs at most once per pause the block spans."""
        block = block.sort_by("start")
        next_indices = np.searchsorted(block["start"], block["reopens"])
        accepted_indices = [0]
        while next_indices[accepted_indices[-1]] < len(block):
            accepted_indices.append(next_indices[accepted_indices[-1]])
        return block.take(accepted_indices)

    return blocks_df.groupBy(*_BLOCK_KEYS).applyInArrow(
        throttle_block, blocks_df.schema
    )


def _block_transitions(blocks_df: DataFrame, pause_us: int) -> DataFrame:
    """Return the candidates for each block's first accepted attempt.

    Each candidate's ``reopens`` is replaced with that of the last attempt the block would then accept.
    """

    def compute_transitions(block: pa.Table) -> pa.Table:
        block = block.sort_by("start")
        next_indices = np.searchsorted(block["start"], block["reopens"])
        last_indices = np.where(
            next_indices < len(block), next_indices, np.arange(len(block))
        )
        for _ in range(_FAN_IN.bit_length()):
            last_indices = last_indices[last_indices]
        # An earlier block can only suppress attempts within one pause of this block's start.
        num_candidates = (
            np.searchsorted(block["start"], block["block"][0].as_py() + pause_us) + 1
        )
        reopen_times = block["reopens"].take(last_indices[:num_candidates])
        return block[:num_candidates].set_column(
            block.column_names.index("reopens"), block.field("reopens"), reopen_times
        )

    return blocks_df.groupBy(*_BLOCK_KEYS).applyInArrow(
        compute_transitions, blocks_df.schema
    )
