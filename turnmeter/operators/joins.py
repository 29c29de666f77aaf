"""Joins for skewed keys, and for a small batch against a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.operators.partitioning import estimated_bytes

# Only 8-byte hashes are broadcast, so this many rows take 16 MB regardless of key size.
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 8 * 2**20
DEFAULT_SALTS = 256


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    Pass the table with all its columns, so that its size comes from its files rather than a projection estimate.
    """
    return estimated_bytes(table) <= MAX_BROADCAST_BYTES


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table``, without shuffling it, to a superset of the rows whose key occurs in a materialized ``batch``.

    If the batch's distinct key count is low, a broadcast semi join filters a large table during its scan, so that
    the subsequent exact join shuffles very little data. Otherwise the table is returned unchanged.
    """
    key_hashes = batch.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
    if is_broadcastable(table) or key_hashes.count() > MAX_BROADCAST_KEYS:
        return table
    return table.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key: broadcast if its files are small, else salted."""
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    return salted_lookup_join(df, lookup, key, spread_by)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting each key's rows across up to ``salts`` tasks.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add little overhead.
    """
    if salts <= 1:
        return df.join(lookup, key, "left")
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")
