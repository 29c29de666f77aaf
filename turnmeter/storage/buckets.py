"""Sort Parquet files by key hash so that selective key lookups can skip most row groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from turnmeter.operators.joins import is_broadcastable, prefilter_by_keys

NUM_BUCKETS = 2**20
# Row groups are the unit of data skipping.
ROW_GROUP_BYTES = 2**20
# Above this many buckets per batch, pruning would skip little, so the scan is filtered by key hash only.
MAX_LISTED_BUCKETS = 10_000

_BUCKET_COLUMN = "key_bucket"
BUCKET_SCHEMA = {_BUCKET_COLUMN: "int"}


def writer(df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
    sorted_df = df.withColumn(_BUCKET_COLUMN, _bucket_id(keys)).sortWithinPartitions(
        _BUCKET_COLUMN
    )
    # Min/max statistics prune row groups for short bucket lists; Bloom filters handle long ones.
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        f"parquet.bloom.filter.enabled#{_BUCKET_COLUMN}": True,
        f"parquet.bloom.filter.expected.ndv#{_BUCKET_COLUMN}": ROW_GROUP_BYTES // 64,
        f"parquet.bloom.filter.fpp#{_BUCKET_COLUMN}": 1e-4,
    }
    return sorted_df.write.options(**options)


def prune_by_bucket(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a scan of bucketed files to a superset of the rows whose key occurs in ``batch``."""
    if is_broadcastable(stored):
        return stored
    bucket_ids = [
        bucket
        for (bucket,) in batch.select(_bucket_id(keys))
        .distinct()
        .take(MAX_LISTED_BUCKETS + 1)
    ]
    if len(bucket_ids) <= MAX_LISTED_BUCKETS:
        stored = stored.filter(
            f"{_BUCKET_COLUMN} in ({', '.join(map(str, bucket_ids)) or 'null'})"
        )
    return prefilter_by_keys(stored, batch, keys)


def _bucket_id(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS)).cast("int")
