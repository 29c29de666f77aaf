"""Repartitioning helpers based on Spark's size estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Minimum split size: Spark creates at most one file scan task per this many bytes.
_MIN_SPLIT_BYTES = 4 * 2**20
# Amount of compressed text whose parsing cost justifies a separate task.
_TEXT_BYTES_PER_TASK = 2**17
# Amount of compressed Parquet that a single task can comfortably process.
ONE_TASK_BYTES = 64 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file and cache sizes. It is very large if statistics are missing."""
    return int(df._jdf.queryExecution().withCachedData().stats().sizeInBytes())


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for data skew not to matter."""
    return estimated_bytes(df) <= ONE_TASK_BYTES


def repartition_text(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition a text scan if its files are too small to use all available cores.

    Text compresses about tenfold and is slow to parse, so splits by file size are too coarse for
    small inputs. Large inputs are returned unchanged.
    """
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *id_cols)
        if num_partitions >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )


def repartition_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Repartition for a day-partitioned write: one file per day, or several for a large day.

    File creation dominates the cost of small writes, so their days are distributed across all cores.
    """
    if fits_one_task(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, day_column
        )
    return df.hint("rebalance", day_column)
