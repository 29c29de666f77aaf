"""Top-N selection and global row numbering."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.operators.reuse import cached


def top_n(
    rows: DataFrame,
    limit: int,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, globally or per group. Only the global result is sorted."""
    if not partition_by:
        return rows.orderBy(*order).limit(limit)
    return top_n_with_rank(rows, limit, order, partition_by).drop("place")


def top_n_with_rank(
    rows: DataFrame, limit: int, order: Sequence[Column], partition_by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the row number filter before the shuffle, so each task emits at most
    ``limit`` rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= limit)


@contextmanager
def numbered(
    rows: DataFrame, name: str, order: Sequence[Column | str], start: int = 0
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the sorted rows, numbered consecutively from ``start``, and the total row count.

    Each range partition is sorted and counted independently, and only the counts are collected.
    The numbering is deterministic if ``order`` has no ties.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
    )
    with cached(indexed_df):
        offsets, total_rows = [0] * num_partitions, 0
        for partition_id, min_id, row_count in sorted(
            indexed_df.groupBy("_range").agg(F.min(name), F.count("*")).collect()
        ):
            offsets[partition_id] = start + total_rows - min_id
            total_rows += row_count
        offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
        yield indexed_df.withColumn(name, F.col(name) + offset).drop(
            "_range"
        ), total_rows
