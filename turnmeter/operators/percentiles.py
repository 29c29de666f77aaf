"""Exact percentiles of integer columns, for groups of any size."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.functions.measures import coalesce_zero

_BAND_BITS = 16


def percentile_position(percent: int, count: Column) -> Column:
    """Return the zero-based index of a percentile among ``count`` sorted values, without interpolation."""
    return F.call_function("div", (count - 1) * percent, F.lit(100))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: Column | None = None,
) -> DataFrame:
    """Compute ``count``, ``sum``, ``max`` and one column per percentile for each group with a non-null value.

    Values are pre-aggregated into frequencies before the first shuffle. Counts per band of 65,536
    values then identify the bands containing the requested positions, and only those bands are
    sorted, each independently. Each row counts as ``weight`` observations.
    """
    row_weight = F.lit(1) if weight is None else weight
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(row_weight).alias("_times"))
        .select(
            # Non-nullable join keys avoid an inferred null filter, so both uses of the counts share one scan.
            F.struct(*keys).alias("_group"),
            coalesce_zero(F.shiftright(value_col, _BAND_BITS)).alias("_band"),
            F.col(value_col).alias("_value"),
            "_times",
        )
    )
    positions = {
        name: percentile_position(percent, F.col("count"))
        for name, percent in percentiles.items()
    }
    contains_percentile = reduce(
        operator.or_,
        (
            pos.between(F.col("_start"), F.col("_start") + F.col("_size") - 1)
            for pos in positions.values()
        ),
    )
    band_window = Window.partitionBy("_group", "_band").orderBy("_value")
    return (
        counts_df.join(
            _band_offsets(counts_df).filter(contains_percentile), ["_group", "_band"]
        )
        .withColumn("_end", F.col("_start") + F.sum("_times").over(band_window))
        .groupBy("_group", "count", "sum", "max")
        .agg(
            *(
                F.min(F.when(F.col("_end") > pos, F.col("_value"))).alias(name)
                for name, pos in positions.items()
            )
        )
        .select("_group.*", "count", "sum", "max", *percentiles)
    )


def _band_offsets(counts_df: DataFrame) -> DataFrame:
    """Return each band's start offset and size, along with its group's totals."""
    group_window = Window.partitionBy("_group")
    bands_df = counts_df.groupBy("_group", "_band").agg(
        F.sum("_times").alias("_size"),
        F.sum(F.col("_value") * F.col("_times")).alias("_sum"),
        F.max("_value").alias("_max"),
    )
    return bands_df.select(
        "_group",
        "_band",
        "_size",
        (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
            "_start"
        ),
        F.sum("_size").over(group_window).alias("count"),
        F.sum("_sum").over(group_window).alias("sum"),
        F.max("_max").over(group_window).alias("max"),
    )
