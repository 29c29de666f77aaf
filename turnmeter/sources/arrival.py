"""Split an archived feed into incremental loads in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.functions.times import MICROSECOND, since_epoch

DEFAULT_LOADS = 3


def arrival_load_filters(df: DataFrame, num_loads: int = DEFAULT_LOADS) -> list[Column]:
    """Return ordered predicates that split a feed into roughly equal loads; each row matches exactly one.

    Transcript lines are ordered by ``landed_at``, and all other feeds by the ID in their first column.
    """
    has_landed_at = "landed_at" in df.columns
    arrival_key = (
        since_epoch(F.col("landed_at"), MICROSECOND)
        if has_landed_at
        else F.col(df.columns[0])
    )
    quantiles = [i / num_loads for i in range(1, num_loads)]
    boundaries = (
        quantiles
        and df.agg(F.percentile_approx(arrival_key, quantiles, 100)).first()[0]
    )
    if not boundaries:
        return [F.lit(True)]
    range_filters = [
        (arrival_key > low) & (arrival_key <= high)
        for low, high in pairwise(boundaries)
    ]
    return [arrival_key <= boundaries[0], *range_filters, arrival_key > boundaries[-1]]
