"""Approximate daily latency percentiles per model, computed from a compact histogram stored with them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.functions.measures import sum_columns
from turnmeter.functions.times import day_of
from turnmeter.operators.percentiles import percentile_position
from turnmeter.plans.latency import LATENCY_PERCENTS, turns_with_latency
from turnmeter.sources.tables import stream_landed
from turnmeter.storage.table import Progress, Table
from turnmeter.streaming.sinks import for_each_batch

# Values are truncated to this many leading bits. The relative error is under 0.8%, and a histogram has
# at most 128 bins per power of two: about 2,600 for all latencies up to a day.
SIGNIFICANT_BITS = 8

_KEY_SCHEMA = {"event_day": "date", "model": "string"}


def latency_table(spark: SparkSession, path: str) -> Table:
    metric_schema = dict.fromkeys(("turns", *LATENCY_PERCENTS, "max_ms"), "bigint")
    schema = {
        **_KEY_SCHEMA,
        **metric_schema,
        "histogram": "array<struct<bin:bigint,turns:bigint>>",
    }
    return Table(spark, path, schema, keys=list(_KEY_SCHEMA))


def track_latency(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    *,
    every: str | None = None
) -> StreamingQuery:
    """Incrementally update the percentiles. Bin counts are additive, so batch boundaries do not affect results."""
    table = latency_table(spark, path)

    def process_batch(turns: DataFrame, progress: Progress) -> None:
        snapshot = table.snapshot()
        if not snapshot.has_reached(progress):
            existing_bins = snapshot.read().select(
                *_KEY_SCHEMA,
                "max_ms",
                F.inline("histogram"),
                F.lit(False).alias("is_new")
            )
            snapshot.add(
                _merge_updated_histograms(existing_bins.unionByName(turns)), progress
            )

    binned_turns = turns_with_latency(
        stream_landed(spark, landing, "usage_events", any_order=True)
    ).select(
        day_of().alias("event_day"),
        "model",
        F.col("latency_ms").alias("max_ms"),
        _bin_lower_bound(F.col("latency_ms")).alias("bin"),
        F.lit(1).alias("turns"),
        F.lit(True).alias("is_new"),
    )
    return for_each_batch(binned_turns, process_batch, checkpoint, every)


def _bin_lower_bound(value: Column) -> Column:
    dropped_bits = F.greatest(
        F.floor(F.log2(F.abs(value.cast("double")))) + 1 - SIGNIFICANT_BITS, F.lit(0)
    )
    return value - F.pmod(value, F.pow(2, dropped_bits).cast("bigint"))


def _merge_updated_histograms(bin_counts: DataFrame) -> DataFrame:
    """Return the merged histogram and latency metrics for each day and model that has new data."""
    key_window = Window.partitionBy(*_KEY_SCHEMA)
    aggs = [
        *sum_columns("turns"),
        F.max("max_ms").alias("max_ms"),
        F.bool_or("is_new").alias("is_new"),
    ]
    percentiles = [
        F.min(
            F.when(
                F.col("so_far") > percentile_position(percent, F.col("all_turns")),
                F.col("bin"),
            )
        ).alias(name)
        for name, percent in LATENCY_PERCENTS.items()
    ]
    return (
        bin_counts.groupBy(*_KEY_SCHEMA, "bin")
        .agg(*aggs)
        .withColumn("so_far", F.sum("turns").over(key_window.orderBy("bin")))
        .withColumn("all_turns", F.sum("turns").over(key_window))
        .groupBy(*_KEY_SCHEMA)
        .agg(
            *aggs,
            *percentiles,
            F.sort_array(F.collect_list(F.struct("bin", "turns"))).alias("histogram")
        )
        .filter("is_new")
    )
