"""Partition documents with similar metadata into size-balanced shards, one per leaf of a k-d tree."""

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import uniform, utf8_bytes
from turnmeter.llm.kd_tree import KdTree, build_kd_tree
from turnmeter.operators.ordered import with_ordered_scans, sum_before
from turnmeter.operators.reuse import with_pushdown_barrier, staged

# Shards are split into chunks for slot numbering. These set the minimum total count and approximate maximum size.
_MIN_CHUNKS = 4096
_CHUNK_BYTES = 32 * 2**20
_MAX_COORDINATE = 1e300
# Above this count, rows with the same group and id are salted across tasks regardless of their size.
_MAX_UNSALTED_DUPLICATES = 2**16


@dataclass(frozen=True)
class ShardLayout:
    """Column expressions for a row's size in bytes, numeric metadata, grouping key and id.

    A size that is null or below 1 is treated as 1, and a null or NaN coordinate as 0.
    """

    size: Column
    dimensions: Sequence[Column]
    group: Column
    row_id: Column

    @property
    def weight(self) -> Column:
        return F.greatest(self.size.cast("bigint"), F.lit(1))

    @property
    def point(self) -> Column:
        coordinates = (
            F.nanvl(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))
            for value in self.dimensions
        )
        clamped = (
            F.greatest(F.least(x, F.lit(_MAX_COORDINATE)), F.lit(-_MAX_COORDINATE))
            for x in coordinates
        )
        return F.array(*clamped, uniform(self.group), uniform(self.row_id))


@dataclass(frozen=True)
class ShardPlan:
    layout: ShardLayout
    tree: KdTree
    total_bytes: int
    numbers_repeats: bool


def category(name: str) -> Column:
    """Build a dimension from a categorical column, such as language or source. Equal values share a coordinate."""
    return uniform(name)


def text_layout(
    text: str = "text", id_column: str = "doc_id", categories: Sequence[str] = ()
) -> ShardLayout:
    """Build a layout that clusters documents by length, line count and ``categories``, grouping identical texts.

    The size is the text's length in UTF-8 bytes plus one for a separator. Null text is treated as empty.
    """
    text_bytes = utf8_bytes(F.col(text))
    newline_count = F.regexp_count(text, F.lit("\n"))
    dimensions = [
        F.log1p(F.octet_length(text_bytes)),
        F.log1p(newline_count),
        *map(category, categories),
    ]
    return ShardLayout(
        F.octet_length(text_bytes) + 1, dimensions, text_bytes, F.col(id_column)
    )


def plan_shards(
    df: DataFrame,
    layout: ShardLayout,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> ShardPlan:
    """Plan a split into shards of about ``target_bytes``, or into a fixed number of ``shards``.

    Each shard deviates from the mean size by at most the largest row's size. A group stays in one shard unless that
    would break this bound, as heavy duplication would. If those duplicates also share an id, or have none, they are
    salted with a row number, which costs an extra shuffle. Small inputs may leave some shards empty.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    with staged(
        df.select(layout.point.alias("point"), layout.weight.alias("weight"))
    ) as points:
        total_bytes, max_row_bytes = (
            value or 0 for value in points.agg(F.sum("weight"), F.max("weight")).first()
        )
        num_shards = (
            max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
        )
        needs_salting = _has_hot_point(points, max_row_bytes)
        with (
            staged(_salt_duplicate_points(points))
            if needs_salting
            else nullcontext(points)
        ) as splittable_points:
            tree = build_kd_tree(
                splittable_points,
                len(layout.dimensions),
                num_shards,
                slack=max_row_bytes / 2,
            )
    return ShardPlan(layout, tree, total_bytes, numbers_repeats=needs_salting)


def assign_shards(
    df: DataFrame, plan: ShardPlan, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Select ``columns`` and add each row's ``shard``, 0-based ``slot`` and starting byte ``offset``.

    Only the selected columns are shuffled, and any named like an added column are replaced. Row order within a
    shard is pseudorandom but deterministic across runs. Duplicate rows each get their own slot.
    """
    layout, num_shards = plan.layout, plan.tree.leaves
    chunks_per_shard = math.ceil(
        max(_MIN_CHUNKS, plan.total_bytes / _CHUNK_BYTES) / num_shards
    )
    packed = df.select(F.struct(*columns), layout.weight, layout.point).toDF(
        "row", "weight", "point"
    )
    points = with_pushdown_barrier(packed, "point", F.col("point"))
    splittable_points = (
        _salt_duplicate_points(points) if plan.numbers_repeats else points
    )
    assigned = with_pushdown_barrier(
        splittable_points, "shard", plan.tree.leaf_of(F.col("point"))
    )
    with_sort_key = assigned.select(
        "row", "weight", "shard", uniform("point").alias("draw")
    )
    prefix_sums = {"slot": sum_before(F.lit(1)), "offset": sum_before(F.col("weight"))}
    numbered = with_ordered_scans(
        with_sort_key,
        ["shard"],
        F.floor(F.col("draw") * chunks_per_shard),
        ["draw"],
        **prefix_sums,
    )
    row = F.col("row")
    for name in ("shard", *prefix_sums):
        row = row.withField(name, F.col(name))
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(df: DataFrame, plan: ShardPlan, path: str) -> None:
    """Write the rows as Parquet to a new directory, with one file per shard, sorted by slot."""
    sharded = assign_shards(df, plan).repartitionById(plan.tree.leaves, "shard")
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _has_hot_point(points: DataFrame, max_row_bytes: int) -> bool:
    """Return whether the rows at any single point would skew a shard or overload a task."""
    totals = points.groupBy(F.xxhash64("point")).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("rows")
    )
    return not totals.filter(
        f"weight > {max_row_bytes} or rows > {_MAX_UNSALTED_DUPLICATES}"
    ).isEmpty()


def _salt_duplicate_points(points: DataFrame) -> DataFrame:
    """Number rows with the same ``point`` and ``weight``, and derive the last coordinate from that row number.

    Duplicates from each input partition are numbered in a separate chunk. Partitioning affects which row gets
    which number, but never the resulting set of points.
    """
    content_hash = F.xxhash64(F.struct(*points.columns).cast("string"))
    keyed = points.withColumns(
        {"tie": F.xxhash64("point", "weight"), "content": content_hash}
    )
    numbered = with_ordered_scans(
        keyed, ["tie"], F.spark_partition_id(), ["content"], repeat=sum_before(F.lit(1))
    )
    salted_point = F.array_append(
        F.slice("point", 1, F.size("point") - 1), uniform("tie", "repeat")
    )
    return numbered.withColumn("point", salted_point).select(*points.columns)
