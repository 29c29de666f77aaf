"""A weight-balanced k-d tree, built one level at a time.

Each node is split at the exact weighted median of the dimension with the widest range, normalized by the
global range. The median is found without sorting: a weighted histogram locates the bin that contains it,
and the next pass refines only that bin. Each pass handles all nodes of a level, shuffles only the
histograms, and collects one row per node.

A point is an array of coordinates followed by two tie-breakers in [0, 1): one for its group and
one for its row.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal
from turnmeter.operators.reuse import with_pushdown_barrier

# The tree is embedded in the query plan, at about 100 bytes per leaf.
MAX_LEAVES = 2**18
HISTOGRAM_BINS = 1024

_NODES_SCHEMA = "array<struct<number: int, first_leaf: int, axis: int, cut: array<double>, left: int>>"
_SEARCHES_SCHEMA = "array<struct<axis: int, part: int, wanted: double, low: array<double>, high: array<double>>>"
_ROW_PART = 2


@dataclass
class Node:
    """A tree node. Points whose key along ``axis`` is below ``cut`` go to child ``left``, the rest to ``left + 1``."""

    number: int
    first_leaf: int
    leaves: int
    axis: int | None = None
    cut: list[float] | None = None
    left: int | None = None


@dataclass(frozen=True)
class KdTree:
    nodes: list[Node]

    @property
    def leaves(self) -> int:
        return self.nodes[0].leaves

    def leaf_of(self, point: Column) -> Column:
        """Return the zero-based leaf index of any point, including points not used to build the tree."""
        return self.node_of(point)["first_leaf"]

    def node_of(self, point: Column) -> Column:
        nodes = nested_literal([asdict(node) for node in self.nodes], _NODES_SCHEMA)

        def descend(node: Column, _: Column) -> Column:
            child = node["left"] + (_key(point, node["axis"]) >= node["cut"]).cast(
                "int"
            )
            return F.when(node["left"].isNull(), node).otherwise(nodes[child])

        return F.aggregate(
            F.array_repeat(F.lit(0), (self.leaves - 1).bit_length()), nodes[0], descend
        )


@dataclass(frozen=True)
class _MedianSearch:
    """Search state: keys in [``low``, ``high``] have total ``weight``, of which ``wanted`` belongs left of the split."""

    axis: int
    wanted: float
    weight: int
    low: list[float]
    high: list[float]

    @property
    def part(self) -> int | None:
        """Index of the first key component where the bounds differ, or None if they are equal."""
        return next(
            (
                i
                for i, (low, high) in enumerate(zip(self.low, self.high))
                if low != high
            ),
            None,
        )

    def cut(self, slack: float) -> list[float] | None:
        """Return a split key at either end of this range, or None if the range needs further refinement.

        The split may deviate from the target weight by up to ``slack`` to keep a group intact.
        """
        imbalance = min(self.wanted, self.weight - self.wanted)
        if self.part is not None and imbalance > (
            slack if self.part == _ROW_PART else 0
        ):
            return None
        return (
            self.low
            if imbalance == self.wanted
            else [*self.high[:-1], math.nextafter(self.high[-1], math.inf)]
        )


def build_kd_tree(
    points: DataFrame, num_dimensions: int, num_leaves: int, slack: float
) -> KdTree:
    """Build a tree from a materialized DataFrame of ``point`` and positive ``weight``.

    Nodes with an odd leaf count are split unevenly. A group is split only if keeping it intact would
    deviate from the median by more than ``slack``.
    """
    if not 1 <= num_leaves <= MAX_LEAVES:
        raise ValueError(
            f"there must be from 1 to {MAX_LEAVES} leaves, not {num_leaves}"
        )
    tree, global_widths = KdTree([Node(0, 0, num_leaves)]), None
    for _ in range((num_leaves - 1).bit_length()):
        assigned_points = with_pushdown_barrier(
            points, "node", tree.node_of(F.col("point"))["number"]
        )
        searches = {}
        for bbox in (
            assigned_points.groupBy("node")
            .agg(*_weight_and_bounds_aggs("point", num_dimensions + 2))
            .collect()
        ):
            widths = [high - low for low, high in zip(bbox.low, bbox.high)]
            global_widths = global_widths or [width or 1 for width in widths]
            if (node := tree.nodes[bbox.node]).leaves > 1:
                axis = max(
                    range(num_dimensions),
                    key=lambda axis: widths[axis] / global_widths[axis],
                )
                low, high = (
                    [corner[axis], *corner[-2:]] for corner in (bbox.low, bbox.high)
                )
                searches[bbox.node] = _MedianSearch(
                    axis,
                    bbox.weight * (node.leaves // 2) / node.leaves,
                    bbox.weight,
                    low,
                    high,
                )
        while pending := {
            node_id: search
            for node_id, search in searches.items()
            if search.cut(slack) is None
        }:
            for median_bin in _find_median_bins(assigned_points, pending):
                searches[median_bin.node] = _MedianSearch(
                    searches[median_bin.node].axis, *median_bin[1:]
                )
        for node_id, search in sorted(searches.items()):
            _split_node(tree, tree.nodes[node_id], search.axis, search.cut(slack))
    return tree


def _split_node(tree: KdTree, node: Node, axis: int, split_key: list[float]) -> None:
    node.axis, node.cut, node.left, left_leaves = (
        axis,
        split_key,
        len(tree.nodes),
        node.leaves // 2,
    )
    tree.nodes.append(Node(node.left, node.first_leaf, left_leaves))
    tree.nodes.append(
        Node(node.left + 1, node.first_leaf + left_leaves, node.leaves - left_leaves)
    )


def _find_median_bins(
    assigned_points: DataFrame, searches: dict[int, _MedianSearch]
) -> list[Row]:
    """Return the histogram bin containing each node's median, with its remaining target weight, total weight and bounds."""
    searches_by_node = [None] * (max(searches) + 1)
    for node_id, search in searches.items():
        searches_by_node[node_id] = {**asdict(search), "part": search.part}
    search = F.get(nested_literal(searches_by_node, _SEARCHES_SCHEMA), "node")
    key = F.col("key")
    keyed = assigned_points.withColumn("search", search).withColumn(
        "key", _key(F.col("point"), F.col("search.axis"))
    )
    low, high, value = (
        F.col(name)[F.col("search.part")]
        for name in ("search.low", "search.high", "key")
    )
    bins = (
        keyed.filter(key.between(F.col("search.low"), F.col("search.high")))
        .groupBy(
            "node", F.floor((value - low) / (high - low) * HISTOGRAM_BINS).alias("bin")
        )
        .agg(*_weight_and_bounds_aggs("key", 3))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("weight")
    median_bins = bins.withColumn("wanted", search["wanted"] - preceding_weight).filter(
        "wanted > 0 and wanted <= weight"
    )
    return median_bins.select("node", "wanted", "weight", "low", "high").collect()


def _weight_and_bounds_aggs(column: str, num_components: int) -> list[Column]:
    low, high = (
        F.array(*(agg_fn(F.col(column)[i]) for i in range(num_components)))
        for agg_fn in (F.min, F.max)
    )
    return [F.sum("weight").alias("weight"), low.alias("low"), high.alias("high")]


def _key(point: Column, axis: Column) -> Column:
    return F.array(point[axis], F.element_at(point, -2), F.element_at(point, -1))
