"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of iterations is logarithmic in the length of the longest chain.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.operators.joins import salted_lookup_join
from turnmeter.operators.reuse import iterate_until_converged, materialize

# A node with more edges than this is salted across several tasks.
EDGES_PER_TASK = 100_000


def with_component_totals(
    nodes: DataFrame, key: str, edges: DataFrame, label: str, totals: Sequence[Column]
) -> DataFrame:
    """Label each node with the smallest ``key`` in its component, and add per-component aggregates.

    ``edges`` has two columns of node keys. An isolated node forms its own component.
    """
    roots = component_roots(edges).toDF(key, label)
    members = materialize(
        nodes.join(roots, key, "left").withColumn(label, F.coalesce(label, key))
    )
    return salted_lookup_join(
        members, members.groupBy(label).agg(*totals), label, spread_by=key
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest node in its component."""

    def star_step(current_edges: DataFrame) -> DataFrame | None:
        converged, max_degree = _convergence_stats(current_edges)
        salts = math.ceil(max_degree / EDGES_PER_TASK)
        return (
            None
            if converged
            else _simplify_edges(_small_star(_large_star(current_edges, salts), salts))
        )

    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return iterate_until_converged(_simplify_edges(oriented_edges), star_step).toDF(
        "node", "root"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _convergence_stats(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every component is a star rooted at its smallest node, and the maximum degree."""
    degrees = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_lesser"),
        )
    )
    num_unconverged, max_degree = degrees.agg(
        F.count_if(F.col("has_lesser") & (F.col("degree") > 1)), F.max("degree")
    ).first()
    return num_unconverged == 0, max_degree or 0


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias("_node")).agg(F.min("low")).toDF(key, "least")
    )


def _large_star(edges: DataFrame, salts: int) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it is smaller."""
    joined = salted_lookup_join(
        edges, _min_neighbours(edges, "low"), "low", "high", salts
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, salts: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_lookup_join(
        edges, _min_neighbours(edges, "high"), "high", "low", salts
    )
    high_endpoint = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high_endpoint.alias("high"), F.col("least").alias("low"))
