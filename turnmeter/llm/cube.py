"""Balanced sampling by the cube method (Deville and Tillé, 2004), balancing on total size and unit count.

The flight phase shifts the inclusion probabilities of three undecided units in a direction that preserves both
totals, until one reaches 0 or 1. The sign of the step is drawn so that each probability keeps its expected value.
Blocks of a stratum run in separate tasks and leave at most two undecided units each. These are merged and
processed again until at most two remain per stratum, which the landing phase resolves.
"""

import math
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.operators.reuse import materialize

UNITS_PER_BLOCK = 4096

_NUM_BALANCING_CONSTRAINTS = 2
_ROUNDING_ERROR = 1e-9


def balanced_sample(
    units: DataFrame,
    max_stratum_units: int,
    seed: int,
    block_units: int = UNITS_PER_BLOCK,
) -> DataFrame:
    """Return the units with each inclusion probability (``chance``) resolved to 0 or 1.

    Expects the columns ``stratum``, ``stratum_units`` (the stratum's unit count), ``key``, ``size`` and ``chance``.
    Per stratum, the total sampled size deviates from its expectation by at most half of one unit's size, and the
    unit count by less than two. The sample depends on the seed and keys, not on the partitioning.
    """

    def sample_blocks(df: DataFrame, run_landing: bool) -> DataFrame:
        def sample_block(block: pa.Table) -> pa.Table:
            block = block.sort_by([("size", "descending"), ("_hash", "ascending")])
            sizes = block["size"].to_numpy()
            rng = np.random.default_rng(abs(block["_hash"][0].as_py()))
            probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
            updated_probs = pa.array(
                run_landing_phase(probs, sizes) if run_landing else probs
            )
            return block.set_column(
                block.column_names.index("chance"), block.field("chance"), updated_probs
            )

        return df.groupBy("stratum", "_block").applyInArrow(sample_block, df.schema)

    fan_in = max(2, block_units // _NUM_BALANCING_CONSTRAINTS)
    num_blocks = math.ceil(max_stratum_units / block_units)
    pending = assign_blocks(units, seed, block_units)
    decided_dfs = []
    is_decided = F.col("chance").isin(0, 1)
    while num_blocks > 1:
        flight_result = materialize(sample_blocks(pending, run_landing=False))
        decided_dfs.append(flight_result.filter(is_decided))
        regroup_exprs = {
            "_block": F.expr(f"_block div {fan_in}"),
            "_hash": F.xxhash64("_hash"),
        }
        pending = flight_result.filter(~is_decided).withColumns(regroup_exprs)
        num_blocks = math.ceil(num_blocks / fan_in)
    return reduce(
        lambda acc, df: acc.union(df),
        decided_dfs,
        sample_blocks(pending, run_landing=True),
    ).select(*units.columns)


def assign_blocks(units: DataFrame, seed: int, block_units: int) -> DataFrame:
    """Add a ``_hash`` per unit and use it to assign a ``_block`` of about ``block_units`` within the stratum.

    Duplicates are counted, then salted with an index (one range per task) so they spread evenly across blocks.
    """
    counts = units.groupBy(*units.columns).agg((F.count("*") - 1).alias("_last"))
    index_ranges = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), "_last", F.lit(block_units)))
    )
    duplicate_indices = F.sequence(
        "_first", F.least(F.col("_first") + block_units - 1, "_last")
    )
    numbered = index_ranges.repartition("key", "_first").withColumn(
        "_repeat", F.explode(duplicate_indices)
    )
    hashed = numbered.select(
        *units.columns,
        F.xxhash64("key", F.lit(seed), F.nullifzero("_repeat")).alias("_hash"),
    )
    return hashed.withColumn(
        "_block", F.pmod("_hash", F.ceil(F.col("stratum_units") / block_units))
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Update disjoint triples in vectorized steps until at most two probabilities are fractional."""
    probs = probs.astype(float)
    while len(undecided := _undecided_indices(probs)) > _NUM_BALANCING_CONSTRAINTS:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        # The null space of the two constraints. For equal sizes it is a plane, and any direction in it is valid.
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0
        max_forward = _max_step_sizes(probs[triples], direction)
        max_backward = _max_step_sizes(probs[triples], -direction)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated_probs = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated_probs - 0.5) > 0.5 - _ROUNDING_ERROR,
            updated_probs > 0.5,
            updated_probs,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Resolve the remaining units, minimizing deviation from the expected total size, then the expected count."""
    undecided = _undecided_indices(probs)

    def compute_deviations(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = outcome - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    decided = probs.copy()
    decided[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_deviations
    )
    return decided


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _max_step_sizes(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
