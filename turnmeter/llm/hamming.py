"""Find near-duplicate 64-bit fingerprints by Hamming distance.

When split into b blocks, two fingerprints within Hamming distance d match exactly in at least b - d blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each combination of b - d blocks is used
as a join key to generate candidate pairs, which are then filtered by their actual distance.

Near-duplicates produce skewed buckets, where a self-join would be quadratic. These use an exact, linear-time
alternative: two fingerprints are within distance d if flipping up to half of d bits in each can make them equal.
"""

import math
from itertools import combinations, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.reuse import materialize

BITS = 64
# At this distance, each fingerprint in a skewed bucket expands to 43,745 bit-flip variants (65 at distance 2).
MAX_SUPPORTED_DISTANCE = 6
MAX_JOIN_BUCKET_SIZE = 32

# Caps the copies of each fingerprint. Beyond this, longer join keys are not worth the extra rows.
_MAX_BLOCK_COMBINATIONS = 128


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_JOIN_BUCKET_SIZE
) -> DataFrame:
    """Return enough edges to put any two nodes within ``max_distance`` bits in the same connected component.

    ``nodes`` must be materialized, with unique ``node`` and ``fingerprint`` columns. Edges may be duplicated.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_SUPPORTED_DISTANCE}")
    masks = map(F.lit, block_masks(max_distance, nodes.count()))
    buckets = F.array(
        *(F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint"))) for mask in masks)
    )
    bucketed = nodes.select("node", "fingerprint", F.explode(buckets).alias("bucket"))
    bucket_sizes = materialize(
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    candidates = materialize(
        lookup_join(bucketed, bucket_sizes, "bucket", spread_by="fingerprint").dropna(
            subset="size"
        )
    )
    is_skewed = F.col("size") > max_bucket_size
    skewed = candidates.filter(is_skewed).select("node", "fingerprint").distinct()
    return _edges_by_self_join(candidates.filter(~is_skewed), max_distance).union(
        _edges_by_bit_flips(skewed, max_distance)
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return a bitmask per block combination, using enough blocks that unrelated fingerprints rarely collide."""
    for num_blocks in count(max_distance + 1):
        key_bits = BITS * (num_blocks - max_distance) // num_blocks
        if (
            2**key_bits >= 16 * num_fingerprints
            or math.comb(num_blocks + 1, max_distance) > _MAX_BLOCK_COMBINATIONS
        ):
            break
    block_sets = combinations(range(num_blocks), num_blocks - max_distance)
    return [
        _signed_bitmask(
            [bit for bit in range(BITS) if bit * num_blocks // BITS in blocks]
        )
        for blocks in block_sets
    ]


def _edges_by_self_join(bucketed: DataFrame, max_distance: int) -> DataFrame:
    left = F.col("one.fingerprint")
    right = F.col("other.fingerprint")
    pairs = bucketed.alias("one").join(bucketed.alias("other"), "bucket")
    matches = pairs.filter(
        (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    return matches.select("one.node", "other.node").toDF("one", "other")


def _edges_by_bit_flips(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect nodes that share a bit-flip variant to a hub node within ``max_distance // 2`` bits of that variant."""
    masks = [
        _signed_bitmask(bits)
        for size in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), size)
    ]
    variants = nodes.select(
        "*", F.explode(nested_literal(masks, "array<bigint>")).alias("flip")
    )
    variant_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= max_distance // 2, F.col("node"))).over(
        variant_window
    )
    return variants.select("node", hub.alias("hub")).filter("node <> hub")


def _signed_bitmask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a mask with the given bits set, as a signed 64-bit integer to match Spark's ``bigint``."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)
