"""Exact set membership using a Bloom filter cascade, as in Larisch et al., "CRLite" (2017).

The first level stores the members, the second the false positives of the first, the third the members that
are false positives of the second, and so on until a level has no false positives. A key is a member if it
passes an odd number of levels. The result is exact for every key the cascade was built against. Lookups
are column expressions, which avoids a join that hot keys could skew.
"""

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal
from turnmeter.operators.reuse import materialize

# The levels are embedded in the query plan. This limit fits about five million members.
MAX_CASCADE_BYTES = 16 * 2**20

_WORD_BITS = 64
# Hash count for levels after the first, giving a false positive rate of 1/16.
_MIN_HASHES = 4
_LEVEL_TYPE = "struct<number: int, hashes: int, words: array<bigint>>"


class CascadeTooLargeError(ValueError):
    """Raised when the cascade is too large to embed in a query plan."""


@dataclass(frozen=True)
class Level:
    number: int
    hashes: int
    words: list[int]


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. A level is checked only if the key passed all previous levels."""

        def count_passed(acc: Column, level: Column) -> Column:
            return acc + ((acc == level["number"]) & _might_contain(key, level)).cast(
                "int"
            )

        levels = nested_literal(
            [asdict(level) for level in self.levels], f"array<{_LEVEL_TYPE}>"
        )
        return F.aggregate(levels, F.lit(0), count_passed) % 2 == 1


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Both need a non-null ``key``.

    Members must be distinct. The universe may contain duplicates and is scanned twice, but only the few keys
    that pass the first level are shuffled. A cascade over ``max_bytes`` is rejected before it is collected.
    """
    included = members.select("key")
    excluded = universe.select("key")
    levels = []
    (universe_size,) = excluded.agg(F.approx_count_distinct("key")).first()
    while num_keys := included.count():
        # Size the first level to produce about as many false positives as there are members.
        num_hashes = (
            _MIN_HASHES
            if levels
            else max(
                _MIN_HASHES, math.ceil(math.log2(max(1, universe_size / num_keys)))
            )
        )
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        if (
            num_words + sum(len(level.words) for level in levels)
        ) * _WORD_BITS > 8 * max_bytes:
            raise CascadeTooLargeError(f"the cascade needs more than {max_bytes} bytes")
        levels.append(_build_level(included, len(levels), num_hashes, num_words))
        positives = excluded.filter(
            _might_contain(
                F.col("key"), nested_literal(asdict(levels[-1]), _LEVEL_TYPE)
            )
        )
        included, excluded = (
            materialize(
                positives
                if len(levels) > 1
                else positives.distinct().exceptAll(included)
            ),
            included,
        )
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, level_number: int, num_hashes: int, num_words: int
) -> Level:
    probes = keys.select(
        "key", F.explode(F.sequence(F.lit(1), F.lit(num_hashes))).alias("attempt")
    )
    word_index, bit_index = _bit_position(
        F.col("key"), F.lit(level_number), F.col("attempt"), F.lit(num_words)
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words_by_index = dict(probes.groupBy(word_index).agg(F.bit_or(bit_mask)).collect())
    return Level(
        level_number,
        num_hashes,
        [words_by_index.get(index, 0) for index in range(num_words)],
    )


def _might_contain(key: Column, level: Column) -> Column:
    def is_bit_set(hash_index: Column) -> Column:
        word_index, bit_index = _bit_position(
            key, level["number"], hash_index, F.size(level["words"])
        )
        return F.bit_get(level["words"][word_index], bit_index) == 1

    return F.forall(F.sequence(F.lit(1), level["hashes"]), is_bit_set)


def _bit_position(
    key: Column, level_number: Column, hash_index: Column, num_words: Column
) -> tuple[Column, Column]:
    """Return the word and bit indices. Each level rehashes the full key, so collisions do not persist."""
    word_index = F.pmod(F.xxhash64(level_number, hash_index, key), num_words).cast(
        "int"
    )
    return word_index, F.pmod(F.hash(level_number, hash_index, key), F.lit(_WORD_BITS))
