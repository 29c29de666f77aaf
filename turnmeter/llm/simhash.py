"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once and reduced to 64-bit fingerprints. Fingerprints are deduplicated before any join,
so any number of exact duplicates collapses to one node. ``hamming`` finds the edges between nodes, and
each connected component is a near-duplicate group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import row_key, replicate_rows, utf8_bytes
from turnmeter.llm.hamming import find_hamming_edges
from turnmeter.operators.components import component_roots
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.reuse import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Shingles are batched so that the 16-bit per-bit counts cannot overflow.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the word shingles, counting duplicates.

    ASCII letters are lowercased. Text shorter than a shingle forms one shingle. Null text or text without words gives 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words share
    fingerprint 0 and so form a group. Duplicate rows are preserved. ``component_id`` is null only if every id in
    the group is null. Other columns are not read.
    """
    fingerprints = _compute_fingerprints(docs, text, id_column, shingle_words)
    duplicates = (
        _find_group_representatives(fingerprints, max_distance)
        .filter("rows > 1 or node <> leader")
        .select("fingerprint", "leader")
    )
    labelled = lookup_join(
        fingerprints, materialize(duplicates), "fingerprint", spread_by="key"
    )
    return labelled.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.coalesce("leader", "key")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group in ``near_duplicate_groups``: the one with the smallest id."""
    fingerprints = _compute_fingerprints(docs, text, id_column, shingle_words)
    representatives = (
        _find_group_representatives(fingerprints, max_distance)
        .filter("node = leader")
        .selectExpr("node as key", "1 as copies")
    )
    return replicate_rows(docs, row_key(id_column, text), representatives, fingerprints)


def _compute_fingerprints(
    docs: DataFrame, text: str, id_column: str, shingle_words: int
) -> DataFrame:
    key = row_key(id_column, text)
    simhash = fingerprint(F.col(text), shingle_words)
    return materialize(docs.select(key.alias("key"), simhash.alias("fingerprint")))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each fingerprint's row count (``rows``), smallest key (``node``) and group representative (``leader``)."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("node"), F.count("*").alias("rows")
        )
    )
    roots = component_roots(find_hamming_edges(nodes, max_distance))
    return nodes.join(roots, "node", "left").withColumn(
        "leader", F.coalesce("root", "node")
    )


def _simhash(utf8: bytes, shingle_words: int) -> int:
    words = utf8.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )
