from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_tuples
from turnmeter.llm import hamming, queries, simhash
from turnmeter.llm.tables import read_table


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict[int, int], max_distance: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def create_nodes_df(spark, fingerprints: dict[int, int]):
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    return create_df(
        spark, {"node": pa.int64(), "fingerprint": pa.int64()}, signed_rows
    )


def test_near_duplicate_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    groups = brute_force_clusters(fingerprints, 2)
    assert len(set(groups.values())) < len(groups)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in groups.items()
    ]
    assert collect_tuples(queries.near_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "max_bucket"),
    [(0, 4), (1, 4), (2, 1), (2, 4), (2, 999), (3, 4), (4, 20)],
)
def test_hamming_components_match_brute_force_for_any_bucket_size(
    spark, distance, max_bucket
):
    rng = Random(distance)
    values = [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(values) < 200:
        values.append(
            rng.choice(values)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = dict(enumerate(set(values)))
    edges = hamming.find_hamming_edges(
        create_nodes_df(spark, fingerprints), distance, max_bucket
    ).collect()
    assert all(
        (fingerprints[src] ^ fingerprints[dst]).bit_count() <= distance
        for src, dst in edges
    )
    assert reference_connected_components(fingerprints, edges) == brute_force_clusters(
        fingerprints, distance
    )


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**11])
def test_every_bit_pair_is_excluded_by_some_block_mask(fingerprints):
    masks = [mask % 2**64 for mask in hamming.block_masks(2, fingerprints)]
    assert all(
        any(not mask & (2**a | 2**b) for mask in masks)
        for a, b in combinations(range(64), 2)
    )
    assert 2 ** min(mask.bit_count() for mask in masks) >= fingerprints


def test_handles_edge_cases_and_many_near_duplicates(spark):
    original = generate_text(20, 1_500)
    near_duplicates = [
        (doc_id, f"{original} {generate_text(doc_id, doc_id % 25)}")
        for doc_id in range(100, 160)
    ]
    short_docs = [(10, "Éa B"), (11, "Éa\tb"), (12, "éa b"), (13, "one")]
    rows = (
        make_edge_case_rows()
        + short_docs
        + near_duplicates
        + [(doc_id, "the same again") for doc_id in range(200, 260)]
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    # Rows with a null ID sort last.
    fingerprints = {
        (doc_id is None, doc_id or index): reference_simhash(text)
        for index, (doc_id, text, *_) in enumerate(rows)
    }
    groups = brute_force_clusters(fingerprints, 2)
    assert len(set(groups.values())) < len(set(fingerprints.values()))

    def to_doc_id(node: tuple) -> int | None:
        return None if node[0] else node[1]

    expected = Counter(
        (to_doc_id(node), fingerprints[node], to_doc_id(groups[node]))
        for node in [*fingerprints, (False, 8)]
    )
    actual = simhash.near_duplicate_groups(docs_df).collect()
    assert (
        Counter((doc_id, value % 2**64, group) for doc_id, value, group in actual)
        == expected
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "_key")) == Counter(
        (to_doc_id(node), "mine") for node in set(groups.values())
    )


def test_empty_input_returns_no_groups(spark):
    assert not simhash.near_duplicate_groups(create_documents_df(spark, [])).collect()
