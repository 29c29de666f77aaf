import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.rows import collect_tuples
from turnmeter import plain_sql
from turnmeter.llm import queries, search

SPARSE_SCHEMA = {
    "id": pa.int64(),
    "terms": pa.list_(pa.int32()),
    "weights": pa.list_(pa.int64()),
}
DENSE_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def test_nearest_embeddings_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        data_dir,
        plain_sql.load_statement("nearest_embeddings"),
    )


@pytest.mark.parametrize(
    "unit", [1, 10**6, 2 * 10**9], ids=["32 bits", "64 bits", "beyond"]
)
def test_multi_block_sparse_search_matches_brute_force(spark, unit):
    rng = Random(unit)

    def generate_vector() -> dict[int, int]:
        return {
            term: unit * rng.randint(-2, 2)
            for term in rng.choices([0] * 9 + list(range(12)), k=3)
        }

    def clamped_dot_product(left: dict, right: dict) -> int:
        return max(
            -(2**63),
            min(
                2**63 - 1,
                sum(weight * right.get(term, 0) for term, weight in left.items()),
            ),
        )

    query_vectors = [{}] + [generate_vector() for _ in range(40)]
    candidate_vectors = [{}] + [generate_vector() for _ in range(150)]
    expected = [
        (query_id, rank, match_id, -negated_score)
        for query_id, weights in enumerate(query_vectors)
        for rank, (negated_score, match_id) in enumerate(
            sorted(
                (-clamped_dot_product(weights, v), n)
                for n, v in enumerate(candidate_vectors)
            )[:4],
            1,
        )
    ]
    input_dfs = (
        create_df(
            spark,
            SPARSE_SCHEMA,
            [(n, list(v), list(v.values())) for n, v in enumerate(vectors)],
        )
        for vectors in (query_vectors, candidate_vectors)
    )
    assert (
        collect_tuples(search.find_top_k_matches(*input_dfs, k=4, block_postings=60))
        == expected
    )


def test_excludes_invalid_vectors_and_self_matches(spark):
    invalid_rows = [
        (10, None),
        (11, [None, 1]),
        (12, [math.nan, 1]),
        (13, [1, -math.inf]),
        (None, [9, 9]),
    ]
    rows = [
        (0, [1, -0.001]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1]),
        (3, []),
        (4, [-1, 2]),
        *invalid_rows,
    ]
    vectors_df = search.quantize_vectors(
        with_conflicting_columns(create_df(spark, DENSE_SCHEMA, rows)), scale=2
    )
    matches_df = search.find_top_k_matches(F.col("id").isin(0, 10, 12), vectors_df, k=9)
    assert collect_tuples(matches_df) == [
        (0, 1, 1, 4),
        (0, 2, 2, 4),
        (0, 3, 3, 0),
        (0, 4, 4, -8),
    ]
    assert not search.find_top_k_matches(
        F.lit(True), vectors_df.limit(0), k=1
    ).collect()
    assert not search.find_top_k_matches(vectors_df, vectors_df.limit(0), k=1).collect()
