"""Exact top-k inner product search with term-at-a-time scoring.

Candidates and queries are partitioned into blocks of bounded size, and each task gets one block of each. The task
builds an inverted index over its candidates. For each query, it accumulates the weighted postings of the query's
terms in a dense score array and selects the top k with a partial sort. A window merges the per-block results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.operators.dedupe import first_per_key
from turnmeter.operators.ranking import top_n_with_rank
from turnmeter.operators.reuse import with_pushdown_barrier, materialize

# A block's postings take about 8 MB.
POSTINGS_PER_BLOCK = 2**19

_LONG = np.iinfo(np.int64)
_MATCHES_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vectors(
    df: DataFrame, scale: float, *, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Quantize dense vectors to sparse (``id``, ``terms``, ``weights``) rows, with weights of ``floor(scale * x)``.

    Components that quantize to 0 are dropped, as are vectors that are null or contain null, NaN or infinity.
    """
    values = F.col(vector).cast("array<double>")
    finite = df.filter(F.forall(values, lambda x: F.abs(x) < math.inf))
    postings = F.transform(
        values,
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    vectors = finite.select(F.col(id_column).alias("id"), postings.alias("postings"))
    sparse = with_pushdown_barrier(
        vectors,
        "postings",
        F.filter("postings", lambda posting: posting["weight"] != 0),
    )
    return sparse.selectExpr(
        "id", "postings.term as terms", "postings.weight as weights"
    )


def find_top_k_matches(
    queries: DataFrame | Column,
    candidates: DataFrame,
    k: int,
    block_postings: int = POSTINGS_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Each vector is a row with an integer ``id`` and equal-length arrays of distinct integer ``terms`` and integer
    ``weights``. ``queries`` is either a DataFrame of vectors or a predicate that selects them from the candidates,
    in which case self-matches are excluded. Ties go to the smaller id, and vectors that share no term score 0.
    Scores are exact but clamped to the 64-bit range. Rows with a null field are dropped, duplicate ids keep the
    vector that sorts first, and other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _materialize_unique_vectors(candidates)
    exclude_self = isinstance(queries, Column)
    queries = (
        candidates.filter(queries)
        if exclude_self
        else _materialize_unique_vectors(queries)
    )
    num_query_blocks = _count_blocks(queries, block_postings)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _count_blocks(candidates, block_postings),
        math.ceil(parallelism / num_query_blocks),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        matches = list(
            _search_block(query_block, candidate_block.sort_by("id"), k, exclude_self)
        )
        return pa.table(
            list(np.hstack([np.zeros((3, 0), np.int64), *matches])),
            ["query_id", "id", "score"],
        )

    block_keys = "query_block", "candidate_block"
    query_groups = _replicate_across_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).groupBy(*block_keys)
    candidate_groups = _replicate_across_blocks(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).groupBy(*block_keys)
    top_matches = top_n_with_rank(
        query_groups.cogroup(candidate_groups).applyInArrow(search, _MATCHES_SCHEMA),
        k,
        [F.desc("score"), "id"],
        ["query_id"],
    )
    return top_matches.select("query_id", F.col("place").alias("rank"), "id", "score")


def _materialize_unique_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.selectExpr(
        "bigint(id) as id", "terms", "cast(weights as array<bigint>) as weights"
    ).dropna()
    return materialize(first_per_key(non_null, ["id"], ["terms", "weights"]))


def _count_blocks(vectors: DataFrame, block_postings: int) -> int:
    (num_postings,) = vectors.agg(F.sum(F.size("terms") + 1)).first()
    return math.ceil((num_postings or 1) / block_postings)


def _replicate_across_blocks(
    vectors: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector into a block and replicate it once per block of the other side."""
    assigned = vectors.withColumn(
        block_column, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return assigned.withColumn(
        other_block_column, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_self: bool
) -> Iterator[np.ndarray]:
    """Yield a three-row array per query: the query id, the top candidate ids and their scores."""
    if not (queries.num_rows and candidates.num_rows):
        return
    ids = candidates["id"].to_numpy()
    dtype = _score_dtype(queries, candidates)
    postings = _build_inverted_index(candidates, dtype)
    for query in queries.select(["id", "terms", "weights"]).to_pylist():
        scores = np.zeros(len(ids), dtype)
        for term, weight in zip(query["terms"], query["weights"]):
            if term in postings:
                row_indices, weights = postings[term]
                scores[row_indices] += weight * weights
        if dtype is object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        top_indices = _top_k_indices(scores, k + exclude_self)
        top_indices = (
            top_indices[ids[top_indices] != query["id"]]
            if exclude_self
            else top_indices
        )
        yield np.stack(
            [
                np.full(len(top_indices), query["id"]),
                ids[top_indices],
                scores[top_indices],
            ]
        )


def _build_inverted_index(
    candidates: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to the row indices and weights of the candidates that contain it."""
    term_lists = candidates["terms"].combine_chunks()
    row_indices = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths())
    terms = term_lists.flatten().to_numpy()
    weights = _flatten_weights(candidates).astype(dtype)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        postings[term] = row_indices[entries], weights[entries]
        # When most candidates contain a term, adding a dense row is faster than an indexed update.
        if 2 * len(entries) > len(term_lists):
            dense_weights = np.zeros(len(term_lists), dtype)
            dense_weights[row_indices[entries]] = weights[entries]
            postings[term] = slice(None), dense_weights
    return postings


def _flatten_weights(vectors: pa.Table) -> np.ndarray:
    return vectors["weights"].combine_chunks().flatten().to_numpy()


def _score_dtype(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type in which no score can overflow."""
    max_terms = (
        queries["terms"].combine_chunks().value_lengths().to_numpy().max(initial=1)
    )
    bound = (
        math.prod(
            abs(_flatten_weights(side).astype(float)).max(initial=1)
            for side in (queries, candidates)
        )
        * max_terms
    )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unordered. Ties go to the lower index."""
    kth_index = max(0, len(scores) - k)
    threshold = np.partition(scores, kth_index)[kth_index]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.append(
        above_threshold, np.flatnonzero(scores == threshold)[: k - len(above_threshold)]
    )
