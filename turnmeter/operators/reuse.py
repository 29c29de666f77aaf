"""Helpers that avoid recomputing results a query plan uses more than once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.storage.scratch import TempDirectory, new_scratch_path, temporary_folder


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown of downstream filters on it.

    Catalyst pushes a filter through a projection by inlining the projected expression, so a JSON
    parse or regular expression would be re-evaluated for every reference. Filters on a generator's
    output are not pushed down.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def shuffled_once(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null keys and repartition by ``keys`` so that all consumers share one shuffle.

    Spark reuses an exchange only if it is identical in both branches, and column pruning makes them
    differ. Packing the non-key columns prevents pruning, so select the required columns beforehand.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    non_null_df = rows.filter(" and ".join(f"`{key}` is not null" for key in keys))
    packed_df = non_null_df.select(
        *keys, F.array(F.struct(*non_key_cols)).alias("_row")
    )
    # With a plain inline, Spark would infer a filter that builds every packed row a second time.
    return packed_df.repartition(*keys).select(*keys, F.inline_outer("_row"))


@contextmanager
def cached(rows: DataFrame, *, eager: bool = False) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Lineage is preserved, so executor loss is recoverable.

    With ``eager``, the cache is populated immediately so that the optimizer plans with the actual size.
    """
    try:
        rows.persist()
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back.

    This truncates the lineage and gives the optimizer the actual size instead of an estimate.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so that streaming jobs do not accumulate them."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        yield _written(rows, f"{temp_dir}/rows")


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Repeatedly materialize the DataFrame and apply ``step`` until it returns None.

    Each iteration's files are deleted once the next iteration has been written.
    """
    previous_dir = None
    while rows is not None:
        temp_dir = TempDirectory(rows.sparkSession)
        temp_dir.remove_at_exit()
        materialized_df = _written(rows, f"{temp_dir.path}/rows")
        if previous_dir:
            previous_dir.remove()
        rows = step(materialized_df)
        previous_dir = temp_dir
    return materialized_df


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
