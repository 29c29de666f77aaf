"""Deduplicate rows by key, keeping the first or last in a given order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max_by)


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per id by ``order_by``, which must be unique per row. Rows with a null id are all kept."""
    keyed = df.withColumn(
        "_own_place", F.when(F.col(id_column).isNull(), F.struct(*order_by))
    )
    return first_per_key(keyed, [id_column, *within, "_own_place"], order_by).drop(
        "_own_place"
    )


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregate, so each task shuffles one row per key however many duplicates it has."""
    value_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
