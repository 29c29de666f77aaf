"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(text: Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of config rows. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "_result")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def filter_with_operator(
    df: DataFrame, column: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter with an operator that reads ``column``, preserving the original columns even if it overwrites them."""
    row_col = unique_column_name(df, "_row")
    return filter_fn(df.select(F.struct("*").alias(row_col), column)).select(
        f"{row_col}.*"
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, non-null key shared only by duplicate rows. It sorts by ID, nulls last."""
    row_id = F.col(id_column)
    return F.struct(
        row_id.isNull().alias("nameless"),
        row_id.alias("id"),
        F.xxhash64(*content_columns).alias("content"),
    )


def replicate_rows(
    df: DataFrame, key: Column, copy_counts: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Replicate rows according to ``copy_counts``, which has one (``key``, ``copies``) row per key.

    Rows without a positive count are dropped. Rows are shuffled once, on a key that spreads identical texts
    across partitions. ``all_keys`` is a materialized table with the ``key`` of every row. If it contains duplicates,
    each task emits only one row per key, so heavily duplicated rows cannot skew the join.
    """
    temp_cols = key_col, copies_col, index_col = [
        unique_column_name(df, name) for name in ("_key", "_copies", "_place")
    ]
    counts = (
        copy_counts.filter(F.col("copies") > 0)
        .select("key", "copies")
        .toDF(key_col, copies_col)
    )
    keyed = df.withColumn(key_col, key)
    if not all_keys.groupBy("key").count().filter("count > 1").isEmpty():
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        keyed = keyed.withColumn(index_col, row_number).filter(F.col(index_col) == 1)
    return (
        keyed.join(counts, key_col)
        .withColumn(index_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(*temp_cols)
    )
