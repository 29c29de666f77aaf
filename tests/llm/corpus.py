"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "size",
        "Score",
        "kept",
        "key",
        "copies",
        "shard",
        "slot",
        "fingerprint",
        "node",
        "weight",
        "label",
        "id",
    ),
    *(
        "row",
        "point",
        "paragraph",
        "lines",
        "level",
        "host",
        "rule",
        "token_ids",
        "target",
        "terms",
        "a.b",
    ),
    *(
        "_row",
        "_result",
        "_key",
        "_copies",
        "_place",
        "_parts",
        "_salt",
        "_chunk",
        "_hash",
    ),
]


def create_df(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, padding rows shorter than ``schema`` with trailing nulls."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne mi ko ru sa li po"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate texts and a duplicate row."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "aa", None),
        (None, generate_text(4, 60), "aa", "web"),
        (5, generate_text(5, 400_000), "aa", "books"),
        (6, generate_text(6, 50), None, None),
        (7, generate_text(6, 50), "aa", "web"),
        (8, generate_text(8, 40), "aa", "web"),
        (8, generate_text(8, 40), "aa", "web"),
        (None, None, None, None),
    ]
