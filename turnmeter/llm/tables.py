"""The declared schemas of the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from turnmeter.events import Schema, to_ddl
from turnmeter.operators.partitioning import repartition_text

SCHEMAS: dict[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet``, selecting only the declared columns."""
    return (
        spark.read.schema(to_ddl(SCHEMAS[table]))
        .parquet(f"{data_dir}/{table}.parquet")
        .select(*SCHEMAS[table])
    )


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Repartition documents if the scan has too few files to use all cores. Large scans are left unchanged."""
    return repartition_text(docs, ["doc_id"])
