"""Pipeline that converts raw documents into a tokenized training mix.

Each stage consumes the output of the previous stage. All stages except the last return input rows
unmodified, with all columns preserved. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from turnmeter.llm import language, mixing, quality, simhash
from turnmeter.llm.queries import TRAINING_MIX, tokenized
from turnmeter.llm.tables import read_table, repartition_documents
from turnmeter.operators.reuse import iterate_until_converged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents; drop texts that are null or clearly in no known language."""
    return language.filter_by_language_score(
        repartition_documents(docs), language.train_language_model(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(
        repartition_documents(docs), quality.plan_cascade(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate texts, exact duplicates and repeated rows, keeping the lowest-ID row per group."""
    return simhash.drop_near_duplicates(repartition_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source, including null, meets its target share of words."""
    return mixing.mix_documents(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs and checksums for each row of the mix. Null text produces no tokens."""
    encoded_df = tokenized(repartition_documents(docs))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, storing each result in the cluster's shared folder.

    A result is removed once the next is written, so the folder never holds more than two versions of the corpus.
    """
    pending_stages = [stage for _, stage in STAGES]

    def apply_next_stage(docs: DataFrame) -> DataFrame | None:
        return pending_stages.pop(0)(spark, docs, sf_dir) if pending_stages else None

    return iterate_until_converged(
        apply_next_stage(read_table(spark, sf_dir, "documents")), apply_next_stage
    )
