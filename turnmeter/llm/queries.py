"""Predefined corpus queries with production settings. ``data_dir`` is a directory of corpus tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.llm import (
    bpe,
    language,
    licenses,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    urls,
)
from turnmeter.llm.columns import utf8_bytes
from turnmeter.llm.merges import Vocabulary
from turnmeter.llm.tables import read_table, repartition_documents

URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)
TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), total_share=1.5, max_epochs=2
)
SHARDS = 8
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
QUALITY_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(repartition_documents(docs), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    verdicts = urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), urls.build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words that each document contributes to the training mix."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its group of exact and near duplicates."""
    groups = simhash.near_duplicate_groups(
        repartition_documents(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one would rebalance them all."""
    docs = read_table(spark, data_dir, "documents")
    layout = sharding.text_layout()
    columns = (
        "doc_id",
        layout.weight.alias("size"),
        F.crc32(utf8_bytes(F.col("text"))).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        docs, sharding.plan_shards(docs, layout, shards=SHARDS), columns
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "offset",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of both results for comparison with another tokenizer."""
    encoded = tokenized(repartition_documents(read_table(spark, data_dir, "documents")))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license that each document declares, or ``unknown``."""
    docs = read_table(spark, data_dir, "documents")
    notices = licenses.find_notices(
        repartition_documents(docs), licenses.train_license_model(docs)
    )
    return licenses.document_licenses(docs, notices)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = quality.apply_quality_rules(
        repartition_documents(docs), quality.plan_cascade(docs), signals=QUALITY_SIGNALS
    )
    base_failed = f"n_words < {quality.MIN_WORDS} or 100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    return verdicts.selectExpr(
        "doc_id", *QUALITY_SIGNALS, f"{base_failed} as base_failed", "kept"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product of every 50th vector, after quantizing to steps of 1/256."""
    vectors = search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return search.find_top_k_matches(
        F.col("id") % 50 == 0, vectors, k=5
    ).withColumnRenamed("id", "vec_id")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add token ids from the multilingual vocabulary, the token count, and checksums of the ids and decoded bytes.

    The rank file is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode_texts(docs, vocabulary, decode=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )
