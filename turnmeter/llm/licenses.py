"""Detect the licences declared in documents.

A trained classifier labels each paragraph with a licence family or ``unknown``. Predictions are then confirmed
by matching the paragraph against the family's templates. Both steps run in the scan stage, and only their
results are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal, create_literal_df, uniform
from turnmeter.llm.license_catalog import (
    LICENSE_FAMILIES,
    UNKNOWN,
    LicenseFamily,
    generate_training_examples,
)
from turnmeter.llm.license_model import ParagraphClassifier, fit_classifier, with_ngrams
from turnmeter.operators.reuse import with_pushdown_barrier

MAX_UNKNOWN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A paragraph ends at a blank line, or at a line that ends a sentence. Other newlines are treated as line wrapping.
_PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n|(?<=[.!?]\r?\n))"
_EXAMPLES_PER_FAMILY = 150


@dataclass(frozen=True)
class LicenseModel:
    classifier: ParagraphClassifier
    # Each template has a ``family`` and its distinct ``ngrams``.
    templates: list[dict]


def train_license_model(
    docs: DataFrame,
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
    *,
    text: str = "text",
    max_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train on each family's names and notices, with hard negatives and corpus samples labelled ``unknown``.

    At most ``max_paragraphs`` paragraphs that match no template are sampled from ``docs``, which may be empty.
    """
    spark = docs.sparkSession
    template_rows = [
        {"family": family.label, "paragraph": template}
        for family in families
        for template in family.templates
    ]
    hashed = with_ngrams(
        create_literal_df(spark, template_rows, "family: string, paragraph: string")
    )
    templates = [
        row.asDict()
        for row in hashed.select(
            "family", F.array_distinct("ngrams").alias("ngrams")
        ).collect()
    ]

    synthetic = enumerate(
        generate_training_examples(families, _EXAMPLES_PER_FAMILY, seed)
    )
    example_rows = [
        {"number": i, "label": label, "paragraph": paragraph}
        for i, (label, paragraph) in synthetic
    ]
    examples = with_ngrams(
        create_literal_df(
            spark, example_rows, "number: bigint, label: string, paragraph: string"
        )
    )
    (vocabulary,) = (
        examples.select(F.explode("ngrams"))
        .agg(F.sort_array(F.collect_set("col")))
        .first()
    )

    fraction = max_paragraphs / max(1, docs.count())
    sample = (
        _explode_paragraphs(docs.filter(uniform(text, F.lit(seed)) < fraction), text)
        .select("paragraph")
        .distinct()
    )
    capped_sample = (
        sample.withColumn("number", F.xxhash64("paragraph"))
        .orderBy("number")
        .limit(max_paragraphs)
    )
    negatives = with_ngrams(capped_sample).filter(
        _max_template_similarity(_templates_literal(templates)) < MIN_SIMILARITY
    )
    labelled = examples.unionByName(negatives.withColumn("label", F.lit(UNKNOWN)))
    return LicenseModel(
        fit_classifier(labelled, [family.label for family in families], vocabulary),
        templates,
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    max_unknown: float = MAX_UNKNOWN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per paragraph whose ``unknown`` probability is below ``max_unknown``.

    The output has the id, the zero-based ``paragraph_no``, the ``paragraph``, the most likely ``family`` and its
    ``probability``, ``similarity`` (the highest fraction of a template's n-grams found in the paragraph, across
    that family's templates) and ``confirmed`` (whether the similarity reaches ``min_similarity``).
    Null and empty texts produce no notices. Only the id and text columns are read.
    """
    paragraphs = with_ngrams(
        _explode_paragraphs(docs, text, F.col(id_column).alias("id"))
    )
    scored = with_pushdown_barrier(
        paragraphs, "margins", model.classifier.margins(F.col("ngrams"))
    )
    exp_margins = F.transform("margins", lambda margin: F.exp(margin - F.col("best")))
    exp_sum = F.aggregate(exp_margins, F.lit(0.0), lambda acc, x: acc + x)
    with_softmax_terms = with_pushdown_barrier(
        with_pushdown_barrier(scored, "best", F.array_max("margins")), "total", exp_sum
    )

    def softmax(margin: Column) -> Column:
        return F.exp(margin - F.col("best")) / F.col("total")

    families = list(model.classifier.labels[1:])
    family_margins = F.slice("margins", 2, len(families))
    family = nested_literal(families, "array<string>")[
        F.array_position(family_margins, F.array_max(family_margins)) - 1
    ]
    notices = with_softmax_terms.filter(
        softmax(F.col("margins")[0]) < max_unknown
    ).withColumn("family", family)
    family_templates = F.filter(
        _templates_literal(model.templates),
        lambda template: template["family"] == F.col("family"),
    )
    return with_pushdown_barrier(
        notices, "similarity", _max_template_similarity(family_templates)
    ).select(
        F.col("id").alias(id_column),
        "paragraph_no",
        "paragraph",
        "family",
        softmax(F.array_max(family_margins)).alias("probability"),
        "similarity",
        (F.col("similarity") >= min_similarity).alias("confirmed"),
    )


def document_licenses(
    docs: DataFrame, notices: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Aggregate the output of ``find_notices`` to one row per distinct document id, including null.

    ``license`` is the family of the most probable confirmed notice (the earliest on ties), or ``unknown`` if there
    is none. The output also has that notice's ``probability``, ``similarity`` and ``paragraph_no``, all confirmed
    ``families``, and the number of ``unconfirmed`` notices.
    """
    doc_ids = docs.select(F.col(id_column).alias("id"))
    combined = notices.withColumnRenamed(id_column, "id").unionByName(
        doc_ids, allowMissingColumns=True
    )
    is_confirmed = F.col("confirmed")
    sortable_notice = F.struct(
        -F.col("probability"), "paragraph_no", "family", "probability", "similarity"
    )
    aggregated = combined.groupBy("id").agg(
        F.min(F.when(is_confirmed, sortable_notice)).alias("best"),
        F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(~is_confirmed).alias("unconfirmed"),
    )
    license_name = F.coalesce("best.family", F.lit(UNKNOWN)).alias("license")
    detail_columns = (
        "best.probability",
        "best.similarity",
        "best.paragraph_no",
        "families",
        "unconfirmed",
    )
    return aggregated.select(
        F.col("id").alias(id_column), license_name, *detail_columns
    )


def _explode_paragraphs(
    docs: DataFrame, text: str, *extra_columns: Column
) -> DataFrame:
    return docs.select(
        *extra_columns,
        F.posexplode(F.split(text, _PARAGRAPH_END)).alias("paragraph_no", "paragraph"),
    )


def _templates_literal(templates: list[dict]) -> Column:
    return nested_literal(
        templates, "array<struct<family: string, ngrams: array<bigint>>>"
    )


def _max_template_similarity(templates: Column) -> Column:
    def containment(template: Column) -> Column:
        return F.size(F.array_intersect("ngrams", template["ngrams"])) / F.size(
            template["ngrams"]
        )

    return F.array_max(F.transform(templates, containment))
