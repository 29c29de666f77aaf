"""Resample document sources to match target weights.

Each source gets a target word count and a sampling rate of target / size. The integer part of the rate is the
number of copies of each document, and the fractional part is the probability of one extra copy. ``cube``
balances that sample on both word count and document count. Texts are read once, to count their words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal, row_key, replicate_rows, word_count
from turnmeter.llm.cube import balanced_sample
from turnmeter.operators.joins import lookup_join
from turnmeter.operators.ranking import numbered
from turnmeter.operators.reuse import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size`` in words.
Weights = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``total_share`` of all words by weight, with each source capped at ``max_epochs``.

    A capped source's shortfall is redistributed to the others. If all are capped, the mix falls below its budget.
    """

    weights: Weights
    total_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including null, get ``default_weight``."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    return lambda sources: sources.withColumn(
        "weight",
        F.coalesce(
            nested_literal(dict(weights), "map<string, double>")[F.col("source")],
            F.lit(float(default_weight)),
        ),
    )


def round_robin_weights(pattern: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    if not pattern or min(pattern) < 0:
        raise ValueError("there must be weights, and none negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = nested_literal(list(pattern), "array<double>")[
            (F.col("place") % len(pattern)).cast("int")
        ]
        with numbered(sources, "place", [F.asc_nulls_last("source")]) as (
            indexed_sources,
            _,
        ):
            return materialize(
                indexed_sources.withColumn("weight", weight).drop("place")
            )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    text: str = "text",
    source: str = "source",
    id_column: str = "doc_id"
) -> DataFrame:
    """Return each row's id, source, ``size`` in words, ``source_size``, ``target`` and number of ``copies``.

    Sampling is deterministic, and each source's word count is within half its longest document of the target.
    Null texts have zero words, null is treated as a regular source, and sources with no words contribute nothing.
    Duplicate rows are counted and returned separately. Other columns are not read.
    """
    key_columns = F.col("key.id").alias(id_column), F.col("stratum.source").alias(
        source
    )
    copy_counts = _compute_copy_counts(
        _build_sampling_units(docs, text, source, id_column), config
    )
    return copy_counts.select(*key_columns, "size", "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    text: str = "text",
    source: str = "source",
    id_column: str = "doc_id"
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from ``plan_mix``."""
    units = _build_sampling_units(docs, text, source, id_column)
    copy_counts = (
        _compute_copy_counts(units, config)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return replicate_rows(docs, _key(text, source, id_column), copy_counts, units)


def _key(text: str, source: str, id_column: str) -> Column:
    return row_key(id_column, text, source)


def _build_sampling_units(
    docs: DataFrame, text: str, source: str, id_column: str
) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    stratum = F.struct(F.col(source).alias("source"))
    size = word_count(F.col(text))
    return materialize(
        docs.select(_key(text, source, id_column), stratum, size).toDF(
            "key", "stratum", "size"
        )
    )


def _compute_copy_counts(units: DataFrame, config: MixConfig) -> DataFrame:
    totals = units.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("stratum_units")
    )
    sources = materialize(
        config.weights(totals.withColumn("source", F.col("stratum.source")))
    )
    total_words, max_stratum_units = sources.agg(
        F.sum("source_size"), F.max("stratum_units")
    ).first()

    target = _target_word_count(
        sources, config.total_share * (total_words or 0), config.max_epochs
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    units_with_rates = lookup_join(
        units, sources, "stratum", spread_by="key"
    ).withColumns(
        {
            "target": target,
            "whole_copies": F.floor(rate),
            "chance": rate - F.floor(rate),
        }
    )
    sampled = balanced_sample(
        units_with_rates.drop("source", "weight"), max_stratum_units or 0, config.seed
    )
    return sampled.withColumn(
        "copies", (F.col("whole_copies") + F.col("chance")).cast("int")
    )


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by water-filling: raise the words per unit of weight until no more sources are capped."""
    limit = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > limit
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return F.least(weight * words_per_weight, limit)
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count
