"""Logistic regression that predicts a paragraph's licence family from word unigrams and bigrams.

The model is fitted with MLlib on a bounded set of labelled paragraphs. Its few thousand weights are then
inlined as column expressions, so scoring a corpus needs neither a Python UDF nor a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import nested_literal, uniform
from turnmeter.llm.license_catalog import UNKNOWN
from turnmeter.operators.reuse import cached, with_pushdown_barrier

MAX_FEATURES = 20_000

_HOLDOUT_FRACTION = 0.2
_REG_PARAM = 0.003
_MAX_ITERATIONS = 30
_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_SHIFTS = np.linspace(-3, 3, 25)


def tokenize_words(paragraph: Column) -> Column:
    """Split a paragraph into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)


def hash_ngrams(words: Column) -> Column:
    """Return 64-bit hashes of all unigrams and bigrams. Pass a column reference, not a computed expression."""
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))
    return F.concat(F.transform(words, lambda word: F.xxhash64(word)), bigrams)


def with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add an ``ngrams`` column with the hashed n-grams of ``paragraph``."""
    tokenized = with_pushdown_barrier(
        paragraphs, "ngrams", tokenize_words(F.col("paragraph"))
    )
    return with_pushdown_barrier(tokenized, "ngrams", hash_ngrams(F.col("ngrams")))


@dataclass(frozen=True)
class ParagraphClassifier:
    """A linear classifier with calibrated weights per n-gram and label. The first label is ``unknown``."""

    labels: Sequence[str]
    intercepts: list[float]
    weights: dict[int, list[float]]

    def margins(self, ngrams: Column) -> Column:
        """Return the logit (unnormalized log probability) of each label. Duplicate n-grams count once."""
        feature_indices = F.array_distinct(
            F.array_compact(F.transform(ngrams, lambda ngram: self._feature(ngram)))
        )
        weight_matrix = nested_literal(
            list(self.weights.values()), "array<array<double>>"
        )

        def add_weights(acc: Column, feature_index: Column) -> Column:
            return F.zip_with(
                acc, weight_matrix[feature_index], lambda total, weight: total + weight
            )

        return F.aggregate(
            feature_indices,
            nested_literal(self.intercepts, "array<double>"),
            add_weights,
        )

    def _feature(self, ngram: Column) -> Column:
        """Return the n-gram's feature index, or null. Uses small hash buckets because Spark map lookups are linear."""
        buckets = [{} for _ in range(2 * len(self.weights) + 1)]
        for feature_index, ngram_hash in enumerate(self.weights):
            buckets[ngram_hash % len(buckets)][ngram_hash] = feature_index
        hash_table = nested_literal(buckets, "array<map<string, int>>").cast(
            "array<map<bigint, int>>"
        )
        return hash_table[F.pmod(ngram, F.lit(len(buckets))).cast("int")][ngram]


def fit_classifier(
    examples: DataFrame, labels: Sequence[str], vocabulary: Sequence[int]
) -> ParagraphClassifier:
    """Fit a classifier on a bounded set of (``number``, ``label``, ``ngrams``) rows, with ``vocabulary`` as features.

    A 20% holdout set tunes the temperature and the bias of ``unknown`` (Guo et al., "On Calibration of
    Modern Neural Networks", 2017), so that the probability of ``unknown`` is well calibrated.
    """
    if len(vocabulary) > MAX_FEATURES:
        raise ValueError(f"the examples have more than {MAX_FEATURES} n-grams")
    labels = [UNKNOWN, *labels]
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "ngrams", "features", binary=True
    )
    indexed = (
        examples.repartition(1)
        .sortWithinPartitions("number")
        .select(
            (
                F.array_position(
                    nested_literal(labels, "array<string>"), F.col("label")
                )
                - 1
            ).alias("label"),
            F.col("ngrams").cast("array<string>"),
            (uniform("number") < _HOLDOUT_FRACTION).alias("held_out"),
        )
    )
    with cached(vectorizer.transform(indexed).drop("ngrams")) as vectorized:
        estimator = LogisticRegression(
            family="multinomial", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
        )
        model = estimator.fit(vectorized.filter("not held_out"))
        holdout = (
            model.transform(vectorized.filter("held_out"))
            .select(vector_to_array("rawPrediction"), "label")
            .collect()
        )
    temperature, shift = _fit_calibration(*map(np.array, zip(*holdout)))
    intercepts = model.interceptVector.toArray() / temperature + shift * (
        np.arange(len(labels)) == 0
    )
    weights = model.coefficientMatrix.toArray().T / temperature
    return ParagraphClassifier(
        labels,
        intercepts.round(3).tolist(),
        dict(zip(vocabulary, weights.round(3).tolist())),
    )


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` shift to minimize log loss, smoothing targets as in Platt scaling."""
    num_classes = margins.shape[1]
    smoothing = (1 / (np.bincount(labels)[labels] + 2))[:, None]
    targets = np.where(
        labels[:, None] == np.arange(num_classes),
        1 - smoothing,
        smoothing / (num_classes - 1),
    )

    def log_loss(params: tuple[float, float]) -> float:
        scaled = margins / params[0] + params[1] * (np.arange(num_classes) == 0)
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return min(product(_TEMPERATURES, _UNKNOWN_SHIFTS), key=log_loss)
