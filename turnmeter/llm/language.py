"""Language identification with a byte-level recurrent network.

Following Kocmi and Bojar, "LanideNN" (2017), text is split into windows and a bidirectional network predicts
language probabilities at each position, which are averaged over the document. Inference processes every
byte of every text within the scan task, so it needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnmeter.llm.columns import (
    nested_literal,
    filter_with_operator,
    uniform,
    utf8_bytes,
    with_struct_fields,
)
from turnmeter.llm.gru import PADDING, ByteGru
from turnmeter.llm.ragged import RaggedArray, iter_text_chunks

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
WINDOW_BYTES = 64
# Size of the training excerpt taken from each sampled document, at a pseudorandom offset.
EXCERPT_BYTES = 512

# Windows per batch, sized so that each step's arrays fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.04
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. ``languages`` is empty if there was no usable training data."""

    languages: tuple[str, ...]
    network: ByteGru


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    id_column: str = "doc_id",
    max_documents: int = 8000,
    units: int = 8,
    updates: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on excerpts from at most ``max_documents`` labelled documents, sampled evenly across languages.

    Rows with no label or no letters are ignored, and excerpts are deduplicated. Sampling is deterministic,
    so the same rows produce the same model regardless of partitioning.
    Eight hidden ``units`` per direction are enough for a handful of languages; increase it for more.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"),
        F.col(text).alias("text"),
        F.col(label).alias("label"),
    )
    labels, excerpts = _sample_training_excerpts(
        labelled.dropna(subset="label"), max_documents, seed
    )
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(units, max(1, len(languages)), rng)
    if languages:
        class_ids = np.array([languages.index(name) for name in labels])
        sampling_probs = 1 / np.bincount(class_ids)[class_ids] / len(languages)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            # Windows near the end of an excerpt are truncated, so the model also trains on short texts.
            indices = rng.choice(len(class_ids), _TRAINING_BATCH_SIZE, p=sampling_probs)
            ends = excerpts.offsets[indices + 1]
            return (
                _extract_windows(
                    excerpts.values, rng.integers(excerpts.offsets[indices], ends), ends
                ),
                class_ids[indices],
            )

        network.train(sample_batch, updates, _LEARNING_RATE)
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability, and that mean as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language. Rows are scored independently, and existing output columns are overwritten.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            prob_sums = np.zeros((len(texts), len(model.network.bias)))
            for text_indices, _, probs in _predict_batches(model.network, texts):
                np.add.at(prob_sums, text_indices, probs.sum(axis=0).T)
            class_ids = np.where(
                texts.lengths > 0, prob_sums.argmax(axis=1), len(language_names) - 1
            )
            score = np.minimum(prob_sums.max(axis=1) / np.maximum(texts.lengths, 1), 1)
            yield pa.StructArray.from_arrays(
                [language_names.take(class_ids), pa.array(score)],
                ["lang_pred", "score"],
            )

    return with_struct_fields(
        docs,
        predict_language(_model_input_bytes(F.col(text), model)),
        ["lang_pred", "score"],
    )


def with_language_spans(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_spans``: contiguous byte ranges [``start``, ``end``) with the same predicted language.

    The spans cover the whole text. The array is empty where ``identify_languages`` returns ``und``.
    """
    language_names = pa.array(model.languages, pa.string())

    @F.arrow_udf(_SPANS_SCHEMA)
    def predict_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            preds = [
                probs.argmax(axis=1).T[windows.T != PADDING]
                for _, windows, probs in _predict_batches(model.network, texts)
            ]
            class_ids = np.concatenate(preds or [np.zeros(0, int)])
            boundaries = np.union1d(
                np.flatnonzero(np.diff(class_ids)) + 1, texts.offsets
            )
            fields = [
                pa.array(boundaries[:-1]),
                pa.array(boundaries[1:]),
                language_names.take(class_ids[boundaries[:-1]]),
            ]
            spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
            yield pa.ListArray.from_arrays(
                pa.array(np.searchsorted(boundaries, texts.offsets), pa.int32()), spans
            )

    return docs.withColumn(
        "lang_spans", predict_spans(_model_input_bytes(F.col(text), model))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, leaving their columns unchanged.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    with_letters = docs.filter(_has_letter(F.col(text)))
    if not model.languages:
        return with_letters
    is_confident = F.col("score") >= min_score
    return filter_with_operator(
        with_letters,
        text,
        lambda df: identify_languages(df, model, text=text).filter(is_confident),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _model_input_bytes(text: Column, model: LanguageModel) -> Column:
    """Encode text as UTF-8 for inference, yielding no bytes where the result is already known to be ``und``."""
    return utf8_bytes(F.when(_has_letter(text) & F.lit(bool(model.languages)), text))


def _sample_training_excerpts(
    labelled: DataFrame, max_documents: int, seed: int
) -> tuple[list[str], RaggedArray]:
    counts = labelled.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    fractions = nested_literal(
        {name: max_documents / len(counts) / count for name, count in counts},
        "map<string, double>",
    )
    text = F.col("text")
    start = F.pmod(
        F.xxhash64(text), F.greatest(F.octet_length(text) - EXCERPT_BYTES + 1, F.lit(1))
    ).cast("int")
    rows = (
        labelled.filter(
            (uniform("id", text, F.lit(seed)) < fractions[F.col("label")])
            & _has_letter(text)
        )
        .select(
            "label",
            F.substring(utf8_bytes(text), start + 1, EXCERPT_BYTES).alias("excerpt"),
        )
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "excerpt", "label")
        .take(max_documents)
    )
    return [row.label for row in rows], RaggedArray.from_binary(
        pa.array([row.excerpt for row in rows], pa.binary())
    )


def _predict_batches(
    network: ByteGru, texts: RaggedArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split texts into windows and yield (text indices, windows, probabilities) for each batch, in order."""
    counts = -(-texts.lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = texts.offsets[text_indices] + WINDOW_BYTES * (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    for batch in range(math.ceil(len(text_indices) / _INFERENCE_BATCH_SIZE)):
        batch_slice = slice(
            batch * _INFERENCE_BATCH_SIZE, (batch + 1) * _INFERENCE_BATCH_SIZE
        )
        windows = _extract_windows(
            texts.values,
            starts[batch_slice],
            texts.offsets[text_indices[batch_slice] + 1],
        )
        yield text_indices[batch_slice], windows, network.probabilities(windows)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
