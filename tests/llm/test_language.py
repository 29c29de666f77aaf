import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from turnmeter.llm import language, queries
from turnmeter.llm.gru import PADDING, ByteGru
from turnmeter.llm.tables import read_table

# Synthetic languages. The first two share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "aa": "ta ne mi ko ru sa li po",
    "bb": "at en im ok ur as il op",
    "cc": "жа ле ми ду ры",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, generate_text(doc_id, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(30)
    ]
    return create_documents_df(spark, rows + make_edge_case_rows())


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(
        with_conflicting_columns(labelled), updates=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.untrained(3, 2, rng).weights)
    )
    windows = rng.integers(0, 4, (6, 3))
    classes = np.array([0, 1, 1])
    windows[3:, 1] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, classes, np.arange(3)][windows != PADDING]
        ).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, classes)):
        for _ in range(5):
            perturbation = rng.normal(0, 1e-7, weight.shape)
            loss_before = compute_loss()
            weight += perturbation
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
            )


def test_gru_ignores_padding_and_is_bidirectional():
    network = ByteGru.untrained(4, 3, np.random.default_rng(2))
    unpadded_probs = network.probabilities(np.array([[1, 1, 9], [2, 2, 2], [3, 9, 3]]))
    padded_probs = network.probabilities(np.array([[1], [2], [3], [PADDING]]))
    assert (
        padded_probs[:3, :, 0] == pytest.approx(unpadded_probs[:, :, 0])
        and not padded_probs[3].any()
    )
    assert len({tuple(unpadded_probs[1, :, window]) for window in range(3)}) == 3


def test_identifies_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = predictions_df.select(
        "held_out", F.col("lang_pred") == F.col("lang"), "score"
    ).collect()
    held_out_results = [is_correct for held_out, is_correct, _ in rows if held_out]
    assert (
        0.2 < len(held_out_results) / len(rows) < 0.3
        and np.mean(held_out_results) > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    aa_text = generate_text(1, 2_000, SYLLABLES["aa"])
    bb_text = generate_text(2, 6_000, SYLLABLES["bb"])
    docs = create_documents_df(
        spark, [(1, f"{aa_text} {bb_text}"), (2, "42"), (3, "жале")]
    )
    annotated_df = language.with_language_spans(
        language.identify_languages(docs, model), model
    )
    mixed_row, numeric_row, single_word_row = annotated_df.orderBy("doc_id").collect()
    assert mixed_row.lang_pred == "bb" and mixed_row.score == pytest.approx(
        0.75, abs=0.05
    )
    labels = np.concatenate(
        [[span.lang] * (span.end - span.start) for span in mixed_row.lang_spans]
    )
    assert np.mean(labels == ["aa"] * len(aa_text) + ["bb"] * (len(bb_text) + 1)) > 0.97
    assert numeric_row.lang_spans == [] and list(
        map(tuple, single_word_row.lang_spans)
    ) == [(0, 8, "cc")]


def test_identifies_and_filters_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (9, "12 + 3 = ½ €")])
    )
    predictions_df = language.identify_languages(docs, model).select(
        "doc_id", "lang_pred", F.round("score")
    )
    assert collect_tuples(predictions_df) == [
        (None, "aa", 1),
        *((doc_id, "und", 0) for doc_id in (None, 1, 2, 3)),
        *((doc_id, "aa", 1) for doc_id in (5, 6, 7, 8, 8)),
        (9, "und", 0),
    ]
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "Score") == [
        (doc_id, "mine") for doc_id in (None, 5, 6, 7, 8, 8)
    ]


def test_rejects_text_without_dominant_language(spark, model):
    mixed_text = " ".join(
        generate_text(3, num_words, syllables)
        for num_words, syllables in zip((90, 90, 50), SYLLABLES.values())
    )
    docs = create_documents_df(spark, [(1, mixed_text), (2, generate_text(3, 9))])
    assert collect_tuples(language.filter_by_language_score(docs, model), "doc_id") == [
        (2,)
    ]


def test_training_does_not_depend_on_partitioning(labelled):
    baseline_model, repartitioned_model = (
        language.train_language_model(df, max_documents=30, updates=3)
        for df in (labelled, labelled.repartition(5))
    )
    assert all(
        map(
            np.array_equal,
            baseline_model.network.weights,
            repartitioned_model.network.weights,
        )
    )


def test_model_without_labels_predicts_undetermined_and_keeps_non_null_text(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "word"), (2, None)])
    model = language.train_language_model(empty_df)
    assert (
        collect_tuples(language.identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_tuples(language.filter_by_language_score(docs, model), "doc_id") == [
        (1,)
    ]
    assert not language.identify_languages(empty_df, model).collect()
