from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_tuples
from turnmeter.llm import quality, queries
from turnmeter.llm.quality import QualityRule, CascadeStep
from turnmeter.llm.signals import TextSignals
from turnmeter.llm.tables import read_table

DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in quality.DEFAULT_RULES]


def reference_text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts_on_edge_case_rows(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "a ",
        "a\n",
        "é😀\u00a0#\x1c ",
        "\r\n",
        " \n",
        "\x0b",
    ]
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(10, 400)
    ]
    evaluated_df = quality.apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows)),
        DEFAULT_ORDER_STEPS,
        signals=queries.QUALITY_SIGNALS,
    )
    actual = Counter(
        map(tuple, evaluated_df.select("doc_id", *queries.QUALITY_SIGNALS).collect())
    )
    assert actual == Counter(
        (doc_id, *reference_text_counts(text)) for doc_id, text, *_ in rows
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("too_few_words", generate_text(1, 19)),
        (
            "repeated_passages",
            f"{generate_text(1, 16)} {generate_text(2, 68)} {generate_text(1, 16)}",
        ),
        (
            "repeated_lines",
            "".join(
                f"{generate_text(line_no, 9)}\nmore\nshare\n" for line_no in range(9)
            ),
        ),
        (
            "stuttered_words",
            " ".join(f"{word} {word}" for word in generate_text(1, 30).split()),
        ),
        ("one_word_dominates", generate_text(1, 30).replace(" ", " buy ")),
        ("too_many_symbols", generate_text(1, 30).replace(" ", "# ")),
        ("odd_word_length", generate_text(1, 90, "tanemi korusa lipota")),
        ("too_few_letters", generate_text(1, 30, "12 34 56 7a")),
        ("mostly_capitals", generate_text(1, 30).upper()),
        (None, generate_text(1, 20)),
        (None, f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"),
        (None, generate_text(1, 50, "жа ле ми ду ры")),
    ],
    ids=lambda value: str(value)[:20],
)
def test_only_expected_rule_rejects_text(name, text):
    failed_rules = [
        rule.name
        for rule in quality.DEFAULT_RULES
        if rule.rejects(TextSignals(text.encode()))
    ]
    assert failed_rules == ([name] if name else [])


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def add_overhead(predicate):
        return lambda signals: sum(range(30_000)) > 0 and predicate(signals)

    rules = [
        QualityRule(
            "adds nothing", add_overhead(lambda signals: signals.n_words % 2 == 0)
        ),
        QualityRule("costly", add_overhead(lambda signals: signals.n_words % 3 == 0)),
        QualityRule("cheap", lambda signals: signals.n_words % 2 == 0),
    ]
    cascade = quality.plan_cascade(
        create_documents_df(
            spark,
            [(num_words, generate_text(1, num_words)) for num_words in range(1, 61)],
        ),
        rules,
    )
    assert [step.rule.name for step in cascade] == ["cheap", "costly", "adds nothing"]
    assert [step.rejected_share for step in cascade] == pytest.approx([1 / 2, 1 / 3, 0])


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda signals: not signals.n_words),
        QualityRule("short", lambda signals: 1 / signals.n_words == 1),
    ]
    docs = create_documents_df(spark, [(1, None), (2, "one"), (3, "two words")])
    evaluated_df = quality.apply_quality_rules(
        docs, [CascadeStep(rule, 0, 0) for rule in rules]
    )
    verdicts = collect_tuples(evaluated_df, "doc_id", "kept", "rejected_by")
    assert verdicts == [(1, False, "empty"), (2, False, "short"), (3, True, None)]


def test_filter_result_does_not_depend_on_rule_order(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    for cascade in (
        DEFAULT_ORDER_STEPS[::-1],
        quality.plan_cascade(docs),
        quality.plan_cascade(docs.limit(0)),
    ):
        filtered_df = quality.filter_by_quality(docs, cascade)
        assert filtered_df.columns == docs.columns
        assert collect_tuples(filtered_df, "doc_id", "kept") == [
            (doc_id, "mine") for doc_id in (None, 5, 6, 7, 8, 8)
        ]
    assert not quality.filter_by_quality(docs.limit(0), DEFAULT_ORDER_STEPS).collect()


def test_quality_verdicts_match_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    labels = dict(
        collect_tuples(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    verdicts = queries.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in verdicts} == {
        doc_id: reference_text_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in verdicts if row.base_failed)
    matches_label = [
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches_label) > 0.99 * len(matches_label)
