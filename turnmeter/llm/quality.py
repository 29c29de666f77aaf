"""Quality rules as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document. Rule order affects the cost but not whether a
document passes. The order is planned greedily on a sample, by picking the rule that rejects the most remaining
documents per second of CPU time (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004).
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnmeter.events import to_ddl
from turnmeter.llm.columns import (
    filter_with_operator,
    uniform,
    utf8_bytes,
    with_struct_fields,
)
from turnmeter.llm.signals import TextSignals


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextSignals], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its rejection rate and cost, estimated on the sampled documents that reach this step."""

    rule: QualityRule
    rejected_share: float
    seconds_per_document: float


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Based on Rae et al., "Scaling Language Models" (2021), excluding the English-specific rules.
DEFAULT_RULES = (
    QualityRule("too_few_words", lambda text: text.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda text: 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words,
    ),
    QualityRule("repeated_lines", lambda text: text.n_dup_lines > 0.5 * text.n_lines),
    QualityRule("stuttered_words", lambda text: text.n_stutters > 0.3 * text.n_words),
    QualityRule(
        "one_word_dominates", lambda text: text.n_top_word > 0.3 * text.n_words
    ),
    QualityRule("too_many_symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    QualityRule(
        "odd_word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 12 * text.n_words,
    ),
    QualityRule("too_few_letters", lambda text: text.n_letters < 0.5 * text.word_chars),
    QualityRule("mostly_capitals", lambda text: text.n_capitals > 0.5 * text.n_letters),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    sample_size: int = 2000,
) -> list[CascadeStep]:
    """Order the rules by rejections per unit cost, measured on about ``sample_size`` full documents.

    Each rule is timed separately on the executors, and only totals per combination of outcomes are collected.
    Rules that reject no remaining documents come last, cheapest first. An empty sample preserves the input order.
    """

    @F.arrow_udf("rejected array<boolean>, seconds array<double>")
    def profile_batch(texts: pa.Array) -> pa.Array:
        profiles = [_profile_rules(rules, text_bytes.as_py()) for text_bytes in texts]
        return pa.array(
            profiles,
            pa.struct(
                {"rejected": pa.list_(pa.bool_()), "seconds": pa.list_(pa.float64())}
            ),
        )

    sample = docs.filter(uniform(id_column, text) < sample_size / max(1, docs.count()))
    totals = (
        sample.select(profile_batch(utf8_bytes(F.col(text))).alias("trial"))
        .groupBy("trial.rejected")
        .agg(
            F.count("*"),
            F.array(
                *(F.sum(F.col("trial.seconds")[index]) for index in range(len(rules)))
            ),
        )
        .collect()
    )
    if not totals:
        return [CascadeStep(rule, 0.0, 0.0) for rule in rules]
    return _greedy_order(rules, *map(np.array, zip(*totals)))


def apply_quality_rules(
    docs: DataFrame,
    cascade: Sequence[CascadeStep],
    *,
    text: str = "text",
    signals: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (the first rule in the cascade that rejects the text, or null).

    ``signals`` lists ``TextSignals`` counts to add to every row, regardless of where its cascade stops. Null text
    is treated as empty. Rows are evaluated independently, and existing columns with the same names are overwritten.
    """
    rules = [step.rule for step in cascade]
    fields = {
        **dict.fromkeys(signals, "bigint"),
        "kept": "boolean",
        "rejected_by": "string",
    }
    arrow_type = pa.struct(
        {
            **dict.fromkeys(signals, pa.int64()),
            "kept": pa.bool_(),
            "rejected_by": pa.string(),
        }
    )

    def evaluate_document(text_signals: TextSignals) -> tuple:
        rejected_by = _first_rejection(rules, text_signals)
        return (
            *(getattr(text_signals, name) for name in signals),
            rejected_by is None,
            rejected_by,
        )

    @F.arrow_udf(to_ddl(fields))
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                evaluate_document(TextSignals(text_bytes.as_py()))
                for text_bytes in texts
            ],
            arrow_type,
        )

    return with_struct_fields(docs, evaluate_batch(utf8_bytes(F.col(text))), fields)


def filter_by_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Null text is treated as empty."""
    return filter_with_operator(
        docs,
        text,
        lambda df: apply_quality_rules(df, cascade, text=text).filter("kept"),
    )


def _first_rejection(
    rules: Sequence[QualityRule], text_signals: TextSignals
) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(text_signals)), None)


def _profile_rules(
    rules: Sequence[QualityRule], text_bytes: bytes
) -> tuple[list[bool], list[float]]:
    rejected, cpu_times = [], [time.thread_time()]
    for rule in rules:
        rejected.append(bool(rule.rejects(TextSignals(text_bytes))))
        cpu_times.append(time.thread_time())
    return rejected, np.diff(cpu_times).tolist()


def _greedy_order(
    rules: Sequence[QualityRule],
    rejected: np.ndarray,
    counts: np.ndarray,
    seconds: np.ndarray,
) -> list[CascadeStep]:
    """Order the rules greedily, given arrays with one row per combination of outcomes and one column per rule."""
    steps = []
    remaining_rules = list(range(len(rules)))
    passing_mask = np.ones(len(counts), bool)
    while remaining_rules:
        sample_mask = passing_mask if passing_mask.any() else ~passing_mask
        rejection_rates = (
            counts[passing_mask] @ rejected[passing_mask] / counts[sample_mask].sum()
        )
        costs = np.maximum(
            seconds[sample_mask].sum(axis=0) / counts[sample_mask].sum(), 1e-9
        )
        best = min(
            remaining_rules,
            key=lambda index: (-rejection_rates[index] / costs[index], costs[index]),
        )
        steps.append(
            CascadeStep(rules[best], float(rejection_rates[best]), float(costs[best]))
        )
        remaining_rules.remove(best)
        passing_mask = passing_mask & ~rejected[:, best]
    return steps
