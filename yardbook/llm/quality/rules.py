"""Quality rules: fixed length and repetition checks, plus boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardbook.llm.batches import BatchColumns, text_to_bytes, with_batch_columns
from yardbook.llm.quality.boosting import BoostingConfig, Forest, fit_forest
from yardbook.llm.quality.examples import collect_labelled_examples
from yardbook.llm.quality.statistics import FEATURES, TextStatistics

MAX_EXAMPLES = 50_000

# Increasing these features must never raise the predicted quality, regardless of the labels.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    ("symbols", "marks", "capitals", "stutters", "repeat_words", "duplicate_lines"), -1
)

_RESULT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, keep_probability double"
)


@dataclass(frozen=True)
class QualityRules:
    forest: Forest
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def __call__(self, texts: pa.Array) -> BatchColumns:
        stats = TextStatistics(texts.to_pylist())
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        base_failed = (stats.n_words < self.min_words) | is_repetitive
        probability = self.forest.probabilities(stats.features().astype(np.float32))
        return (
            stats.n_words,
            stats.word_chars,
            stats.characters["symbols"],
            stats.n_dup_lines,
            stats.n_repeat_words,
            base_failed,
            ~base_failed & (probability >= self.min_probability),
            probability,
        )


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    settings: BoostingConfig = BoostingConfig(),
    max_examples: int = MAX_EXAMPLES,
    **columns: str,
) -> QualityRules:
    """Fit the boosted trees on at most ``max_examples`` labelled documents.

    With no labelled documents, the trees accept every document. ``monotone_constraints`` maps a
    subset of ``FEATURES`` to constraints as defined in :func:`fit_forest`, and ``columns``
    overrides the input column names of :func:`collect_labelled_examples`.
    """
    if unknown := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    features, targets = collect_labelled_examples(
        documents, labels, _extract_features, max_examples, **columns
    )
    constraints = np.array([monotone_constraints.get(name, 0) for name in FEATURES])
    return QualityRules(fit_forest(features, targets, constraints, settings))


def with_quality_verdicts(
    documents: DataFrame, rules: QualityRules, text_column: str = "text"
) -> DataFrame:
    """Add each text's counts, ``base_failed``, the predicted ``keep_probability``, and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words``. A text fails the base rules if it is too
    short or too repetitive. Null and empty texts have zero counts and therefore fail.
    """
    return with_batch_columns(
        documents, _RESULT_SCHEMA, rules, text_to_bytes(text_column)
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    return TextStatistics(texts).features()
