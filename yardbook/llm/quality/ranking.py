"""A quality classifier built on Bradley-Terry ranking.

A document's *strength* is a linear function of its text features, and it is preferred to another
with probability sigmoid(difference of strengths). The weights are learned from preference pairs.
The rejection threshold is then set at a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.llm.batches import BatchColumns, text_to_bytes, with_batch_columns
from yardbook.llm.quality.examples import collect_labelled_examples
from yardbook.llm.quality.statistics import TextStatistics
from yardbook.llm.steps import DOCUMENT_KEY, join_document_results, document_key, store

MAX_EXAMPLES = 20_000
PASS_SCORE = 0.7

_NUM_RAMPS = 8
_WORD_BUCKETS = 256
_OPPONENTS_PER_EXAMPLE = 4
_PAIRS_PER_CHUNK = 8192
_MAX_NEWTON_STEPS = 50
# Strengths are clipped and rounded, so their histogram over any corpus has at most 200,001 rows.
_DECIMALS, _MAX_STRENGTH = 3, 100


@dataclass(frozen=True)
class Ranker:
    """Learned weights and the strength threshold that best separates the labelled examples."""

    weights: np.ndarray
    break_even: float

    def __call__(self, texts: pa.Array) -> BatchColumns:
        return [_compute_strengths(describe(texts.to_pylist()), self.weights)]


def describe(texts: list[bytes]) -> np.ndarray:
    """Extract features from text statistics and hashed word frequencies.

    The square root of each statistic is encoded as piecewise-linear ramps, so that its effect can
    be non-linear.
    """
    stats = TextStatistics(texts)
    ramps = np.clip(
        np.sqrt(stats.features())[:, :, None] * _NUM_RAMPS - np.arange(_NUM_RAMPS), 0, 1
    )
    words = stats.words
    flat_indices = words.owners * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(texts) * _WORD_BUCKETS
    ).reshape(len(texts), -1)
    word_features = np.sqrt(bucket_counts / np.maximum(words.counts, 1)[:, None])
    return np.hstack([ramps.reshape(len(texts), -1), word_features]).astype(np.float32)


def sample_preference_pairs(
    labels: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each example with a few lower-labelled and a few higher-labelled examples.

    Return the winner indices and the loser indices.
    """
    rng = np.random.default_rng(seed)
    order = np.argsort(labels, kind="stable")
    anchors = np.tile(np.arange(len(labels)), _OPPONENTS_PER_EXAMPLE)
    lower_stop, higher_start = (
        np.searchsorted(labels[order], labels[anchors], side)
        for side in ("left", "right")
    )
    has_lower = lower_stop > 0
    has_higher = higher_start < len(labels)
    losers = order[rng.integers(0, lower_stop[has_lower])]
    winners = order[rng.integers(higher_start[has_higher], max(len(labels), 1))]
    return np.concatenate((anchors[has_lower], winners)), np.concatenate(
        (losers, anchors[has_higher])
    )


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Minimise the pairwise logistic loss plus ``penalty / 2 * |weights|^2`` by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        strengths = features @ weights.astype(features.dtype)
        residuals = np.exp(-np.logaddexp(0, strengths[winners] - strengths[losers]))
        for start in range(0, len(winners), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            differences = features[winners[chunk]] - features[losers[chunk]]
            chunk_residuals = residuals[chunk]
            gradient -= chunk_residuals @ differences
            differences *= np.sqrt(chunk_residuals * (1 - chunk_residuals))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if gradient @ step < 1e-6:
            break
    return weights


def fit_ranker(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    **columns: str,
) -> Ranker:
    """Fit a ranker on at most ``max_examples`` labelled documents. Labels >= 0.5 are positive.

    If all labels are equal there are no preference pairs, and all documents tie.
    ``columns`` overrides the input column names of :func:`collect_labelled_examples`.
    """
    features, targets = collect_labelled_examples(
        documents, labels, describe, max_examples, **columns
    )
    weights = fit_bradley_terry(features, *sample_preference_pairs(targets))
    return Ranker(
        weights,
        _find_best_threshold(_compute_strengths(features, weights), targets >= 0.5),
    )


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row and return only its id, ``strength`` and ``score``.

    The score increases with strength from 0 to 1, and equals ``PASS_SCORE`` at the exact
    ``reject_fraction`` quantile of all rows. This defaults to the fraction of rows below the
    ranker's ``break_even`` threshold, so nothing is rejected from a clean corpus. Identical texts
    get the same score, and rows that tie at the quantile pass. Null texts are scored as empty.
    """
    scored = _compute_scores(documents, ranker, reject_fraction, id_column, text_column)
    return scored.select(F.col("id").alias(id_column), "strength", "score")


def filter_high_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``PASS_SCORE`` in :func:`score_quality`, with all columns."""
    scored = _compute_scores(documents, ranker, reject_fraction, id_column, text_column)
    rejected = (
        scored.filter(F.col("score") < PASS_SCORE).select(*DOCUMENT_KEY).distinct()
    )
    joined, result_column = join_document_results(
        documents, rejected, id_column, text_column
    )
    return joined.filter(F.col(result_column).isNull()).drop(result_column)


def _compute_scores(
    documents: DataFrame,
    ranker: Ranker,
    reject_fraction: float | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("the share to reject must lie between 0 and 1")
    texts = documents.select(
        *document_key(id_column, text_column), F.col(text_column).alias("text")
    )
    predictions = store(
        with_batch_columns(
            texts, "strength double", ranker, text_to_bytes("text")
        ).drop("text")
    )
    histogram = predictions.groupBy("strength").count().toArrow().sort_by("strength")
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    if reject_fraction is None:
        reject_fraction = counts[strengths < ranker.break_even].sum() / max(
            counts.sum(), 1
        )
    threshold_index = np.searchsorted(
        np.cumsum(counts), round(reject_fraction * counts.sum()), "right"
    )
    threshold = float(_cuts(strengths)[threshold_index])
    log_odds = F.col("strength") - threshold + math.log(PASS_SCORE / (1 - PASS_SCORE))
    return predictions.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute strengths, summing row by row so that none depends on the rest of its batch."""
    raw_strengths = np.einsum("ij,j->i", features, weights)
    return np.clip(raw_strengths, -_MAX_STRENGTH, _MAX_STRENGTH).round(_DECIMALS)


def _find_best_threshold(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the lowest threshold that minimises the number of misclassified examples."""
    unique_strengths, inverse = np.unique(strengths, return_inverse=True)
    rejection_costs = np.bincount(
        inverse, np.where(is_positive, 1, -1), len(unique_strengths)
    )
    return float(
        _cuts(unique_strengths)[np.argmin(np.append(0, np.cumsum(rejection_costs)))]
    )


def _cuts(strengths: np.ndarray) -> np.ndarray:
    """Return candidate thresholds just below, between and just above sorted distinct strengths."""
    if not len(strengths):
        return np.array([-math.inf])
    margin = 10.0**-_DECIMALS / 2
    return np.concatenate(
        (
            [strengths[0] - margin],
            (strengths[:-1] + strengths[1:]) / 2,
            [strengths[-1] + margin],
        )
    )
