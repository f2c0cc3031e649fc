"""Gradient-boosted decision trees with monotonic constraints, stored in flat node arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 1.0
    bins: int = 128


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as arrays indexed by node id.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves, so every row can take ``depth`` steps in every tree.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.prior + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: np.ndarray,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees to labels in [0, 1] using logistic loss.

    ``monotone_constraints`` has one entry per feature: 1 makes the output non-decreasing in that
    feature, -1 makes it non-increasing, and 0 leaves it unconstrained. With no training rows, every
    predicted probability is 0.5.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    builder = _TreeBuilder(features, monotone_constraints, settings)
    log_odds, roots = np.full(len(labels), prior), []
    for _ in range(settings.trees):
        probabilities = _sigmoid(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    feature, threshold, left, value = map(np.array, zip(*builder.nodes))
    return Forest(
        np.array(roots), feature, threshold, left, value, settings.depth, prior
    )


class _TreeBuilder:
    """Grows trees on binned features. A constrained split also bounds all leaf weights below it."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        settings: BoostingConfig,
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._directions = monotone_constraints
        self._settings = settings
        self._cuts = [
            _candidate_thresholds(column, settings.bins) for column in features.T
        ]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Append one tree's nodes and return its output for the training rows."""
        output = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, (-math.inf, math.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            derivatives = gradients[rows], hessians[rows]
            split = depth < self._settings.depth and self._best_split(
                rows, *derivatives, bounds
            )
            if not split:
                weight, _ = self._weigh(
                    derivatives[0].sum(), derivatives[1].sum(), bounds
                )
                output[rows] = value = self._settings.learning_rate * weight
                self.nodes[node] = (0, math.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            left_mask = self._bins[rows, feature] <= split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            bounds_by_constraint = {
                1: (lower, upper),
                0: (bounds, bounds),
                -1: (upper, lower),
            }
            left_bounds, right_bounds = bounds_by_constraint[self._directions[feature]]
            stack.append((left, rows[left_mask], depth + 1, left_bounds))
            stack.append((left + 1, rows[~left_mask], depth + 1, right_bounds))
        return output

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of the child weights.

        Return None if no valid split reduces the loss.
        """
        n_features = self._bins.shape[1]
        n_bins = self._settings.bins
        flat_indices = (self._bins[rows] + np.arange(n_features) * n_bins).ravel()
        left_counts, *left_sums = (
            np.bincount(flat_indices, values.repeat(n_features), n_features * n_bins)
            .reshape(n_features, n_bins)
            .cumsum(1)
            for values in (np.ones(len(rows)), gradients, hessians)
        )
        left_weight, left_gain = self._weigh(*left_sums, bounds)
        right_weight, right_gain = self._weigh(
            *(sums[:, -1:] - sums for sums in left_sums), bounds
        )
        is_monotone = self._directions[:, None] * (right_weight - left_weight) >= 0
        is_valid = is_monotone & (left_counts > 0) & (left_counts < len(rows))
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        best = np.unravel_index(np.argmax(gains), gains.shape)
        return (
            (*map(int, best), (left_weight[best] + right_weight[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _weigh(self, gradient, hessian, bounds: tuple[float, float]):
        """Return the optimal leaf weight within ``bounds`` and the resulting loss reduction."""
        hessian = hessian + self._settings.penalty
        weight = np.clip(-gradient / hessian, *bounds)
        return weight, -weight * (gradient + hessian * weight / 2)


def _candidate_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Select midpoints between adjacent distinct values, evenly by rank and in the widest gaps."""
    unique_values = np.unique(values).astype(np.float64)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    rank_indices = np.linspace(0, len(midpoints) - 1, n_bins - n_bins // 4 - 1).astype(
        np.int64
    )
    return midpoints[
        np.union1d(rank_indices, np.argsort(-np.diff(unique_values))[: n_bins // 4])
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
