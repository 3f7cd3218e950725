"""Gradient-boosted trees with isotonic calibration, fitted on the feature matrix of a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidewatch.llm.labelled import prior_margin, sigmoid

TREES, DEPTH, BINS = 60, 3, 64
LEARNING_RATE = 0.2
RIDGE = 1.0
LEAST_LEAF_WEIGHT = 0.5
# Fraction of features sampled per tree, so that the ensemble does not rely on the strongest feature alone.
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree stored by level. A row goes to the right child if its feature exceeds the threshold."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for feature, threshold in self.levels:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return up to ``BINS - 1`` thresholds at the midpoints between observed values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, BINS - 1).astype(int)]
    return np.pad(midpoints, (0, BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    columns: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
) -> _Tree:
    """Grow a tree level-wise, choosing each node's highest-gain split from gradient and Hessian histograms."""
    rows = np.arange(len(bins))
    node = np.zeros(len(bins), np.int64)
    levels = []
    for n_nodes in 2 ** np.arange(DEPTH):
        hist_indices = (
            (node[:, None] * len(columns) + np.arange(len(columns))) * BINS
            + bins[:, columns]
        ).ravel()
        left_grad, left_hess = (
            np.bincount(
                hist_indices,
                np.repeat(values, len(columns)),
                n_nodes * len(columns) * BINS,
            )
            .reshape(n_nodes, len(columns), BINS)
            .cumsum(axis=2)
            for values in (grad, hess)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + RIDGE) + right_grad**2 / (right_hess + RIDGE)
        # The last threshold is infinite and means "no split", which is always allowed.
        gain[..., :-1][
            np.minimum(left_hess, right_hess)[..., :-1] < LEAST_LEAF_WEIGHT
        ] = -1
        best_column, best_bin = np.divmod(
            gain.reshape(n_nodes, -1).argmax(axis=1), BINS
        )
        levels.append(
            (columns[best_column], thresholds[columns[best_column], best_bin])
        )
        node = 2 * node + (bins[rows, columns[best_column][node]] > best_bin[node])
    leaf_values = -np.bincount(node, grad, 2**DEPTH) / (
        np.bincount(node, hess, 2**DEPTH) + RIDGE
    )
    return _Tree(levels, LEARNING_RATE * leaf_values)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts the log odds of label 1 (Friedman, 2001, with second-order leaf values)."""

    prior: float
    trees: list[_Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> BoostedTrees:
        thresholds = np.array(
            [_compute_bin_thresholds(column) for column in features.T]
        )
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ],
            axis=1,
        )
        rng, trees = np.random.default_rng(seed), []
        margins = np.full(len(labels), prior_margin(labels))
        for _ in range(TREES):
            columns = rng.permutation(len(thresholds))[
                : int(np.ceil(FEATURE_FRACTION * len(thresholds)))
            ]
            predicted = sigmoid(margins)
            trees.append(
                _grow_tree(
                    bins,
                    thresholds,
                    columns,
                    predicted - labels,
                    predicted * (1 - predicted),
                )
            )
            margins += trees[-1].predict(features)
        return cls(prior_margin(labels), trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.prior + sum(tree.predict(features) for tree in self.trees)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (pool adjacent violators). Return the distinct scores and their non-decreasing rates."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    blocks: list[tuple[float, int, int]] = []
    for positives, count in zip(
        np.bincount(knot_indices, labels), np.bincount(knot_indices)
    ):
        n_knots = 1
        while blocks and blocks[-1][0] * count >= positives * blocks[-1][1]:
            positives, count, n_knots = (
                prev + curr
                for prev, curr in zip(blocks.pop(), (positives, count, n_knots))
            )
        blocks.append((positives, count, n_knots))
    return knots, np.array(
        [
            positives / count
            for positives, count, n_knots in blocks
            for _ in range(n_knots)
        ]
    )


@dataclass(frozen=True)
class CalibratedTrees:
    """One ensemble per cross-validation fold, with isotonic calibration fitted on the out-of-fold margins."""

    ensembles: list[BoostedTrees]
    knots: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, folds: np.ndarray
    ) -> CalibratedTrees:
        if len(labels) == 0:
            return cls([BoostedTrees.fit(features, labels)], np.zeros(1), np.zeros(1))
        ensembles, margins = [], np.zeros(len(labels))
        for fold in np.unique(folds):
            held_out = folds == fold
            ensembles.append(
                BoostedTrees.fit(features[~held_out], labels[~held_out], seed=fold)
            )
            margins[held_out] = ensembles[-1].margins(features[held_out])
        return cls(ensembles, *fit_isotonic(margins, labels))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        margins = np.mean(
            [ensemble.margins(features) for ensemble in self.ensembles], axis=0
        )
        # The isotonic fit has flat regions; blend in a little of the raw probability to preserve ranking within them.
        return 0.999 * np.interp(margins, self.knots, self.rates) + 0.001 * sigmoid(
            margins
        )
