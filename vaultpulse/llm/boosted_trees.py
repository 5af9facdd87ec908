"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, with the children of node `i` at `2i + 1` and `2i + 2`, so traversal is vectorised over
all rows and trees, one step per level. A node with insufficient split gain sends all rows to its left child.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vaultpulse.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 80
    depth: int = 5
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Split features, split thresholds and leaf values of a fitted ensemble, with one row per tree."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    bin_ids = [nodes * config.bins + column for column in binned]
    histograms = np.array(
        [
            [np.bincount(ids, deriv, n_nodes * config.bins) for ids in bin_ids]
            for deriv in grad_hess
        ]
    )
    left = (
        histograms.reshape(2, len(binned), n_nodes, config.bins)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    total = left[..., -1:]

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    gains = (score_node(left) + score_node(total - left) - score_node(total)).reshape(
        n_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(
        gains.max(axis=1) >= config.min_gain, split_bins, config.bins - 1
    )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> TreeEnsemble:
    """Fit an ensemble on quantile-binned features, minimising logistic loss with Newton steps."""
    n_leaves = 2**config.depth
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (config.trees, n_leaves - 1)
    ensemble = TreeEnsemble(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((config.trees, n_leaves)),
    )
    if not len(labels):
        return ensemble
    bin_edges = np.quantile(
        samples, np.arange(1, config.bins + 1) / config.bins, axis=0
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        np.int16,
    )
    rows = np.arange(len(labels))
    margins = np.full(len(labels), prior)
    for tree in range(config.trees):
        predicted = sigmoid(margins)
        grad_hess = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in (2**level for level in range(config.depth)):
            features, split_bins = _find_best_splits(
                binned, nodes, n_nodes, grad_hess, config
            )
            ensemble.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            ensemble.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], rows] > split_bins[nodes])
        gradient, hessian = (np.bincount(nodes, deriv, n_leaves) for deriv in grad_hess)
        ensemble.leaves[tree] = config.learning_rate * gradient / (hessian + config.l2)
        margins += ensemble.leaves[tree, nodes]
    return ensemble
