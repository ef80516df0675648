"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features.

The sample is only a few megabytes, so a single task trains on it in a second or two. A distributed
learner would need the driver to plan and broadcast a job for each level of each tree.
"""

import math
from typing import NamedTuple

import numpy as np

# Shrinkage applied to each Newton step, and the L2 regularization on leaf values.
_LEARNING_RATE = 0.1
_L2 = 1.0


class Trees(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        min_leaf: int,
    ) -> "Trees":
        """Fit each tree as one Newton step on the logistic loss (Friedman et al. 2000)."""
        n_internal = 2**depth - 1
        sorted_indices = np.argsort(samples.T, kind="stable")
        trees = cls(
            np.zeros((n_trees, n_internal), np.int64),
            np.zeros((n_trees, n_internal)),
            np.zeros((n_trees, n_internal + 1)),
        )
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(*trees):
            probs = 0.5 + 0.5 * np.tanh(margins / 2)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            queue = [sorted_indices]
            for node in range(n_internal):
                idx = queue.pop(0)
                values = np.take_along_axis(samples.T, idx, axis=1)
                split = find_best_split(values, residuals[idx], hessians[idx], min_leaf)
                features[node], thresholds[node] = split
                goes_right = (samples[:, features[node]] > thresholds[node])[idx]
                queue += (
                    idx[mask].reshape(len(idx), -1)
                    for mask in (~goes_right, goes_right)
                )
            for leaf, (idx, *_) in enumerate(queue):
                leaves[leaf] = (
                    _LEARNING_RATE * residuals[idx].sum() / (hessians[idx].sum() + _L2)
                )
                margins[idx] += leaves[leaf]
        return trees

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each sample."""
        n_trees, n_internal = self.features.shape
        sample_idx, tree_idx = np.ogrid[: len(samples), :n_trees]
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = samples[sample_idx, self.features[tree_idx, nodes]]
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - n_internal].sum(axis=1)


def find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_leaf: int
) -> tuple[int, float]:
    """Return the feature and threshold with the highest gain. Ties go to the first feature.

    Each array has one row per feature, holding the node's samples sorted by that feature.
    """
    splits = np.arange(min_leaf, values.shape[1] - min_leaf + 1)
    features, split_idx = np.nonzero(values[:, splits] > values[:, splits - 1])
    if not len(features):
        return 0, math.inf
    splits, g_total, h_total = splits[split_idx], residuals[0].sum(), hessians[0].sum()
    g_left, h_left = (
        x.cumsum(axis=1)[features, splits - 1] for x in (residuals, hessians)
    )
    split_scores = g_left**2 / (h_left + _L2) + (g_total - g_left) ** 2 / (
        h_total - h_left + _L2
    )
    gains = split_scores - g_total**2 / (h_total + _L2)
    if gains.max() <= 1e-9:
        return 0, math.inf
    best = np.argmax(gains >= gains.max() * (1 - 1e-9))
    return (
        features[best],
        values[features[best], splits[best] - 1 : splits[best] + 1].mean(),
    )


class Calibration(NamedTuple):
    """A non-decreasing curve from margins to probabilities, with a knot at each bin's median."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Pool adjacent violators over equal-frequency bins, so each step has enough samples."""
        sorted_margins = np.sort(margins)
        ranks = np.searchsorted(sorted_margins, margins)
        _, bins = np.unique(
            ranks * math.isqrt(len(ranks)) // len(ranks), return_inverse=True
        )
        sizes, pools = np.bincount(bins), []
        for pool in np.column_stack(
            [np.bincount(bins, labels), sizes, np.ones(len(sizes))]
        ):
            while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
                pool = pool + pools.pop()
            pools.append(pool)
        n_positive, n_samples, n_bins = np.transpose(pools)
        probs = np.repeat(n_positive / n_samples, n_bins.astype(int))
        return cls(sorted_margins[sizes.cumsum() - (sizes + 1) // 2], probs)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
