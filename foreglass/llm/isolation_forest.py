"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are rows that take few random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_rows: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per array row. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    An unsplit node has an infinite threshold, so its rows go left to a leaf that stores that node's path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls, samples: np.ndarray, n_trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of ``samples``."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(samples))
        max_depth = math.ceil(math.log2(max(rows_per_tree, 2)))
        shape = n_trees, 2 ** (max_depth + 1) - 1
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )
        for tree in range(n_trees):
            stack = [
                (0, 0, samples[rng.choice(len(samples), rows_per_tree, replace=False)])
            ]
            while stack:
                node, depth, rows = stack.pop()
                varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
                if depth == max_depth or not len(varying_features):
                    forest.path_lengths[
                        tree, ((node + 1) << (max_depth - depth)) - 1
                    ] = depth + average_path_length(len(rows))
                    continue
                forest.features[tree, node] = feature = rng.choice(varying_features)
                forest.cuts[tree, node] = threshold = rng.uniform(
                    rows[:, feature].min(), rows[:, feature].max()
                )
                goes_right = rows[:, feature] > threshold
                stack += [
                    (2 * node + 1, depth + 1, rows[~goes_right]),
                    (2 * node + 2, depth + 1, rows[goes_right]),
                ]
        return forest

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: 0.5 at the expected mean path length, and higher for shorter paths.

        A forest fitted on fewer than two rows scores every row 0.5.
        """
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        row_indices = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.zeros(len(rows), np.int64)
            for _ in range(len(thresholds).bit_length() - 1):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            total_path_length += path_lengths[nodes]
        return 2 ** -(
            total_path_length / len(self.cuts) / average_path_length(self.rows_per_tree)
        )
