"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are points that take few random splits to isolate."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """One complete binary tree per array row, in heap order. A branch that ends early maps to its leftmost leaf."""

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample. Requires at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = (sample_size - 1).bit_length()
        shape = (n_trees, 1 << height)
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(n_trees):
            stack = [(1, 0, rng.choice(points, sample_size, replace=False))]
            while stack:
                node, depth, samples = stack.pop()
                candidate_features = (
                    np.flatnonzero(np.ptp(samples, axis=0))
                    if depth < height and len(samples) > 1
                    else ()
                )
                if not len(candidate_features):
                    leaf = (node << height - depth) - (1 << height)
                    forest.path_lengths[tree, leaf] = depth + expected_path_length(
                        len(samples)
                    )
                    continue
                feature = forest.features[tree, node] = candidate_features[
                    rng.integers(len(candidate_features))
                ]
                values = samples[:, feature]
                split = forest.splits[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack += [
                    (2 * node + side, depth + 1, samples[(values > split) == side])
                    for side in (0, 1)
                ]
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1: about 0.5 or less for inliers, higher for anomalies."""
        n_leaves = self.splits.shape[1]
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total_length += path_lengths[nodes - n_leaves]
        return 2 ** (
            -total_length
            / len(self.splits)
            / expected_path_length(self.points_per_tree)
        )


def expected_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return (
        2 * sum(1 / i for i in range(1, n_points)) - 2 * (n_points - 1) / n_points
        if n_points > 1
        else 0.0
    )
