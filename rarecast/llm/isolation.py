"""Isolation forest for anomaly detection: anomalies are isolated in fewer random splits (Liu et al., 2008).

Two refinements follow the random cut trees of Guha et al. (2016). First, the split feature is sampled in proportion
to its range, so features must have comparable scales. Second, a point outside a node's bounding box is isolated at
that node with the probability that a split of the enlarged box would separate it. This lets the forest detect
anomalies in features that are constant in the training sample.
"""

from dataclasses import dataclass

import numpy as np

NEUTRAL_SCORE = 0.5


def average_path_length(n_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_points`` evenly spaced points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))


@dataclass(frozen=True)
class IsolationTree:
    """A tree stored in heap order: the children of ``i`` are ``2i + 1`` and ``2i + 2``. A leaf has feature -1."""

    low: np.ndarray
    high: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    splits_left: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> "IsolationTree":
        n_nodes = 2 ** ((len(points) - 1).bit_length() + 1) - 1
        low, high = np.zeros((2, n_nodes, points.shape[1]), np.float32)
        tree = cls(
            low, high, np.full(n_nodes, -1), np.zeros(n_nodes), np.zeros(n_nodes)
        )
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
            ranges = high[node].astype(float) - low[node]
            if 2 * node + 1 >= n_nodes or not ranges.any():
                tree.splits_left[node] = average_path_length(len(node_points))
                continue
            feature = tree.feature[node] = rng.choice(
                len(ranges), p=ranges / ranges.sum()
            )
            tree.threshold[node] = rng.uniform(low[node, feature], high[node, feature])
            right_mask = node_points[:, feature] > tree.threshold[node]
            stack += [
                (2 * node + 1, node_points[~right_mask]),
                (2 * node + 2, node_points[right_mask]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point."""
        lengths = np.zeros(len(points))
        extent = (self.high - self.low).sum(axis=1)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        p_reach = np.ones(len(points))
        while len(rows):
            box_dist = np.abs(
                points[rows] - points[rows].clip(self.low[nodes], self.high[nodes])
            ).sum(axis=1)
            p_isolate = np.divide(
                box_dist,
                box_dist + extent[nodes],
                out=np.zeros_like(box_dist),
                where=box_dist > 0,
            )
            is_split = self.feature[nodes] >= 0
            lengths[rows] += p_reach * np.where(
                is_split, 1, p_isolate + (1 - p_isolate) * self.splits_left[nodes]
            )
            rows = rows[is_split]
            nodes = nodes[is_split]
            p_reach = (p_reach * (1 - p_isolate))[is_split]
            nodes = (
                2 * nodes
                + 1
                + (points[rows, self.feature[nodes]] > self.threshold[nodes])
            )
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of ``points``. Fewer than two points give an empty forest."""
        rng = np.random.default_rng(seed)
        size = min(points_per_tree, len(points))
        samples = (
            rng.choice(points, size, replace=False).astype(np.float32)
            for _ in range(n_trees * (size > 1))
        )
        return cls(tuple(IsolationTree.grow(sample, rng) for sample in samples), size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1: about 0.5 for normal points, and higher for shorter path lengths."""
        if not self.trees:
            return np.full(len(points), NEUTRAL_SCORE)
        points = points.astype(np.float32)
        mean_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / average_path_length(self.points_per_tree))
