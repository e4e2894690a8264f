"""A complete kd-tree for low-dimensional points, with nearest-first leaf traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree with nodes indexed from 1.

    Node ``n`` routes points above ``cuts[n]`` on ``axes[n]`` to ``2n + 1`` and the rest to ``2n``.
    The leaves cover the whole space, so a tree fitted on a sample can assign any point to a leaf.
    """

    axes: list[int]
    cuts: list[float]

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> Self:
        """Build at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        num_leaves = 1 << (max(min_leaves, 1) - 1).bit_length()
        axes = [0] * num_leaves
        thresholds = [0.0] * num_leaves
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = int(node_points.var(axis=0).argmax())
                thresholds[node] = float(np.median(node_points[:, axes[node]]))
            is_above = node_points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(axes, thresholds)

    @property
    def leaves(self) -> int:
        return len(self.axes)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        axes = np.array(self.axes)
        thresholds = np.array(self.cuts)
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, axes[nodes]] > thresholds[nodes])
        return nodes - self.leaves

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (rows) to each leaf (columns)."""
        lows = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        highs = -lows
        for node in range(1, self.leaves):
            children = [2 * node, 2 * node + 1]
            axis = self.axes[node]
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, axis] = lows[2 * node + 1, axis] = self.cuts[node]
        nearest = np.clip(points[:, None], lows[self.leaves :], highs[self.leaves :])
        return np.square(nearest - points[:, None]).sum(axis=2)

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (squared distance, leaf) nearest to ``point`` first; far branches expand lazily."""
        coordinates = point.tolist()
        num_leaves = self.leaves
        heap = [(0.0, 1, (0.0,) * len(coordinates))]
        while heap:
            distance, node, axis_distances = heapq.heappop(heap)
            while node < num_leaves:
                axis = self.axes[node]
                offset = coordinates[axis] - self.cuts[node]
                node = 2 * node + (offset > 0)
                far_distances = (
                    *axis_distances[:axis],
                    offset * offset,
                    *axis_distances[axis + 1 :],
                )
                heapq.heappush(heap, (sum(far_distances), node ^ 1, far_distances))
            yield distance, node - num_leaves
