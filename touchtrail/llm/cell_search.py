"""Approximate k-NN search within one cell of a projection index, for a batch of queries.

Each query visits the leaves of the cell's kd-tree in order of increasing distance and verifies
their vectors until its stopping criterion is met. Leaves are visited in rounds of doubling size,
so all queries that visit a leaf in the same round share one matrix multiplication.
"""

from itertools import batched, product
from typing import NamedTuple, Self

import numpy as np

from touchtrail.llm.kd_tree import KdTree

_LEAF_VECTORS = 128
# Duplicate vectors can make a leaf arbitrarily large, so leaves are verified in chunks.
_PART_VECTORS = 2 * _LEAF_VECTORS
_PAIRS_PER_BATCH = 2_048
# Projections of identical vectors can differ by rounding error, which must not stop the search.
_PROJECTION_TOLERANCE = 1e-20
_DOT_PRODUCT_TOLERANCE = 1e-10


class Vectors(NamedTuple):
    """A batch of vectors (``values``) with their ``ids`` and projections (``points``)."""

    ids: np.ndarray
    values: np.ndarray
    points: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> Self:
        return Vectors(*(array[indices] for array in self))


class StoppingCriterion(NamedTuple):
    """Assumes a chi-square ``quantile`` bounds the ratio of projected to true squared distance."""

    quantile: float

    def reach(self, points: np.ndarray, bounds: np.ndarray | float) -> np.ndarray:
        """Return the squared projected radius expected to cover all vectors within ``bounds``."""
        return self.quantile * bounds * bounds + _PROJECTION_TOLERANCE * np.vecdot(
            points, points
        )


class CellSearch:
    """Tracks each query's ``k`` nearest neighbours within progressively tightened ``bounds``."""

    def __init__(
        self,
        queries: Vectors,
        bounds: np.ndarray,
        k: int,
        criterion: StoppingCriterion,
        skip_own_id: bool,
    ) -> None:
        self.queries = queries
        self.test = criterion
        self.skip_own_id = skip_own_id
        self.bounds = bounds.copy()
        self.ids = np.zeros((len(bounds), k), np.int64)
        # NaN marks an empty slot and sorts last.
        self.distances = np.full((len(bounds), k), np.nan)

    def run(self, cell: Vectors) -> list[np.ndarray]:
        """Return the query ids, neighbour ids and exact distances of the matches in ``cell``."""
        tree = KdTree.fit(cell.points, len(cell.ids) // _LEAF_VECTORS)
        leaf_ids = tree.locate(cell.points)
        leaf_distances = tree.gaps(self.queries.points)
        chunks = [
            (leaf, cell.take(list(rows)))
            for leaf in range(tree.leaves)
            for rows in batched(np.flatnonzero(leaf_ids == leaf), _PART_VECTORS)
        ]
        leaf_ranks = leaf_distances.argsort(axis=1).argsort(axis=1)
        rounds = np.ceil(np.log2(leaf_ranks + 1))
        for round_index, (leaf, chunk) in product(
            range(tree.leaves.bit_length()), chunks
        ):
            query_rows = np.flatnonzero(rounds[:, leaf] == round_index)
            squared_radii = self.test.reach(
                self.queries.points[query_rows], self.bounds[query_rows]
            )
            if (in_range := leaf_distances[query_rows, leaf] <= squared_radii).any():
                self._verify(query_rows[in_range], squared_radii[in_range], chunk)
        rows, slots = np.nonzero(self.distances <= self.bounds[:, None])
        return [
            self.queries.ids[rows],
            self.ids[rows, slots],
            self.distances[rows, slots],
        ]

    def _verify(
        self, query_rows: np.ndarray, squared_radii: np.ndarray, chunk: Vectors
    ) -> None:
        """Prune by projected and approximate distance, then compute exact distances for the rest."""
        queries = self.queries.take(query_rows)
        is_candidate = _may_be_within_distance(
            queries.points, chunk.points, squared_radii
        )
        is_candidate &= _may_be_within_distance(
            queries.values, chunk.values, np.square(self.bounds[query_rows])
        )
        if self.skip_own_id:
            is_candidate &= queries.ids[:, None] != chunk.ids
        active_rows = np.flatnonzero(is_candidate.any(axis=1))
        pairs = np.argwhere(is_candidate[active_rows])
        distances = np.full((len(active_rows), len(chunk.ids)), np.nan)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            rows, cols = pairs[start : start + _PAIRS_PER_BATCH].T
            differences = chunk.values[cols] - queries.values[active_rows[rows]]
            distances[rows, cols] = np.sqrt(np.square(differences).sum(axis=1))
        self._keep_nearest(
            query_rows[active_rows],
            np.broadcast_to(chunk.ids, distances.shape),
            distances,
        )

    def _keep_nearest(
        self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        ids = np.hstack([self.ids[rows], ids])
        distances = np.hstack([self.distances[rows], distances])
        nearest = np.lexsort((ids, distances))[:, : self.ids.shape[1]]
        self.ids[rows] = np.take_along_axis(ids, nearest, axis=1)
        self.distances[rows] = np.take_along_axis(distances, nearest, axis=1)
        self.bounds[rows] = np.fmin(self.bounds[rows], self.distances[rows, -1])


def _may_be_within_distance(
    left: np.ndarray, right: np.ndarray, squared_limits: np.ndarray
) -> np.ndarray:
    """Return a mask, False only where a pair exceeds its row's limit beyond rounding error."""
    squared_norms = np.add.outer(np.vecdot(left, left), np.vecdot(right, right))
    return ~(
        (1 - _DOT_PRODUCT_TOLERANCE) * squared_norms - 2 * (left @ right.T)
        > squared_limits[:, None]
    )
