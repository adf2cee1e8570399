"""Find the minimum-cost pair between two point sets without comparing all pairs.

Both sets are indexed in k-d trees of bounding boxes and searched by dual-tree traversal (Gray and
Moore, "'N-body' problems in statistical learning", 2000). A pair of boxes is pruned unless its
lower bound is below the best cost found so far.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_PAIR_BATCH_SIZE = 1 << 12


class Boxes(NamedTuple):
    """Minimum and maximum coordinates of a set of bounding boxes, with one row per axis."""

    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        """Return the boxes at the given indices."""
        return Boxes(self.low[:, indices], self.high[:, indices])

    def gaps(self, other: "Boxes") -> np.ndarray:
        """Return the per-axis distance between corresponding boxes, or 0 where they overlap."""
        return np.maximum(self.low - other.high, other.low - self.high).clip(0)


# Returns a lower bound on the cost of any pair from two boxes, exact if both are single points.
# The bound is infinite if no pair is eligible.
LowerBoundFn = Callable[[Boxes, Boxes], np.ndarray]


class KDTree:
    """A k-d tree over points (one per column), split on the widest axis relative to `axis_scales`."""

    def __init__(self, points: np.ndarray, axis_scales: np.ndarray):
        self.depth = (points.shape[1] - 1).bit_length()
        self.order = np.arange(1 << self.depth) * points.shape[1] >> self.depth
        self.levels: list[Boxes] = []
        for level in range(self.depth + 1):
            indices = self.order.reshape(1 << level, -1)
            boxes = Boxes(
                points[:, indices].min(axis=2), points[:, indices].max(axis=2)
            )
            split_axes = ((boxes.high - boxes.low) / axis_scales[:, None]).argmax(
                axis=0
            )
            sort_order = points[split_axes[:, None], indices].argsort(axis=1)
            self.order = np.take_along_axis(indices, sort_order, axis=1).ravel()
            self.levels.append(boxes)


def find_min_cost_pair(
    a: KDTree, b: KDTree, lower_bound: LowerBoundFn
) -> tuple[int, int] | None:
    """Return the point indices of the minimum-cost pair, or None if no pair has a finite cost."""
    best_pair, min_cost, trees = None, np.inf, (a, b)
    stack = [(0, np.zeros((2, 1), np.int64))]
    while stack:
        level, nodes = stack.pop()
        first_leaves = [
            ids << max(tree.depth - level, 0) for tree, ids in zip(trees, nodes)
        ]
        costs = lower_bound(
            *(tree.levels[-1].take(ids) for tree, ids in zip(trees, first_leaves))
        )
        if costs[best_idx := costs.argmin()] < min_cost:
            min_cost = costs[best_idx]
            best_pair = tuple(
                int(tree.order[ids[best_idx]]) for tree, ids in zip(trees, first_leaves)
            )

        boxes = (
            tree.levels[min(level, tree.depth)].take(ids)
            for tree, ids in zip(trees, nodes)
        )
        bounds = lower_bound(*boxes)
        nodes = nodes[:, bounds.argsort()[: np.count_nonzero(bounds < min_cost)]]
        for side, tree in enumerate(trees):
            if level < tree.depth:
                nodes = nodes.repeat(2, axis=1)
                nodes[side] = 2 * nodes[side] + np.arange(nodes.shape[1]) % 2
        # Push the pairs with the lowest bounds last so they are popped first.
        starts = reversed(range(0, nodes.shape[1], _PAIR_BATCH_SIZE))
        stack += [
            (level + 1, nodes[:, start : start + _PAIR_BATCH_SIZE]) for start in starts
        ]
    return best_pair
