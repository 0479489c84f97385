"""A single regression tree with vectorized batch prediction.

Batches are passed as ``columns``, a matrix of shape (n_features, n_rows). Missing values are
encoded as negative infinity, so they go left at every split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Depth is capped because a leaf's Shapley table has an entry for every subset of its path features.
MAX_DEPTH = 10


class Node(NamedTuple):
    """A split on the feature at index ``feature``, or a leaf if ``feature`` is None."""

    feature: int | None
    threshold: float
    value: float
    cover: int


@dataclass(frozen=True)
class Tree:
    """A binary tree rooted at node 1. Node n routes to 2n + 1 above its threshold, else to 2n."""

    nodes: Mapping[int, Node]

    def __post_init__(self) -> None:
        splits = [
            node_no for node_no, node in self.nodes.items() if node.feature is not None
        ]
        if set(self.nodes) != {
            1,
            *(2 * node_no + side for node_no in splits for side in (0, 1)),
        }:
            raise ValueError(
                "a tree needs a root, both children of each split, and no other node"
            )
        if self.depth > MAX_DEPTH:
            raise ValueError(f"trees may be at most {MAX_DEPTH} splits deep")

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return max(self.nodes).bit_length() - 1

    @property
    def mean_value(self) -> float:
        """The mean prediction over the training rows."""
        leaves = [node for node in self.nodes.values() if node.feature is None]
        return sum(leaf.value * leaf.cover for leaf in leaves) / self.nodes[1].cover

    def renumbered(self, index_map: Mapping[int, int] | Sequence[int]) -> "Tree":
        """Return a copy with each feature index ``i`` remapped to ``index_map[i]``."""
        splits = {n: node for n, node in self.nodes.items() if node.feature is not None}
        remapped = {
            n: node._replace(feature=index_map[node.feature])
            for n, node in splits.items()
        }
        return Tree({**self.nodes, **remapped})

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        *_, values = self._arrays
        return values[self._reached(columns)]

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the node number of the leaf that each row reaches."""
        return np.array(sorted(self.nodes))[self._reached(columns)]

    def _reached(self, columns: np.ndarray) -> np.ndarray:
        feature, threshold, left_child, _ = self._arrays
        rows = np.arange(columns.shape[1])
        idx = np.zeros_like(rows)
        for _ in range(self.depth):
            idx = left_child[idx] + (
                columns.take(feature[idx] * len(rows) + rows) > threshold[idx]
            )
        return idx

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, ...]:
        """Parallel arrays in node order, so siblings are adjacent. Leaves point to themselves."""
        node_indices = {node_no: idx for idx, node_no in enumerate(sorted(self.nodes))}
        rows = [
            (
                (0, np.inf, node_indices[node_no], node.value)
                if node.feature is None
                else (node.feature, node.threshold, node_indices[2 * node_no], 0.0)
            )
            for node_no, node in sorted(self.nodes.items())
        ]
        return tuple(map(np.array, zip(*rows, strict=True)))
