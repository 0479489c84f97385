"""Exact TreeSHAP values, precomputed so that each row needs only a few table lookups.

Splits on features in the coalition follow the row's values; other splits average their branches,
weighted by cover (Lundberg, Erion and Lee 2018). The contribution of a group of adjacent leaves
depends only on a few split decisions, so it is computed once per combination (after Yang 2021).
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyleaf.operators.trees.tree import MAX_DEPTH, Tree

# Adjacent leaves share a lookup table while their paths contain at most this many splits.
_BRANCH_SPLITS = 9

_QUADRATURES = [
    np.polynomial.legendre.leggauss(n // 2 + 1) for n in range(MAX_DEPTH + 1)
]


class _LeafPath(NamedTuple):
    """A root-to-leaf path, with its nodes grouped by the feature their parent splits on.

    ``shapley`` holds the leaf's contribution to each path feature's Shapley value, indexed by a
    bitmask in which bit i is set if the i-th feature routes a row off the path.
    """

    nodes_by_feature: dict[int, list[int]]
    shapley: np.ndarray

    @property
    def splits(self) -> set[int]:
        return {node // 2 for nodes in self.nodes_by_feature.values() for node in nodes}

    def by_turns(self, splits: Sequence[int]) -> np.ndarray:
        """Reindex ``shapley`` by a bitmask where bit i means a row goes right at ``splits[i]``."""
        bits = {split: 1 << i for i, split in enumerate(splits)}
        node_groups = self.nodes_by_feature.values()
        path_mask = sum(
            bits[node // 2] * (node % 2) for nodes in node_groups for node in nodes
        )
        feature_masks = np.array(
            [[sum(bits[node // 2] for node in nodes)] for nodes in node_groups]
        )
        is_off_path = (np.arange(1 << len(splits)) ^ path_mask) & feature_masks > 0
        return self.shapley.take(
            (1 << np.arange(len(node_groups))) @ is_off_path, axis=1
        )


class ShapleyTables:
    """Precomputed lookup tables of one tree's feature contributions."""

    def __init__(self, tree: Tree) -> None:
        self._splits = {
            n: node for n, node in tree.nodes.items() if node.feature is not None
        }
        self._branches: list[tuple[list[int], dict[int, np.ndarray]]] = []
        for splits, paths in _branches(_get_leaf_paths(tree)):
            tables: dict[int, np.ndarray] = {}
            for path in paths:
                for feature, values in zip(
                    path.nodes_by_feature, path.by_turns(splits), strict=True
                ):
                    tables[feature] = tables.get(feature, 0.0) + values
            self._branches.append((splits, tables))

    def add_contributions(self, columns: np.ndarray, contributions: np.ndarray) -> None:
        """Add a batch's Shapley values in place to ``contributions``, shaped like ``columns``."""
        decisions = {
            node_no: (columns[node.feature] > node.threshold).astype(np.uint16)
            for node_no, node in self._splits.items()
        }
        for splits, tables in self._branches:
            indices = sum(
                decisions[split] << i for i, split in enumerate(splits)
            ).astype(np.intp)
            for feature, table in tables.items():
                contributions[feature] += table.take(indices)


def _branches(
    all_paths: Sequence[_LeafPath],
) -> Iterator[tuple[list[int], list[_LeafPath]]]:
    """Yield groups of adjacent paths, each with the sorted union of its splits."""
    splits, paths = set(), []
    for path in all_paths:
        if paths and len(splits | path.splits) > max(len(splits), _BRANCH_SPLITS):
            yield sorted(splits), paths
            splits, paths = set(), []
        splits |= path.splits
        paths.append(path)
    if splits:
        yield sorted(splits), paths


def _get_leaf_paths(tree: Tree) -> list[_LeafPath]:
    """Return all root-to-leaf paths, ordered from left to right."""

    def trace_path(node_no: int) -> dict[int, list[int]]:
        nodes_by_feature: dict[int, list[int]] = {}
        while node_no > 1:
            nodes_by_feature.setdefault(tree.nodes[node_no // 2].feature, []).append(
                node_no
            )
            node_no //= 2
        return nodes_by_feature

    def get_cover_ratio(node_numbers: Sequence[int]) -> float:
        return math.prod(
            tree.nodes[n].cover / tree.nodes[n // 2].cover for n in node_numbers
        )

    paths = {n: trace_path(n) for n, node in tree.nodes.items() if node.feature is None}
    leaf_paths = {}
    for n_features in {len(path) for path in paths.values()}:
        leaves = [leaf for leaf, path in paths.items() if len(path) == n_features]
        cover_ratios = np.array(
            [[*map(get_cover_ratio, paths[leaf].values())] for leaf in leaves]
        )
        for leaf, values in zip(
            leaves, _compute_unit_shapley_values(cover_ratios), strict=True
        ):
            leaf_paths[leaf] = _LeafPath(paths[leaf], values * tree.nodes[leaf].value)
    return [leaf_paths[leaf] for leaf in sorted(leaf_paths, key=bin)]


def _compute_unit_shapley_values(cover_ratios: np.ndarray) -> np.ndarray:
    """Compute Shapley values per unit of leaf value, by leaf, path feature and off-path bitmask.

    A leaf's weight is a product with one factor per feature: its cover ratio outside the coalition,
    1 or 0 inside. In such a game, a feature's value is the change in its own factor times the
    integral over t in [0, 1] of the product of the other factors interpolated at t (Owen 1972).
    The integrand is a polynomial, so Gaussian quadrature is exact.
    """
    n_features = cover_ratios.shape[1]
    points, weights = _QUADRATURES[n_features]
    on_path = 1 - (np.arange(1 << n_features) >> np.arange(n_features)[:, None] & 1)
    delta = on_path - cover_ratios[:, :, None]
    integral = np.zeros_like(delta)
    for point, weight in zip(points, weights, strict=True):
        interpolated = cover_ratios[:, :, None] + delta * (point + 1) / 2
        integral += weight / 2 * interpolated.prod(axis=1, keepdims=True) / interpolated
    return delta * integral
